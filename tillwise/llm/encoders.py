"""A common interface over third-party tokenizers for counting tokens and finding restart points.

A *restart point* is a token boundary after which tokenization depends only on the following text.
If the encodings of two overlapping chunks of a text share a restart point, they agree from there on.
"""

from __future__ import annotations

import os
from itertools import batched, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tillwise.llm.words import split_before_spaces, sum_per_text

# Assumed maximum lookahead of a pre-tokenizer pattern or normaliser past the text it consumes.
_LOOKAHEAD = 8
# Encodings use over 100 bytes per token, so limit how many are held in memory at once.
_TEXTS_PER_CALL = 16
# Limits on each encoder's token count cache: approximate entry count and maximum word length.
_KNOWN_WORDS, _KNOWN_WORD_CHARS = 400_000, 32


class Encoding(NamedTuple):
    """A text's token count, with the character offset and token offset of each restart point."""

    n_tokens: int
    positions: np.ndarray
    tokens_before: np.ndarray


class HuggingFaceEncoder:
    """Encoder backed by a Hugging Face ``tokenizers`` file.

    Text is pre-tokenized from left to right and each pre-token is encoded independently.
    Pre-tokenization is stateless, so every pre-token starts at a restart point. Chunking a text can
    change the pre-tokens next to the boundary or split a special token; ``margin`` bounds the
    affected distance. If the configuration makes every word a restart point, token counts are
    cached so that repeated words are encoded only once.
    """

    def __init__(self, model: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._by_word = _restarts_at_spaces(self._tokenizer)
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> list[int]:
        if not self._by_word:
            return self._lengths(texts.to_pylist())
        words, bounds = split_before_spaces(texts)
        encoded = words.dictionary_encode()
        lengths = self._word_lengths(encoded.dictionary.to_numpy(zero_copy_only=False))
        return (
            sum_per_text(lengths[encoded.indices.to_numpy()], bounds)
            .astype(np.int64)
            .tolist()
        )

    def encode(self, text: str) -> Encoding:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        restart_indices = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        return Encoding(len(encoding), starts[restart_indices], restart_indices)

    def _word_lengths(self, words: np.ndarray) -> np.ndarray:
        lengths = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        uncached_words = words[lengths < 0].tolist()
        lengths[lengths < 0] = uncached_lengths = self._lengths(uncached_words)
        if len(self._known) < _KNOWN_WORDS:
            entries = zip(uncached_words, uncached_lengths, strict=True)
            self._known.update(
                (word, n) for word, n in entries if len(word) <= _KNOWN_WORD_CHARS
            )
        return lengths

    def _lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _restarts_at_spaces(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether every space that follows a visible ASCII character is a restart point.

    The byte-level pattern matches a space only at the start of a pre-token or within whitespace, so
    this holds unless the text is modified first or an added token can span a space.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


class SentencePieceEncoder:
    """Encoder backed by a ``sentencepiece`` model, which may merge across any part of a text.

    No token can span two characters that are never adjacent in any vocabulary piece, so a boundary
    between such characters is a restart point.
    """

    margin = _LOOKAHEAD

    def __init__(self, model: bytes) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._pieces = [
            (
                ""
                if processor.is_byte(i) or processor.is_unknown(i)
                else processor.id_to_piece(i)
            )
            for i in range(len(processor))
        ]
        self._neighbours = {pair for piece in self._pieces for pair in pairwise(piece)}

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self._processor.encode(text)) for text in texts.to_pylist()]

    def encode(self, text: str) -> Encoding:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = [self._pieces[token_id] for token_id in encoding["ids"]]
        restart_indices = [
            index
            for index, (left, right) in enumerate(pairwise(pieces), 1)
            if left and right and (left[-1], right[0]) not in self._neighbours
        ]
        starts = np.array([start for start, _ in encoding["offsets"]], np.int64)
        return Encoding(
            len(pieces), starts[restart_indices], np.array(restart_indices, np.int64)
        )


Encoder = HuggingFaceEncoder | SentencePieceEncoder
ENCODERS = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}
