"""Vectorized word tokenization, shingling and byte n-grams over batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwise.functions.hashing import GOLDEN, mix64
from tillwise.llm.batches import lengths_to_offsets, expand_ranges

SPACE = ord(" ")
# End-of-text marker and start padding for byte n-grams. It never occurs inside a word.
TEXT_END = b"\n"
GRAMS_PER_BLOCK = 1 << 20

_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for text normalization. Each maps every word separator to a space.
PRESERVE_CASE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_NO_PUNCTUATION = bytes.maketrans(
    _PUNCTUATION, b" " * len(_PUNCTUATION)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare enough to be hashed individually.
_LONG_WORD_BYTES = 40


class Words(NamedTuple):
    """A batch of tokenized texts, with words indexed from 0 across the batch.

    ``data`` holds every word followed by one space; word ``i`` begins at byte offset ``starts[i]``.
    Text ``t`` spans the word indices from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return a flat binary array with one element per word."""
        return self._cut(self.starts[:-1], self.starts[1:] - 1)

    def joined(self) -> pa.Array:
        """Return each text with its words joined by single spaces."""
        offsets = self.starts[self.bounds]
        return self._cut(offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1]))

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Iterate over the space-joined words of each range. Requires ``start < stop``."""
        slices = map(
            slice, self.starts[start].tolist(), (self.starts[stop] - 1).tolist()
        )
        return map(self.data.__getitem__, slices)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every ``width``-word window within a text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.per_text() - width + 1, 0)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, stop index and text index of every shingle.

        A non-empty text with fewer than ``width`` words produces one shorter shingle.
        """
        n_words = self.per_text()
        start, text_indices = expand_ranges(
            self.bounds[:-1], np.maximum(n_words - width + 1, n_words > 0)
        )
        return (
            start,
            np.minimum(start + width, self.bounds[text_indices + 1]),
            text_indices,
        )

    def without(self, drop_mask: np.ndarray) -> Words:
        """Return a copy with the words selected by ``drop_mask`` removed."""
        sizes = np.diff(self.starts)
        data = np.frombuffer(self.data, np.uint8)[
            np.repeat(~drop_mask, sizes)
        ].tobytes()
        return Words(
            data,
            lengths_to_offsets(sizes[~drop_mask]),
            lengths_to_offsets(~drop_mask)[self.bounds],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        u64_view = _sliding_uint64_view(self.data)
        hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = list(
            map(xxhash.xxh64_intdigest, self.phrases(pending, pending + 1))
        )
        return hashes

    def _cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        slices_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return slices_and_gaps.take(np.arange(0, len(offsets) - 1, 2)).cast(pa.binary())


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalize texts with ``translation_table`` and split them into words. Nulls are not allowed."""
    raw, offsets = _pack_texts(texts, b"", b" ")
    data = np.frombuffer(raw.translate(translation_table), np.uint8)
    is_word_byte = data != SPACE
    keep_mask = is_word_byte.copy()
    keep_mask[1:] |= is_word_byte[:-1]
    data = data[keep_mask]
    starts = np.r_[0, np.flatnonzero(data == SPACE) + 1]
    bounds = np.searchsorted(
        starts, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )
    return Words(data.tobytes(), starts, bounds)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each space that follows a visible ASCII character.

    Return the flat array of pieces and each text's offset into that array.
    """
    raw, offsets = _pack_texts(texts, b"", b"")
    data = np.frombuffer(raw, np.uint8)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pieces, boundaries.searchsorted(offsets)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` words, including windows that cross text boundaries."""
    if width == 1:
        return word_hashes
    half_width = (width + 1) // 2
    half_hashes = shingle_hashes(word_hashes, half_width)
    step = width - half_width
    return mix64(half_hashes[:-step] * np.uint64(GOLDEN) + half_hashes[step:])


def iter_byte_ngrams(
    words: Words, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, with one n-gram per byte of each joined text and its end marker.

    Each n-gram packs the current and preceding bytes into a little-endian integer, so the current
    byte is the most significant. Each block is paired with the text offsets within it.
    """
    data, offsets = _pack_texts(words.joined(), TEXT_END * (width - 1), TEXT_END)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, width)] = False
    u64_view = _sliding_uint64_view(data)
    ngram_offsets = offsets - (width - 1) * np.arange(len(offsets))
    for start in range(0, len(data), GRAMS_PER_BLOCK):
        block = slice(start, start + GRAMS_PER_BLOCK)
        ngrams = (u64_view[block] & _LOW_BYTE_MASKS[width])[within_text[block]]
        yield ngrams.view(np.int64), np.clip(ngram_offsets, 0, len(ngrams))
        ngram_offsets = ngram_offsets - len(ngrams)


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text, returning 0 for texts with no values."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def _pack_texts(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return one buffer plus the text offsets."""
    framed = pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    _, offsets, data = framed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(framed) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-padded view whose item ``i`` is the little-endian uint64 at byte ``i``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
