"""Compare chunked token counts with counts from tokenizing each full text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillwise.llm.encoders import HuggingFaceEncoder
from tillwise.llm.token_counts import count_tokens

# Fragments whose tokenization is most likely to change at a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    "\n\n",
    *"'s 're ' <|endoftext|> <|end 12 é 🐈 word .".split(),
]


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    path, rng = tokenizer_path(name), random.Random(1)
    edge_case_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 400)))
        for _ in range(60)
    ]
    rows = [*enumerate(edge_case_texts), *edge_case_documents()]
    reference_count = reference_token_counter(path)
    expected = Counter(
        (i, len((text or "").encode()), reference_count(text or "")) for i, text in rows
    )
    counts_df = count_tokens(
        create_documents_df(spark, rows), path, chunk_chars=101, overlap_chars=64
    )
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


@pytest.mark.parametrize(
    "added",
    [
        [],
        [tokenizers.AddedToken("word", single_word=True)],
        [tokenizers.AddedToken("word", rstrip=True)],
        [tokenizers.AddedToken("word .")],
    ],
)
def test_word_cache_does_not_change_counts(added, monkeypatch):
    monkeypatch.setattr("tillwise.llm.encoders._KNOWN_WORDS", 500)
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(added)
    encoder = HuggingFaceEncoder(tokenizer.to_str().encode())
    rng = random.Random(2)
    fragments = [*EDGE_CASE_FRAGMENTS, *"    \t\x00\x1c\x7f\x85\xa0\u2003~!"]
    assert encoder.count(pa.array(["", ""])) == [0, 0]
    for _ in range(40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(50)
        ]
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert encoder.count(pa.array(["skipped", *texts])[1:]) == expected


def test_overlaps_widen_only_for_texts_that_fail_to_align(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    plain_text = generate_text(1, 2000)[:6000]
    texts = [plain_text, plain_text[:3000] + "z" * 300 + plain_text[3300:]]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)), path, 200, 100
    )
    reference_count = reference_token_counter(path)
    assert collect_row_counts(counts_df, "n_tokens", "n_chunks") == {
        (reference_count(texts[0]), 30): 1,
        (reference_count(texts[1]), 7): 1,
    }


def test_empty_input_and_unsupported_tokenizer_file(spark):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, tokenizer_path("byte_bpe_50k.json")).count() == 0
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(empty_df, "vocabulary.txt")
