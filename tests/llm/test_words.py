"""Compare vectorized word, shingle and n-gram operations with pure Python references."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import words
from tillwise.llm.batches import _rebatch_by_group, text_slices
from tillwise.llm.words import (
    LOWER_CASE,
    iter_byte_ngrams,
    split_before_spaces,
    shingle_hashes,
    split_words,
)

TEXTS = st.lists(st.text("aB \n\t\x00é 🐈", max_size=90), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference(texts):
    actual = split_words(pa.array(["ignored", *texts]).slice(1), LOWER_CASE)
    expected = [words(text, lower=True) for text in texts]
    assert actual.per_text().tolist() == list(map(len, expected))
    assert actual.strings().to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]
    assert actual.joined().to_pylist() == [
        " ".join(text_words).encode() for text_words in expected
    ]


@settings(deadline=None)
@given(TEXTS)
def test_split_before_spaces_matches_regex(texts):
    fragments, offsets = split_before_spaces(pa.array(["ignored", *texts]).slice(1))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected = re.split("(?<=[!-~])(?= )", text) if text else []
        assert fragments[start:stop].to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["a", "b" * 8, "b" * 9, "c" * 40, "c" * 41])),
    st.integers(1, 7),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(text_words, width):
    hashes = shingle_hashes(
        split_words(pa.array([" ".join(text_words)]), LOWER_CASE).hashes(), width
    )
    shingles = [
        tuple(text_words[i : i + width]) for i in range(len(text_words) - width + 1)
    ]
    pairs = set(zip(shingles, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(shingles)) == len(set(hashes.tolist()))


def test_byte_ngrams_are_independent_of_block_size(monkeypatch):
    monkeypatch.setattr("tillwise.llm.words.GRAMS_PER_BLOCK", 5)
    texts = ["Ab  cdé", "", "xyz " * 4]
    actual = [[], [], []]
    for ngrams, offsets in iter_byte_ngrams(
        split_words(pa.array(texts), LOWER_CASE), 3
    ):
        for text_ngrams, new_ngrams in zip(
            actual, np.split(ngrams, offsets[1:-1]), strict=True
        ):
            text_ngrams += [
                ngram.to_bytes(3, "little") for ngram in new_ngrams.tolist()
            ]
    padded = [f"\n\n{' '.join(words(text, lower=True))}\n".encode() for text in texts]
    assert actual == [
        [text[i : i + 3] for i in range(len(text) - 2)] for text in padded
    ]


def test_slicing_preserves_rows_and_rebatching_does_not_split_groups():
    batch = pa.record_batch(
        {"text": ["aaaa", "", "b" * 20, "c", "dd"], "key": [1, 1, 1, 2, 3]}
    )
    assert [len(chunk) for chunk in text_slices([batch, batch.slice(0, 0)], 5)] == [
        3,
        1,
        1,
    ]
    rebatched = _rebatch_by_group(
        [batch.slice(0, 1), batch.slice(1, 2), batch.slice(3)], "key"
    )
    assert [chunk["key"].to_pylist() for chunk in rebatched] == [[1, 1, 1, 2], [3]]
