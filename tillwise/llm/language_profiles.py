"""Compute per-language naive Bayes text likelihoods from hashed byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import text_slices
from tillwise.llm.documents import sanitize_text
from tillwise.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    Words,
    iter_byte_ngrams,
    split_words,
    sum_per_text,
)

GRAM_BYTES = 4
BUCKET_BITS = 16
# Probability mass spread uniformly over all buckets, so an unseen n-gram cannot rule out a language.
SMOOTHING = 0.02
# Digits carry no language signal, so treat them as word separators, like punctuation.
LETTERS = LOWER_CASE_NO_PUNCTUATION.translate(bytes.maketrans(b"0123456789", b" " * 10))
# Knuth's multiplicative hash constant for 32-bit integers.
_MULTIPLIER = 2654435761


class LanguageProfiles(NamedTuple):
    """Sorted language codes, with one row of n-gram bucket log probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_profiles(
    labelled: DataFrame, max_languages: int = 512
) -> LanguageProfiles:
    """Fit one profile per ``lang`` from the n-gram counts of ``text``, skipping unlabelled rows.

    Profiles take 256 KiB each and are broadcast, so exceeding ``max_languages`` raises an error.
    """
    texts = labelled.select(
        F.lower(F.trim("lang")).alias("lang"), sanitize_text()
    ).filter("lang != ''")
    language_rows = texts.select("lang").distinct().take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"the labelled texts have more than {max_languages} languages")
    languages = sorted(row.lang for row in language_rows)
    shape = len(languages), 1 << BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                profile = counts[languages.index(language.as_py())]
                for batch_slice in text_slices(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    for buckets, _ in _ngram_buckets(
                        split_words(batch_slice["text"], LETTERS)
                    ):
                        profile += np.bincount(buckets, minlength=len(profile))
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    counts_df = (
        texts.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.zeros(shape)
    counts.flat[cells] = totals
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING / shape[1]
    return LanguageProfiles(languages, np.log(smoothed).astype(np.float32))


def log_likelihoods(words: Words, log_probabilities: np.ndarray) -> np.ndarray:
    """Return log likelihoods of shape (n_texts, n_languages), with zeros for texts with no words.

    Each byte appears in ``GRAM_BYTES`` overlapping n-grams, so the sums are divided by that number.
    """
    sums = np.zeros((len(log_probabilities), len(words.per_text())))
    for buckets, offsets in _ngram_buckets(words):
        sums += [
            sum_per_text(profile[buckets], offsets) for profile in log_probabilities
        ]
    return np.where(words.per_text() > 0, sums / GRAM_BYTES, 0).T


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for ngrams, offsets in iter_byte_ngrams(words, GRAM_BYTES):
        buckets = ngrams.astype(np.uint32) * np.uint32(_MULTIPLIER) >> 32 - BUCKET_BITS
        yield buckets.astype(np.intp), offsets
