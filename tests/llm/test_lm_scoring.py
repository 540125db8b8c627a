"""Test the unigram and context tree weighting (CTW) models against reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    words,
)
from tillwise.llm.lm_scoring import score_documents


def bit_contexts(text: str | None, depth: int):
    """Yield ``(prefix, context, bit, count)`` for the bits of the normalized text.

    ``prefix`` holds the earlier bits of the same byte and ``context`` the previous ``depth`` bytes.
    """
    data = b"\n" * depth + " ".join(words(text, lower=True)).encode() + b"\n"
    ngram_counts = Counter(
        data[offset : offset + depth + 1] for offset in range(len(data) - depth)
    )
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        yield from ((bits[:i], ngram[:-1], int(bits[i]), count) for i in range(8))


def reference_context_tree(train_texts: list[str | None], depth: int):
    """Fit a reference CTW model and return a function that computes a text's log10 probability.

    Each bit is scored as the ratio of the root's weighted probabilities with and without that bit.
    """
    bit_counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for prefix, context, bit, count in bit_contexts(text, depth):
            for start in range(depth + 1):
                bit_counts[prefix, context[start:]][bit] += count
            for start in range(depth):
                children[prefix, context[start + 1 :]].add(context[start:])

    @cache
    def log_weighted_prob(prefix, context, path=None, bit=None):
        zeros, ones = (
            n + (bit == value) for value, n in enumerate(bit_counts[prefix, context])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(context) == depth:
            return log_kt
        log_split = sum(
            log_weighted_prob(prefix, child) for child in children[prefix, context]
        )
        if path:
            child = path[-len(context) - 1 :]
            log_split += log_weighted_prob(
                prefix, child, path, bit
            ) - log_weighted_prob(prefix, child)
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    def score_text(text):
        return sum(
            count
            * (
                log_weighted_prob(prefix, b"", context, bit)
                - log_weighted_prob(prefix, b"")
            )
            for prefix, context, bit, count in bit_contexts(text, depth)
        ) / math.log(10)

    return score_text


@pytest.mark.parametrize(("depth", "head_bytes"), [(5, 4000), (2, 1 << 20)])
def test_scores_match_reference(spark, monkeypatch, depth, head_bytes):
    monkeypatch.setattr("tillwise.llm.features.HEAD_BYTES", head_bytes)
    monkeypatch.setattr("tillwise.llm.features._MAX_HELD_COUNTS", 300)
    rows = [(i, generate_text(i, 40)) for i in range(12)] + edge_case_documents()
    train_texts = [text for i, text in rows if i is None or i % 3 != 0]
    token_counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    ctw_scorer, expected = reference_context_tree(train_texts, depth), []
    for doc_id, text in rows:
        frequencies = [
            token_counts[token] for token in [*words(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((c + 1) / (token_counts.total() + len(token_counts) + 1))
            for c in frequencies
        )
        is_held_out = doc_id is not None and doc_id % 3 == 0
        n_known = sum(c > 0 for c in frequencies)
        exact_fields = (
            doc_id,
            is_held_out,
            len(frequencies),
            n_known,
            token_counts.total(),
        )
        expected.append((*exact_fields, base_score, ctw_scorer(text)))

    actual = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") % 3 == 0, depth
    ).collect()
    actual, expected = (
        sorted(results, key=lambda row: str(row[:3])) for results in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:7] == pytest.approx(expected_row[5:], rel=1e-6)


def test_in_domain_text_has_fewer_bits_per_byte_than_out_of_domain(spark):
    out_of_domain_text = generate_text(0, 200, ["zx", "qy", "wu", "jb"])
    rows = [
        (-2, out_of_domain_text),
        *((i, generate_text(i + 1, 200)) for i in range(-1, 40)),
    ]
    scored_df = score_documents(create_documents_df(spark, rows), F.col("doc_id") < 0)
    bits_per_byte = dict(scored_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 2.5 < 6 < bits_per_byte[-2]


def test_empty_training_set(spark):
    assert score_documents(create_documents_df(spark, []), F.lit(False)).count() == 0
    (row,) = score_documents(
        create_documents_df(spark, [(1, "ab c")]), F.lit(True)
    ).collect()
    assert tuple(row) == pytest.approx((1, True, 3, 0, 0, 0, -40 * math.log10(2), 8))
