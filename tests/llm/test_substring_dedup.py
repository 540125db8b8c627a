"""Test seed-and-extend substring deduplication against a brute-force n-gram lookup."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
    words,
)
from tillwise.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_substring_dedup(rows: list[tuple], width: int) -> Counter:
    def enumerate_ngrams(tokens):
        return enumerate(
            tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        )

    min_id_by_ngram, result = {}, Counter()
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words(text) if doc_id is not None else []):
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate_ngrams(tokens)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(width)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        result[doc_id, len(tokens), len(removed_positions), deduped_text] += 1
    return result


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(2)
    passage = words(generate_text(0, 900))
    texts = []
    for seed in range(1, 40):
        start, length = rng.randrange(300), rng.choice([49, 50, 51, 120, 600])
        shared_span = passage[start : start + length]
        if seed % 3 == 0:
            shared_span = [
                "edited" if (start + i) % 70 == 0 else word
                for i, word in enumerate(shared_span)
            ]
        texts.append(
            f"{generate_text(seed, rng.randint(1, 300))} {'\n '.join(shared_span)} {generate_text(-seed, 9)}"
        )
    rows = [*enumerate(texts * 2), *edge_case_documents()]
    assert collect_row_counts(
        remove_duplicate_spans(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "anchor"), [(12, 3), (9, 9)])
def test_matches_brute_force_with_high_frequency_anchors(
    spark, monkeypatch, width, anchor
):
    monkeypatch.setattr("tillwise.llm.substring_dedup.BLOCK_WORDS", 8)
    rng = random.Random(width)
    rows = [
        (i // 2, " ".join(rng.choices("ab", k=rng.randrange(70)))) for i in range(80)
    ]
    deduped_df = remove_duplicate_spans(create_documents_df(spark, rows), width, anchor)
    assert collect_row_counts(
        deduped_df, *RESULT_COLUMNS
    ) == brute_force_substring_dedup(rows, width)


def test_duplicate_span_is_reported_once_at_full_length(spark):
    passage = generate_text(0, 700)
    rows = [
        (5, f"{generate_text(1, 100)} {passage} end"),
        (8, f"two words {passage} other"),
    ]
    spans_df = find_duplicate_spans(create_documents_df(spark, rows))
    assert collect_row_counts(spans_df, "doc_id", "start", "end", "source_id") == {
        (8, 2, 702, 5): 1
    }


def test_empty_table(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).count() == 0
