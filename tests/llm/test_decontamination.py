"""Test the prefix-filtered join against a brute-force search of every item at every position."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
    words,
)
from tillwise.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tillwise.sources.tables import create_local_dataframe


def normalized_words(text: str | None) -> list[str]:
    return words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(tokens: list[str], n: int) -> list[tuple]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def create_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS passage")


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram, result = defaultdict(set), []
    for item_id, text in items:
        if tokens := normalized_words(text):
            for ngram in ngrams(tokens, min(10, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        tokens = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(tokens, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return result


def test_detection_matches_brute_force_and_contaminated_rows_are_dropped(spark):
    long_items = [generate_text(seed, 40) for seed in range(4)]
    edge_case_items = [
        "Two, WORDS!",
        "again " * 12,
        "b c d e f g h",
        "🐈🐈",
        "?!",
        None,
        long_items[0],
    ]
    items = [
        *enumerate(long_items + edge_case_items),
        (0, long_items[0]),
        (None, generate_text(9001, 30)),
    ]
    item_tokens = normalized_words(long_items[1])
    texts = [
        f"{generate_text(10, 30)} {long_items[0].replace(' ', ' -- ')} {generate_text(11, 5)}",
        " ".join(item_tokens[3:12]),
        " ".join(item_tokens[3:13]),
        " ".join([*item_tokens[:12], "other", *item_tokens[13:]]),
        "a b c d e f g h i",
        "b c d e f x c d e f g h",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    docs = create_documents_df(spark, rows)
    expected = brute_force_contamination(rows, items)
    assert [row[2] for row in expected[:6]] == [40, 0, 10, 39, 7, 0]

    report = detect_contamination(docs, create_benchmark_df(spark, items)).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in report) == Counter(
        expected
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    expected_clean = Counter(
        row for row, result in zip(rows, expected, strict=True) if not result[2]
    )
    assert collect_row_counts(clean_df, "doc_id", "text") == expected_clean


@pytest.mark.usefixtures("as_if_large")
def test_finds_partial_containment_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("tillwise.llm.bloom.MAX_SLOTS", 1)
    rng, expected = random.Random(8), {}
    items = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(2, 12)))) for i in range(25)
    ]
    rows = [
        (i, " ".join(rng.choices("abcdef", k=rng.randrange(40)))) for i in range(40)
    ]
    for item_id, item_text in items:
        item_shingles = ngrams(item_text.split(), 2)
        for doc_id, text in rows:
            doc_shingles = ngrams(text.split(), 2)
            windows = (
                set(doc_shingles[i : i + len(item_shingles)])
                for i in range(len(doc_shingles) + 1)
            )
            max_containment = max(
                len(window & set(item_shingles)) for window in windows
            ) / len(set(item_shingles))
            if max_containment >= 0.6:
                expected[doc_id, item_id, max_containment] = 1
    overlaps_df = find_overlaps(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        0.6,
        shingle_words=2,
    )
    assert (
        collect_row_counts(overlaps_df.groupBy("doc_id", "item_id").max("containment"))
        == expected
    )


def test_empty_tables(spark):
    assert (
        detect_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    (row,) = detect_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [])
