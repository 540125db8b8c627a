"""Test that source mixing meets its targets with balanced, unbiased sampling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    collect_row_counts,
    words,
)
from tillwise.llm.cube import LANDING_UNITS, flight_phase
from tillwise.llm.mixing import round_robin_weights, mix_documents, plan_mix


def generate_corpus() -> list[tuple]:
    rng = random.Random(6)
    sources = (
        ["hot"] * 1500
        + ["Z"] * 200
        + ["\uffff"] * 150
        + ["🐈"] * 90
        + [None] * 60
        + ["a"] * 3
    )
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), source)
        for i, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "silent"),
        *((*row, "hot") for row in edge_case_documents()),
    ]


def reference_source_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng, n_trials = np.random.default_rng(1), 3000
    inclusion_probs = rng.random(40)
    sizes = np.r_[rng.integers(0, 500, 34), [7] * 6].astype(float)
    random_values = rng.integers(2**64, size=40 * n_trials, dtype=np.uint64)
    cell_ids = np.repeat(np.arange(n_trials), 40)
    updated_probs = flight_phase(
        np.tile(inclusion_probs, n_trials),
        np.tile(sizes, n_trials),
        random_values,
        cell_ids,
    ).reshape(n_trials, 40)
    assert 0 <= updated_probs.min() and updated_probs.max() <= 1
    assert (updated_probs % 1 > 0).sum(axis=1).max() <= LANDING_UNITS
    np.testing.assert_allclose(updated_probs.sum(axis=1), inclusion_probs.sum())
    np.testing.assert_allclose(updated_probs @ sizes, inclusion_probs @ sizes)
    np.testing.assert_allclose(updated_probs.mean(axis=0), inclusion_probs, atol=0.04)


def test_sources_meet_targets_regardless_of_partitioning(spark, monkeypatch, request):
    monkeypatch.setattr("tillwise.llm.mixing.CELL_ROWS", 100)
    rows = generate_corpus()
    weights = round_robin_weights(5, 2, 1)
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    docs = create_documents_df(spark, rows, ", source string")
    plan = plan_mix(docs, weights).collect()
    assert Counter(row[:3] for row in plan) == Counter(
        (i, s, len(words(t))) for i, t, s in rows
    )
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan
    )

    for source, target in reference_source_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        # The "hot" source needs a wider tolerance: one text is too large for the landing phase
        # to offset with other documents.
        tolerance = (
            max(row.size for row in source_rows) / 2
            if source == "hot"
            else 0.002 * target
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=tolerance
        )
        expected_copies = len(source_rows) * target / max(source_sizes[source], 1)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            expected_copies, abs=LANDING_UNITS
        )

    request.getfixturevalue("as_if_large")
    mixed_df = mix_documents(docs.repartition(7), weights)
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (r.doc_id,) for r in plan for _ in range(r.copies)
    )


def test_empty_table(spark):
    assert (
        mix_documents(
            create_documents_df(spark, [], ", source string"), round_robin_weights(1)
        ).count()
        == 0
    )
