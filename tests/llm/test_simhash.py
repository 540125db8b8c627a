"""Test SimHash, BK-tree search and connected components against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.made_up import (
    CLASHING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
    words,
)
from tillwise.llm.bk_trees import build_forest, search_forest
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import (
    _build_band_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tillwise.sources.tables import create_local_dataframe


def reference_simhash(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    fingerprint = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def within_hamming_radius(
    left: np.ndarray, right: np.ndarray, radius: int = 3
) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius


def reachability_matrix(fingerprints: list[int] | np.ndarray) -> np.ndarray:
    reachable = within_hamming_radius(*[np.array(fingerprints)] * 2)
    while (
        (next_reachable := reachable @ reachable.astype(float) > 0) != reachable
    ).any():
        reachable = next_reachable
    return reachable


def clustered_fingerprints() -> np.ndarray:
    """Generate one dense fingerprint cluster plus random walks that flip 1-5 bits per step."""
    rng = random.Random(5)
    fingerprints = set(range(200))
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def near_duplicate_documents() -> list[tuple[int | None, str | None]]:
    texts = [
        generate_text(group, 600) + " x" * (i % 2) + f" {i}"
        for group in range(5)
        for i in range(9)
    ]
    return [
        *enumerate(texts[::-1]),
        (77, texts[0].replace("a", "A")),
        *edge_case_documents(),
    ]


def test_bk_tree_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr("tillwise.llm.bk_trees._MAX_FRONTIER", 500)
    fingerprints = clustered_fingerprints()
    offsets = np.array([0, 1, 300, len(fingerprints)])
    tree_ids = np.arange(len(fingerprints)) % 3
    match_batches = search_forest(
        fingerprints,
        build_forest(fingerprints, offsets),
        offsets,
        fingerprints,
        tree_ids,
        4,
    )
    in_tree = tree_ids[:, None] == np.repeat(range(3), np.diff(offsets))
    expected = np.argwhere(
        within_hamming_radius(fingerprints, fingerprints, 4) & in_tree
    ).tolist()
    assert (
        sorted(
            pair for batch in match_batches for pair in np.column_stack(batch).tolist()
        )
        == expected
    )


@pytest.mark.parametrize("bits", [0, 10, 20, 28])
def test_three_bit_flips_leave_at_least_one_band_unchanged(bits):
    band_masks = np.array(_build_band_masks(3, bits)).view(np.uint64)
    flip_masks = np.array(
        [sum(1 << b for b in positions) for positions in combinations(range(64), 3)],
        np.uint64,
    )
    assert (flip_masks[:, None] & band_masks == 0).any(axis=1).all()
    assert np.bitwise_count(band_masks).min() >= bits


@pytest.mark.usefixtures("as_if_large")
def test_skewed_shards_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr("tillwise.llm.simhash.SHARD_SIZE", 16)
    monkeypatch.setattr("tillwise.llm.simhash.TREE_SIZE", 20)
    fingerprints = clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, fingerprints[:, None].tolist(), "fingerprint bigint"
    )
    expected_roots = {
        node: fingerprints[reachable].min()
        for node, reachable in zip(
            fingerprints, reachability_matrix(fingerprints), strict=True
        )
    }
    components_df = connected_components(build_fingerprint_edges(fingerprints_df, 3))
    assert collect_row_counts(components_df) == {
        pair: 1 for pair in expected_roots.items() if pair[0] != pair[1]
    }


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(3).sample(range(120), 120)
    components_df = connected_components(
        create_local_dataframe(spark, pairwise(nodes), "a bigint, b bigint")
    )
    assert collect_row_counts(components_df) == {(node, 0): 1 for node in range(1, 120)}


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = near_duplicate_documents()
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected = Counter()
    min_id_by_component = {}
    reachability = reachability_matrix(fingerprints)
    for (doc_id, _), fingerprint, reachable in zip(
        rows, fingerprints, reachability, strict=True
    ):
        member_ids = {rows[i][0] for i in np.flatnonzero(reachable)} - {None}
        min_id_by_component[reachable.argmax()] = min(member_ids, default=None)
        expected[doc_id, fingerprint, min(member_ids, default=None)] += 1
    assert len(min_id_by_component) < len(set(fingerprints))

    docs = create_documents_df(spark, rows)
    assert collect_row_counts(find_near_duplicate_groups(docs)) == expected
    deduped_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        min_id_by_component.values()
    )
    assert {tuple(row) for row in deduped_rows} <= {
        (*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows
    }


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
