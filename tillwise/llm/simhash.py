"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before the search, so exact duplicates are searched only once. Each
fingerprint is split into blocks of bits. Two fingerprints within Hamming distance k differ in at
most k blocks, so each is assigned to one *shard* per combination of blocks that could match (Manku,
Jain and Das Sarma, 2007) and probes only the trees in those shards. Oversized shards are split into
multiple trees, which are all probed in separate tasks, so the search has no false negatives.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_slices, nest, unnest
from tillwise.llm.bk_trees import build_forest, search_forest
from tillwise.llm.components import connected_components, union_sets
from tillwise.llm.documents import (
    KEY_TYPE,
    document_key,
    fetch_documents,
    sanitize_text,
    exclude_keys,
)
from tillwise.llm.words import LOWER_CASE, Words, split_words
from tillwise.operators.joins import broadcast_if_small, join_skewed_with_counts
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

HASH_SEED = 42
# Target average number of fingerprints per shard, and per tree when an oversized shard is split
# into multiple trees.
SHARD_SIZE, TREE_SIZE = 256, 2048


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``key`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated as a single
    shingle, and a text with no words has a fingerprint of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["key"],
            _compute_simhash(split_words(batch["text"], LOWER_CASE), shingle_words),
        ]

    texts = docs.select(document_key(), sanitize_text())
    return map_slices(texts, fingerprint_batch, f"key {KEY_TYPE}, fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ID in the connected component.

    Null and empty texts have a fingerprint of zero and are matched normally. Rows with a null ID
    are also matched, but ``component_id`` is null only if every ID in the component is null.
    Duplicate rows each produce an output row, long texts are not truncated, empty input returns no
    rows, and extra columns are ignored.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    return assignments.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Ties are broken by content hash. Exactly one row is kept per group, even if rows are identical.
    """
    grouped = _assign_components(docs, shingle_words, max_distance).groupBy(
        "key", "keeper"
    )
    key_counts = grouped.agg(F.count("*").alias("n_rows"))
    duplicates = materialize(key_counts.filter("key != keeper OR n_rows > 1"))
    unique_docs = exclude_keys(docs, duplicates)
    duplicated_canonical_keys = duplicates.filter("key = keeper")
    if duplicated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        fetch_documents(docs, duplicated_canonical_keys).select("document.*")
    )


def build_fingerprint_edges(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges ``(a, b)`` from a materialized DataFrame of distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within Hamming distance
    ``radius``. Each task reduces its matches to a spanning forest to avoid emitting every pair in a
    dense cluster.
    """
    if not 0 <= radius < 32:
        raise ValueError("the distance must lie between 0 and 31 bits")
    trees = materialize(_build_shard_trees(distinct_fingerprints, radius))
    # Edges are undirected, so each node only probes its own tree and later trees in the same shard.
    probes = trees.selectExpr(
        "shard", "explode(sequence(tree, trees - 1)) AS tree", "nodes AS probes"
    ).repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), "shard", "tree"
    )

    def search_trees(batches):
        for batch in batches:
            (nodes, node_offsets), (queries, query_offsets) = unnest(
                batch["nodes"]
            ), unnest(batch["probes"])
            nodes, edges, queries = map(
                np.asarray, (nodes, batch["edges"].flatten(), queries)
            )
            tree_indices = np.repeat(np.arange(len(batch)), np.diff(query_offsets))
            values, value_indices = np.unique(
                np.r_[nodes, queries], return_inverse=True
            )
            roots = np.arange(len(values))
            for query_idx, node_idx in search_forest(
                nodes, edges, node_offsets, queries, tree_indices, radius
            ):
                union_sets(
                    roots,
                    value_indices[len(nodes) + query_idx],
                    value_indices[node_idx],
                )
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[has_parent], "b": values[roots[has_parent]]}
            )

    tree_lookup = broadcast_if_small(trees.select("shard", "tree", "nodes", "edges"))
    return probes.join(tree_lookup, ["shard", "tree"]).mapInArrow(
        search_trees, "a bigint, b bigint"
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``keeper``)."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(build_fingerprint_edges(distinct_fingerprints, radius))
    members = distinct_fingerprints.join(
        broadcast_if_small(roots.withColumnRenamed("node", "fingerprint")),
        "fingerprint",
        "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    duplicate_groups = materialize(
        members.groupBy("root")
        .agg(
            F.min("first").key.alias("keeper"),
            F.count("*").alias("count"),
            F.sum("n_rows"),
        )
        .filter(F.col("sum(n_rows)") > 1)
        .select("root", "keeper", "count")
    )
    canonical_keys = join_skewed_with_counts(
        members, duplicate_groups, "root", ["fingerprint"]
    ).select("fingerprint", "keeper", F.col("n_rows").alias("count"))
    assignments = join_skewed_with_counts(
        fingerprints, materialize(canonical_keys), "fingerprint", ["key"], "left"
    )
    return assignments.withColumn("keeper", F.coalesce("keeper", "key"))


def _build_shard_trees(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign fingerprints to shards and build the BK-trees for each shard."""
    shards_per_band = max(1, distinct_fingerprints.count() // SHARD_SIZE)
    shard_ids = [
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(shards_per_band)
        )
        + band * shards_per_band
        for band, mask in enumerate(
            _build_band_masks(radius, math.log2(shards_per_band))
        )
    ]
    sharded = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    shard_sizes = (
        sharded.groupBy("shard")
        .count()
        .withColumn("trees", F.ceil(F.col("count") / TREE_SIZE))
    )
    oversized_shards = materialize(shard_sizes.filter("trees > 1"))
    tree_nodes = (
        join_skewed_with_counts(
            sharded, oversized_shards, "shard", ["fingerprint"], "left"
        )
        .fillna({"trees": 1})
        .groupBy(
            "shard", "trees", F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )

    def build_trees(batches):
        for batch in batches:
            nodes, offsets = unnest(batch["nodes"])
            edges = build_forest(nodes.to_numpy(), offsets)
            yield batch.append_column("edges", nest(edges, offsets))

    return tree_nodes.mapInArrow(
        build_trees, f"{tree_nodes.schema.toDDL()}, edges array<bigint>"
    )


def _build_band_masks(radius: int, min_bits: float) -> list[int]:
    """Build masks of at least ``min_bits`` bits so values within ``radius`` match on some mask."""
    if min_bits == 0:
        return [0]
    n_blocks = next(
        (n for n in range(radius + 1, 64) if (n - radius) * (64 // n) >= min_bits), 64
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(band_blocks) for band_blocks in combinations(blocks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(words: Words, shingle_words: int) -> np.ndarray:
    starts, stops, text_indices = words.shingles(shingle_words)
    shingles = words.phrases(starts, stops)
    n_texts = len(words.bounds) - 1
    n_shingles = np.bincount(text_indices, minlength=n_texts)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    # Per-byte histograms need only 8 passes, compared with 64 for counting each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * n_texts).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
