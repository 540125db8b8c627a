"""Connected components: in-memory union-find and a distributed algorithm over an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_skewed_with_counts
from tillwise.sources.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place. Invariant: ``roots`` maps each item to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``(a, b)`` to ``root``, its component's minimum.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014),
    which converges in few iterations even on long chains. Neighbour lists are never collected:
    the minimum neighbour is computed by aggregation and attached with a salted join.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        edges = materialize(edges.distinct())
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        neighbour_stats = _min_neighbours(edges.union(reversed_edges))
        if neighbour_stats.filter("least < node AND count > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")
        large_star_edges = join_skewed_with_counts(
            reversed_edges, neighbour_stats, "node", ["other"]
        ).selectExpr("other AS node", "least(node, least) AS other")
        large_star_stats = _min_neighbours(large_star_edges)
        edges = (
            join_skewed_with_counts(
                large_star_edges, large_star_stats, "node", ["other"]
            )
            .selectExpr("if(other = least, node, other) AS node", "least")
            .withColumnRenamed("least", "other")
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min("other").alias("least")
    degree = F.count("*").alias("count")
    return materialize(edges.groupBy("node").agg(min_neighbour, degree))
