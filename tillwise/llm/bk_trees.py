"""Vectorized Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

Each edge is labelled with the Hamming distance between parent and child, and the child's entire
subtree is at that same distance from the parent. By the triangle inequality, a search that visits
a node at distance ``d`` only needs to follow edges labelled ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillwise.llm.batches import expand_ranges

# Exceeds the maximum distance, so (parent, distance) can be packed into one sortable integer.
_EDGES = 128
_MAX_FRONTIER = 1 << 16


def build_forest(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct ``values``, level by level, rooted at its first value.

    Returns each node's edge key, which packs the parent's index within the segment and the
    distance to that parent. Roots get -1.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(values), -1)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _EDGES + _hamming_distance(
            values[pending], values[parents]
        )
        unique_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_keys - roots[children] * _EDGES
        parents = children[inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return edges


def search_forest(
    values: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree and yield (query indices, value indices) within ``radius``."""
    edges = edges + np.repeat(offsets[:-1], np.diff(offsets)) * _EDGES
    children = np.argsort(edges)
    edges = edges[children]
    stack = [(np.arange(len(queries)), offsets[tree_ids])]
    while stack:
        query_ids, nodes = stack.pop()
        if len(query_ids) > _MAX_FRONTIER:
            stack += zip(
                np.array_split(query_ids, 2), np.array_split(nodes, 2), strict=True
            )
        elif len(query_ids):
            distance = _hamming_distance(queries[query_ids], values[nodes])
            yield query_ids[distance <= radius], nodes[distance <= radius]
            start = edges.searchsorted(
                nodes * _EDGES + np.maximum(distance - radius, 0)
            )
            stop = edges.searchsorted(
                nodes * _EDGES + np.minimum(distance + radius, 64), "right"
            )
            edge_indices, frontier_indices = expand_ranges(start, stop - start)
            stack.append((query_ids[frontier_indices], children[edge_indices]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
