"""Test the per-block clustering kernels against brute-force results and check their memory use."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pytest

from tests.support import pairwise_distances
from tillwise.clustering import kernels


@pytest.fixture
def block() -> kernels.PointBlock:
    rng = np.random.default_rng(0)
    size = kernels.BLOCK_ROWS
    vectors = rng.normal(size=(size, 9))
    weights = rng.integers(1, 4, size).astype(float)
    random_bits = rng.integers(2**64, size=size, dtype=np.uint64)
    return kernels.PointBlock(0, vectors, weights, np.zeros(size, int), random_bits)


def measure_peak_memory(compute: Callable[[], np.ndarray]) -> tuple[np.ndarray, int]:
    tracemalloc.start()
    try:
        return compute(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def augment_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(vectors)), vectors, np.square(vectors).sum(axis=1)]


def test_cluster_sums_match_brute_force_including_ties(block):
    stacked_centroids = np.random.default_rng(1).normal(size=(3, 10, 7, 9))
    stacked_centroids[0, 0, :2] = 0
    actual = kernels.cluster_sums(block, *stacked_centroids).reshape(10, 7, -1)
    for sums, centroid_sets in zip(
        actual, stacked_centroids.swapaxes(0, 1), strict=True
    ):
        labels, old_labels, new_labels = (
            pairwise_distances(block.vectors, centroids).argmin(axis=1)
            for centroids in centroid_sets
        )
        member_weights = (labels == np.arange(7)[:, None]) * block.weights
        np.testing.assert_allclose(
            sums[:, :-1], member_weights @ augment_vectors(block.vectors), atol=1e-9
        )
        assert sums[:, -1].sum() == block.weights[old_labels != new_labels].sum()


def test_candidate_sampling_does_not_materialize_pairwise_differences(block):
    centroids = block.vectors[:80]
    candidates, peak_bytes = measure_peak_memory(
        lambda: kernels.sample_candidates(block, [centroids], np.uint64(1), 3)
    )
    expected_cost = (
        block.weights @ pairwise_distances(block.vectors, centroids).min(axis=1) ** 2
    )
    assert candidates[:, 0].sum() == pytest.approx(expected_cost, rel=1e-12)
    assert peak_bytes < len(centroids) * block.vectors.nbytes / 2


def test_existing_centroids_are_not_resampled(block):
    arrays = block.vectors, block.weights, block.labels, block.draws
    small_block = kernels.PointBlock(0, *(array[:50] for array in arrays))
    candidates = kernels.sample_candidates(
        small_block, [small_block.vectors], np.uint64(1), 3
    )
    assert not candidates[:, 0].any() and np.isinf(candidates[:, 1]).all()


def test_cell_moments_match_brute_force(block):
    rng = np.random.default_rng(2)
    size = len(block.weights)
    cells = rng.integers(5, size=size)
    labels = rng.integers(3, size=(size, 2))
    expected_moments = np.zeros((2, 3, 5, 66))
    upper_indices = np.triu_indices(11)
    for point, weight, cell, point_labels in zip(
        augment_vectors(block.vectors), block.weights, cells, labels
    ):
        expected_moments[[0, 1], point_labels, cell] += (
            weight * np.outer(point, point)[upper_indices]
        )
    actual = kernels.cell_moments(block, cells, labels, expected_moments.shape)
    np.testing.assert_allclose(actual, expected_moments, atol=1e-9)


def test_mean_distances_peak_memory_stays_near_output_size(block):
    singletons, (row_idx, col_idx) = block.vectors[:600], np.triu_indices(11)
    moments = (
        augment_vectors(singletons)[:, row_idx]
        * augment_vectors(singletons)[:, col_idx]
    )
    actual, peak_bytes = measure_peak_memory(
        lambda: kernels.mean_distances(block.vectors, moments)
    )
    np.testing.assert_allclose(
        actual, pairwise_distances(block.vectors, singletons), rtol=1e-5
    )
    assert peak_bytes < 1.5 * actual.nbytes
