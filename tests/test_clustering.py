"""Compare fitted clustering models with brute-force NumPy references."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import pairwise, permutations

import numpy as np
import pytest

from tests.made_up import write_tables
from tests.support import (
    SQL,
    reference_silhouettes,
    assert_same_rows,
    assert_kmeans_converged,
    to_pandas_by_customer,
    cluster_means,
    pairwise_distances,
    expected,
    run_sql,
)
from tillwise.clustering import kmeans
from tillwise.clustering.model import ClusterModel
from tillwise.clustering.points import cached_points
from tillwise.clustering.scaling import FeatureSpace
from tillwise.clustering.stability import Stability, match_clusters
from tillwise.clustering.sweep import sweep_k
from tillwise.plans import clustering
from tillwise.plans.calendar import AS_OF
from tillwise.schemas import CLUSTER_COUNTERS, CLUSTER_FEATURES
from tillwise.sources.tables import create_local_dataframe, read_tables


@pytest.fixture(params=["medium_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def scaled_points(folder: str) -> np.ndarray:
    return to_pandas_by_customer(expected(folder, "standardize_features")).to_numpy()


def standardize_vectors(folder: str, vectors: np.ndarray) -> np.ndarray:
    raw = to_pandas_by_customer(expected(folder, "customer_features"))[
        list(CLUSTER_FEATURES)
    ].to_numpy(float)
    return (vectors - raw.mean(axis=0)) / raw.std(axis=0)


def create_feature_space(spark, points, partitions: int = 3) -> FeatureSpace:
    rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    features_df = create_local_dataframe(
        spark, rows, "customer_id bigint, monetary double, visits double"
    )
    return FeatureSpace.fit(features_df.repartition(partitions), ["monetary", "visits"])


def collect_assignments(
    space: FeatureSpace, fit: kmeans.Clustering
) -> tuple[np.ndarray, np.ndarray]:
    assignments = to_pandas_by_customer(fit.assign(space.scaled, space.columns))
    return assignments[space.columns].to_numpy(), assignments.kmeans_cluster.to_numpy()


def make_blobs(cluster_size: int) -> np.ndarray:
    centres = np.repeat([[0, 0], [10, 30], [20, 0]], cluster_size, axis=0)
    return centres + np.random.default_rng(0).normal(size=centres.shape)


def test_kmeans_converges_to_low_cost_optimum(spark, folder):
    actual = to_pandas_by_customer(clustering.kmeans_clusters(spark, folder))
    distances = assert_kmeans_converged(
        scaled_points(folder), actual.kmeans_cluster.to_numpy(), 5
    )
    np.testing.assert_allclose(actual.distance, distances, atol=1e-9)


def test_kmeans_on_large_skewed_dataset(spark, monkeypatch):
    """Partitioning does not affect the fit, with one outlier and a third of the points equal."""
    points = np.random.default_rng(1).lognormal(size=(48_000, 2))
    points[::3], points[1] = [1, 1], [2_000, 0]
    space = create_feature_space(spark, points)
    repartitioned = create_feature_space(spark, points[::-1], partitions=7)
    fit = kmeans.cluster_buyers(space, 5)
    scaled, labels = collect_assignments(space, fit)
    assert (assert_kmeans_converged(scaled, labels, 5) ** 2).sum() == pytest.approx(
        fit.cost
    )
    assert list(np.flatnonzero(labels == 4)) == [1]
    monkeypatch.setattr("tillwise.clustering.points.MAX_COLLECTED_TASKS", 0)
    np.testing.assert_allclose(
        kmeans.cluster_buyers(repartitioned, 5).means, fit.means, atol=1e-9
    )


def test_each_initialization_runs_on_all_points_until_convergence(spark, monkeypatch):
    original_step, iterations = kmeans.lloyd_step, []

    def record_step(points, runs):
        iterations.append(list(zip(runs, original_step(points, runs), strict=True)))
        return [result for _, result in iterations[-1]]

    monkeypatch.setattr(kmeans, "lloyd_step", record_step)
    sweep_k(
        create_feature_space(spark, np.random.default_rng(2).normal(size=(7_000, 2))),
        [3, 6],
    )
    assert Counter(len(run.centres) for run, _ in iterations[0]) == {3: 10, 6: 10}
    assert len({run.centres.tobytes() for run, _ in iterations[0]}) == 20
    for iteration, next_iteration in pairwise([*iterations, []]):
        assert all(fit.sizes.sum() == 7_000 for _, (fit, _) in iteration)
        assert len(next_iteration) == sum(
            not run.last or n_reassigned > 14 for run, (_, n_reassigned) in iteration
        )


def test_resamples_share_one_cached_dataframe(spark):
    space = create_feature_space(spark, make_blobs(10))
    with cached_points(space, samples=["true", "customer_id < 12", "false"]) as points:
        assert points.frame.count() == 30
        assert points.groups == {0: (30, 30), 1: (12, 12)}


def test_points_are_cached_in_packed_batches(spark):
    space = create_feature_space(spark, make_blobs(1_000))
    with cached_points(space) as points:
        assert points.packed.is_cached and points.packed.count() == 1
        assert_same_rows(
            points.frame.select(space.columns), space.scaled.select(space.columns)
        )


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    initial_centres = np.array([[-1.0, -1.0], [0.5, 0.5], [99.0, 99.0]])
    monkeypatch.setattr(kmeans, "seed_centres", lambda *_: {(0, 3): [initial_centres]})
    space = create_feature_space(spark, make_blobs(50))
    assert list(kmeans.cluster_buyers(space, 3).sizes) == [50, 50, 50]


def test_k_is_limited_by_distinct_vectors_and_customer_count(spark):
    space = create_feature_space(spark, [[1, 0], [1, 0], [2, 0], [5, 0], [5, 0]])
    assert list(kmeans.cluster_buyers(space, 5).sizes) == [2, 1, 2]
    assert list(sweep_k(space).fits) == [2, 3]
    assert sweep_k(create_feature_space(spark, [[1, 0], [2, 0]])).best_k is None


def test_silhouette_matches_hand_computed_value(spark):
    sweep = sweep_k(
        create_feature_space(spark, [[value, 0] for value in (0, 1, 4, 5, 20)]), [3]
    )
    assert sweep.silhouettes[3] == pytest.approx((7 / 9 + 5 / 7) * 2 / 5, abs=1e-5)


def test_sweep_recovers_synthetic_clusters(spark):
    space = create_feature_space(spark, make_blobs(200))
    sweep = sweep_k(space)
    assert sweep.best_k == 3
    assert list(collect_assignments(space, sweep.fits[3])[1]) == list(
        np.repeat([0, 1, 2], 200)
    )


def test_sweep_matches_brute_force(spark, folder, tmp_path):
    space = FeatureSpace.of_buyers(
        *read_tables(spark, folder, "txns", "behavior"), AS_OF
    )
    fits = sweep_k(space).fits
    rows = clustering.k_sweep(spark, folder, str(tmp_path)).collect()
    centres = (
        spark.read.parquet(f"{tmp_path}/centres").sort("kmeans_cluster").toPandas()
    )
    assert [row.k for row in rows] == [2, 3, 4, 5, 6, 7]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for k, cost, silhouette, _ in rows:
        points, labels = collect_assignments(space, fits[k])
        assert cost == pytest.approx(
            (assert_kmeans_converged(points, labels, k) ** 2).sum()
        )
        assert silhouette == pytest.approx(
            reference_silhouettes(points, labels).mean(), abs=0.005
        )
        stored_centres = centres[centres.k == k][space.columns]
        np.testing.assert_allclose(
            stored_centres, cluster_means(points, labels), atol=1e-9
        )


def test_segment_silhouette_matches_brute_force(spark, folder):
    segments = to_pandas_by_customer(
        expected(folder, "rfm_segments_quantile")
    ).rfm_segment.to_numpy()
    scores = reference_silhouettes(scaled_points(folder), segments)
    rows = clustering.segment_silhouette(spark, folder).collect()
    assert {row.rfm_segment for row in rows} == {*segments, "All"}
    for segment, n_customers, silhouette in rows:
        segment_scores = scores if segment == "All" else scores[segments == segment]
        assert (n_customers, silhouette) == (
            len(segment_scores),
            pytest.approx(segment_scores.mean(), abs=0.005),
        )


def test_squared_silhouette_matches_brute_force(spark, odd_data):
    actual = to_pandas_by_customer(clustering.silhouette_squared(spark, odd_data))
    points = scaled_points(odd_data)
    personas = actual.persona_id.to_numpy()
    for row, sq_distances in zip(
        actual.itertuples(), pairwise_distances(points, points) ** 2, strict=True
    ):
        mask = personas == row.persona_id
        between, next_persona_id = min(
            (sq_distances[personas == p].mean(), p) for p in set(personas[~mask])
        )
        within = (
            sq_distances[mask].sum() / (mask.sum() - 1) if mask.sum() > 1 else between
        )
        assert row.next_persona_id == next_persona_id
        assert row.silhouette == pytest.approx(
            (between - within) / max(between, within)
        )


def test_identical_customers(spark, tmp_path):
    txns = [
        (n, n, date(2024, 3, 1), Decimal("0.1"), None, None, None) for n in range(12)
    ]
    folder = write_tables(tmp_path, {"txns": txns})
    scatter_df = (
        clustering.cluster_scatter(spark, folder).drop("customer_id").distinct()
    )
    assert scatter_df.collect() == [(0, 0, 0, "Regular")]
    assert {
        row.silhouette for row in clustering.segment_silhouette(spark, folder).collect()
    } == {0}
    assert clustering.pca_explained_variance(spark, folder).collect() == []


def test_coincident_segments_have_zero_silhouette(spark, tmp_path):
    txns = [
        (n, n, None, Decimal("0.1" if n < 58 else n), *[None] * 3) for n in range(60)
    ]
    folder = write_tables(tmp_path, {"txns": txns})
    scores = {
        row[0]: row[2] for row in clustering.segment_silhouette(spark, folder).collect()
    }
    assert scores["At Risk"] == scores["Potential"] == 0 and scores["Loyal"] < 0


def test_pca_matches_svd(spark, folder):
    points = scaled_points(folder)
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    projection = to_pandas_by_customer(clustering.pca_projection(spark, folder))
    np.testing.assert_allclose(projection, points @ axes.T, atol=1e-8)
    summary = clustering.pca_explained_variance(spark, folder).toPandas()
    assert list(summary.feature) == list(CLUSTER_FEATURES) * 2
    np.testing.assert_allclose(summary.loading, axes.ravel(), atol=1e-9)
    variance_ratios = np.repeat(
        singular_values[:2] ** 2 / (singular_values**2).sum(), 9
    )
    np.testing.assert_allclose(summary.explained_variance_ratio, variance_ratios)


def test_kmeans_from_personas_matches_reference_lloyd(spark, folder):
    personas = (
        run_sql(folder, "FROM personas ORDER BY persona_id")
        .to_pandas()
        .set_index("persona_id")
    )
    personas = personas[list(CLUSTER_FEATURES)].replace(np.inf, np.nan).dropna()
    points = scaled_points(folder)
    centres = standardize_vectors(folder, personas.to_numpy())
    centre_shifts = []
    while not centre_shifts or centre_shifts[-1] > 1e-4:
        labels = pairwise_distances(points, centres).argmin(axis=1)
        prev_centres = centres.copy()
        centres[np.unique(labels)] = cluster_means(points, labels)
        centre_shifts.append(((centres - prev_centres) ** 2).sum())
    actual = to_pandas_by_customer(clustering.kmeans_from_personas(spark, folder))
    distances = pairwise_distances(points, centres)
    assert set(actual["rounds"]) == {len(centre_shifts)}
    assert list(actual.persona_id) == list(personas.index[distances.argmin(axis=1)])
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)


def test_channels_are_clustered_independently(spark, folder, monkeypatch):
    """Lower the thresholds to cover both small groups and multiple batches of large groups."""
    monkeypatch.setattr("tillwise.clustering.per_group.SMALL_GROUP_ROWS", 18)
    monkeypatch.setattr("tillwise.clustering.per_group.GROUPS_PER_FIT", 3)
    actual = to_pandas_by_customer(clustering.kmeans_per_channel(spark, folder))
    points = scaled_points(folder)
    assert actual.channel.equals(
        to_pandas_by_customer(expected(folder, "customer_features")).channel
    )
    for indices in actual.groupby("channel", dropna=False).indices.values():
        k = min(3, len(np.unique(points[indices], axis=0)))
        distances = assert_kmeans_converged(
            points[indices], actual.kmeans_cluster.to_numpy()[indices], k
        )
        np.testing.assert_allclose(
            actual.distance.to_numpy()[indices], distances, atol=1e-9
        )


def test_channel_clusters_are_independent_of_small_group_threshold(
    spark, medium_data, monkeypatch
):
    def cluster_with_threshold(threshold: int):
        monkeypatch.setattr("tillwise.clustering.per_group.SMALL_GROUP_ROWS", threshold)
        return clustering.kmeans_per_channel(spark, medium_data)

    assert_same_rows(cluster_with_threshold(0), cluster_with_threshold(10**9))


def test_saved_model_scores_updated_customers(spark, folder, tmp_path):
    actual = to_pandas_by_customer(
        clustering.score_with_saved_model(spark, folder, str(tmp_path))
    )
    old_labels = actual.old_cluster.dropna().astype("int32")
    assert old_labels.equals(
        to_pandas_by_customer(clustering.kmeans_clusters(spark, folder)).kmeans_cluster
    )
    updated_features_sql = f"""
        SELECT customer_id, DATE '2025-04-01' - max(txn_date), count(*), sum(amount)::DOUBLE,
               {", ".join(CLUSTER_COUNTERS)}
        FROM ({SQL["append_txn_feed"]}) LEFT JOIN ({SQL["upsert_behavior"]}) USING (customer_id)
        WHERE customer_id IS NOT NULL GROUP BY ALL"""
    points = standardize_vectors(
        folder,
        to_pandas_by_customer(run_sql(folder, updated_features_sql))
        .fillna(0)
        .to_numpy(float),
    )
    distances = pairwise_distances(
        points, cluster_means(scaled_points(folder), old_labels.to_numpy())
    )
    assert list(actual.new_cluster) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(actual.distance, distances.min(axis=1))
    assert (
        ClusterModel.load(spark, f"{tmp_path}/cluster_model").scaler.features
        == CLUSTER_FEATURES
    )
    with pytest.raises(FileNotFoundError):
        ClusterModel.load(spark, f"{tmp_path}/elsewhere")


def test_stability_distinguishes_clusters_from_noise(spark):
    blob_stability = Stability.measure(create_feature_space(spark, make_blobs(100)))
    assert blob_stability.per_buyer().drop(
        "customer_id", "kmeans_cluster"
    ).distinct().collect() == [(1, 1, 3, 1)]
    assert {
        row.k: row.chosen_share
        for row in blob_stability.per_k().collect()
        if row.chosen_share
    } == {3: 1}

    noise_stability = Stability.measure(
        create_feature_space(spark, np.random.default_rng(0).normal(size=(300, 2)))
    )
    metrics = to_pandas_by_customer(noise_stability.per_buyer())
    k = noise_stability.original.best_k
    assert metrics.k_agreement.max() < 0.9 and metrics.cluster_jaccard.mean() < 0.9

    for row in noise_stability.per_k().collect():
        refit_scores = [refit.silhouettes[row.k] for refit in noise_stability.refits]
        assert len(refit_scores) == 8
        assert (
            min(refit_scores)
            == row.min_silhouette
            < row.max_silhouette
            == max(refit_scores)
        )

    points, labels = collect_assignments(
        noise_stability.space, noise_stability.original.fits[k]
    )
    agreements, jaccard_scores = [], []
    for refit in noise_stability.refits:
        refit_labels = pairwise_distances(points, refit.fits[k].centres).argmin(axis=1)
        permuted_labels = (
            np.array(mapping)[refit_labels] for mapping in permutations(range(k))
        )
        refit_labels = max(
            permuted_labels, key=lambda candidate: (candidate == labels).sum()
        )
        agreements.append(refit_labels == labels)
        jaccard_scores.append(
            [
                np.mean(agreements[-1][(refit_labels == c) | (labels == c)])
                for c in range(k)
            ]
        )
    np.testing.assert_allclose(metrics.buyer_agreement, np.mean(agreements, axis=0))
    np.testing.assert_allclose(
        metrics.cluster_jaccard, np.mean(jaccard_scores, axis=0)[labels]
    )


def test_stability_uses_clusters_from_full_dataset_fit(spark, odd_data):
    metrics = to_pandas_by_customer(clustering.cluster_stability(spark, odd_data))
    scatter = to_pandas_by_customer(clustering.cluster_scatter(spark, odd_data))
    assert metrics.kmeans_cluster.equals(scatter.kmeans_cluster)
    (best,) = clustering.k_stability(spark, odd_data).where("is_best").collect()
    assert set(zip(metrics.chosen_k, metrics.k_agreement)) == {
        (best.k, best.chosen_share)
    }


def test_clusters_are_matched_one_to_one():
    matches, jaccard = match_clusters(np.array([[0, 8, 0], [1, 2, 0], [0, 0, 5]]))
    assert list(matches) == [1, 0, 2] and list(jaccard) == pytest.approx(
        [0.8, 1 / 3, 1]
    )
