"""Select the number of clusters by silhouette score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering.kmeans import (
    DEFAULT_SETTINGS,
    Clustering,
    KMeansSettings,
    fit_kmeans,
)
from tillwise.clustering.points import GLOBAL_GROUP, CachedPoints, cached_points
from tillwise.clustering.scaling import FeatureSpace, Scaler
from tillwise.clustering.silhouette import cell_anchors, mean_silhouettes
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_local_dataframe

CANDIDATE_KS = range(2, 8)


@dataclass(frozen=True)
class Sweep:
    """The fitted clustering and mean silhouette for each feasible k."""

    fits: Mapping[int, Clustering]
    silhouettes: Mapping[int, float]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette, the smallest on a tie; None if no k was feasible."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def scores(self, spark: SparkSession) -> DataFrame:
        """Return one row per k with its cost, its silhouette and whether it is the best."""
        best_k = self.best_k
        rows = [
            (k, fit.cost, self.silhouettes[k], k == best_k)
            for k, fit in self.fits.items()
        ]
        ddl = "k int, cost double, silhouette double, is_best boolean"
        return create_local_dataframe(spark, rows, ddl).coalesce(1)

    def centres(self, spark: SparkSession, scaler: Scaler) -> DataFrame:
        """Return one row per k and cluster with its size and its unscaled and scaled means."""
        rows = [
            (
                k,
                cluster,
                int(fit.sizes[cluster]),
                *(scaler.means + mean * scaler.deviations),
                *mean,
            )
            for k, fit in self.fits.items()
            for cluster, mean in enumerate(fit.means)
        ]
        features_ddl = ", ".join(
            f"{name} double" for name in (*scaler.features, *scaler.columns)
        )
        return create_local_dataframe(
            spark, rows, f"k int, kmeans_cluster int, customers bigint, {features_ddl}"
        )


def sweep_k(
    space: FeatureSpace,
    ks: Sequence[int] = CANDIDATE_KS,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> Sweep:
    """Cluster all buyers for each of ``ks`` and score the results."""
    with cached_points(space) as points:
        return sweep_groups(points, ks, settings).get(GLOBAL_GROUP, Sweep({}, {}))


def sweep_groups(
    points: CachedPoints, ks: Sequence[int], settings: KMeansSettings
) -> dict[int, Sweep]:
    """Sweep all groups of points at once. Each k requires k distinct vectors and k + 1 buyers."""
    if min(ks, default=2) < 2:
        raise ValueError("a silhouette needs at least two clusters")
    feasible_ks = {
        group: [k for k in sorted(set(ks)) if k <= min(stats.vectors, stats.size - 1)]
        for group, stats in points.groups.items()
    }
    group_ks = [(group, k) for group, k_values in feasible_ks.items() for k in k_values]
    fits, anchors = run_concurrently(
        points.frame.sparkSession,
        lambda: fit_kmeans(points, group_ks, settings),
        lambda: cell_anchors(points),
    )
    scores = mean_silhouettes(points, anchors, fits)
    return {
        group: Sweep(
            {k: fits[group, k] for k in k_values},
            {k: round(scores[group, k], 6) for k in k_values},
        )
        for group, k_values in feasible_ks.items()
    }
