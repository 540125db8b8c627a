"""Batched K-Means over multiple values of k and multiple initializations.

Fitting each initialization of each k separately would take thousands of passes over the buyers.
Instead, all runs share one pass per Lloyd iteration, and each stops once it has converged.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering import kernels
from tillwise.clustering.points import GLOBAL_GROUP, Points, cached_points
from tillwise.clustering.scaling import FeatureSpace
from tillwise.clustering.seeding import seed_centres
from tillwise.functions.literals import sql_literal
from tillwise.functions.vectors import squared_distance, with_nearest_centre

log = logging.getLogger(__name__)

# Over-relaxation: once a step's relative cost reduction falls below SLOW_GAIN, centre updates are
# scaled by OVERSHOOT. A factor below 2 still lowers the cost, and this roughly halves the passes
# spent in the slow final phase of convergence.
SLOW_GAIN, OVERSHOOT = 0.01, 1.8
# Clusters are numbered by their mean on this column, if present.
CLUSTER_ORDER_COLUMN = "z_monetary"


@dataclass(frozen=True)
class KMeansSettings:
    """K-Means parameters.

    A run converges once at most ``unsettled_share`` of the buyers would be reassigned.
    """

    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    unsettled_share: float = 0.002


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True)
class Clustering:
    """Per-cluster means, sizes and costs after assigning points to the nearest of ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @classmethod
    def single(cls, n_features: int) -> Clustering:
        """Create a single cluster at the origin, which is the mean of standardized points."""
        return cls(
            np.zeros((1, n_features)),
            np.zeros((1, n_features)),
            np.ones(1),
            np.zeros(1),
        )

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def cost(self) -> float:
        """The inertia: the sum of squared distances from each point to its cluster mean."""
        return float(self.costs.sum())

    @property
    def moves(self) -> np.ndarray:
        """The squared distance from each centre to the mean of its cluster."""
        return np.square(self.means - self.centres).sum(axis=1)

    @property
    def gain(self) -> float:
        """The cost reduction from moving each centre to its cluster mean."""
        return float(self.sizes @ self.moves)

    def assign(self, scaled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``kmeans_cluster`` and the ``distance`` to that cluster's mean."""
        return assign_clusters(
            scaled_df, columns, self.centres, sql_literal(self.means)
        )


class KMeansRun(NamedTuple):
    """The state of one run: its point group, next centres and previous clustering."""

    group: int
    centres: np.ndarray
    last: Clustering | None = None


def assign_clusters(
    scaled_df: DataFrame,
    columns: Sequence[str],
    centres: np.ndarray | str,
    means_expr: str,
) -> DataFrame:
    """Add the nearest of ``centres`` as ``kmeans_cluster``, and the ``distance`` to its mean."""
    return (
        with_nearest_centre(scaled_df, columns, centres, "kmeans_cluster")
        .withColumn("_mean", F.expr(f"{means_expr}[kmeans_cluster]"))
        .withColumn("distance", F.expr(f"sqrt{squared_distance(columns, '_mean')}"))
        .drop("_mean")
    )


def cluster_buyers(
    space: FeatureSpace, k: int, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Clustering:
    """Fit K-Means on all buyers, capping ``k`` at the number of distinct vectors."""
    if not space.size:
        return Clustering.single(len(space.columns))
    with cached_points(space) as points:
        k = min(k, points.groups[GLOBAL_GROUP].vectors)
        return fit_kmeans(points, [(GLOBAL_GROUP, k)], settings)[GLOBAL_GROUP, k]


def fit_kmeans(
    points: Points,
    group_k_pairs: Iterable[tuple[int, int]],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> dict[tuple[int, int], Clustering]:
    """Run all initializations to convergence and return the lowest-cost fit per (group, k)."""
    initial_centres = seed_centres(
        points, group_k_pairs, settings.starts, settings.seed
    )
    runs = [
        KMeansRun(group, centres)
        for (group, _), inits in initial_centres.items()
        for centres in inits
    ]
    active_runs, results = dict(enumerate(runs)), {}
    for _ in range(settings.max_iterations):
        steps = lloyd_step(points, list(active_runs.values()))
        for (index, run), (fit, n_reassigned) in zip(
            list(active_runs.items()), steps, strict=True
        ):
            converged_fit = _get_converged_clustering(
                fit,
                run.last,
                n_reassigned <= settings.unsettled_share * fit.sizes.sum(),
            )
            results[index] = converged_fit or fit
            if converged_fit:
                del active_runs[index]
            else:
                active_runs[index] = KMeansRun(run.group, _update_centres(fit), fit)
        if not active_runs:
            break
    else:
        log.warning(
            "%d K-Means starts had not settled after the last iteration",
            len(active_runs),
        )
    candidates = defaultdict(list)
    for index, fit in results.items():
        candidates[runs[index].group, fit.k].append(fit)
    return {
        key: _sort_clusters(min(fits, key=_rounded_cost), points)
        for key, fits in candidates.items()
    }


def lloyd_step(
    points: Points, runs: Sequence[KMeansRun]
) -> list[tuple[Clustering, float]]:
    """Compute every run's clustering from its centres in a single pass.

    Each result is paired with a reassignment count: the number of buyers that the run's previous
    clustering left closer to another cluster's mean than to their own.
    """
    if not runs:
        return []
    stacks = defaultdict(list)
    ks_by_group = defaultdict(list)
    for (group, k), run_batch in groupby(
        runs, lambda run: (run.group, len(run.centres))
    ):
        centre_sets = [
            (c, prev.centres, prev.means) if prev else (c, c, c)
            for _, c, prev in run_batch
        ]
        stacks[group].append(np.stack(centre_sets, axis=1))
        ks_by_group[group] += [k] * len(centre_sets)

    def compute_cluster_sums(block: kernels.PointBlock) -> np.ndarray:
        return np.vstack(
            [kernels.cluster_sums(block, *stack) for stack in stacks[block.group]]
        )

    width = len(points.columns) + 3
    group_sums = points.reduce(
        compute_cluster_sums,
        {g: (sum(ks), width) for g, ks in ks_by_group.items()},
        width,
    )
    run_sums = {
        group: iter(np.split(group_sums[group], np.cumsum(ks)))
        for group, ks in ks_by_group.items()
    }
    return [_summarize(centres, next(run_sums[group])) for group, centres, _ in runs]


def _summarize(centres: np.ndarray, sums: np.ndarray) -> tuple[Clustering, float]:
    """Return the clustering and reassignment count. An empty cluster's mean is its centre."""
    sizes = sums[:, 0]
    vector_sums = sums[:, 1:-2]
    sq_sums = sums[:, -2]
    reassigned = sums[:, -1]
    means = np.divide(
        vector_sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    costs = np.maximum(sq_sums - (vector_sums * means).sum(axis=1), 0)
    return Clustering(centres, means, sizes, costs), float(reassigned.sum())


def _get_converged_clustering(
    fit: Clustering, prev_fit: Clustering | None, within_tolerance: bool
) -> Clustering | None:
    """Return the clustering a run has converged to, or None if it has not converged."""
    if fit.sizes.all() and fit.gain <= kernels.ROUNDING_TOLERANCE * fit.cost:
        return fit
    return prev_fit if within_tolerance and prev_fit and prev_fit.sizes.all() else None


def _update_centres(fit: Clustering) -> np.ndarray:
    """Update centres from their means, reseeding empty clusters to split the highest-cost one."""
    centres = fit.means.copy()
    is_empty = fit.sizes == 0
    if not is_empty.any():
        is_slow = fit.gain < SLOW_GAIN * fit.cost
        return fit.centres + OVERSHOOT * (centres - fit.centres) if is_slow else centres
    split_idx = fit.costs.argmax()
    jitter = np.random.default_rng(fit.k).normal(size=centres[is_empty].shape)
    centres[is_empty] = (
        centres[split_idx]
        + jitter * np.sqrt(fit.costs[split_idx] / fit.sizes[split_idx]) / 100
    )
    return centres


def _rounded_cost(fit: Clustering) -> np.float32:
    """Round the cost so that runs differing only in summation order tie and the earliest wins."""
    return np.float32(fit.cost)


def _sort_clusters(fit: Clustering, points: Points) -> Clustering:
    order = np.argsort(
        fit.means[:, _cluster_order_axis(points.columns)].round(9), kind="stable"
    )
    return Clustering(
        fit.centres[order], fit.means[order], fit.sizes[order], fit.costs[order]
    )


def _cluster_order_axis(columns: Sequence[str]) -> int:
    """Return the index of the column used to number clusters in ascending order."""
    return columns.index(CLUSTER_ORDER_COLUMN) if CLUSTER_ORDER_COLUMN in columns else 0
