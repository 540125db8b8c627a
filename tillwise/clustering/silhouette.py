"""Silhouette scores, computed in time linear in the number of buyers.

A buyer's silhouette is ``(b - a) / max(a, b)``, where ``a`` is the mean distance to the rest of
their cluster and ``b`` the smallest mean distance to another cluster (Rousseeuw, 1987). A naive
implementation compares all pairs. With squared distances it reduces exactly to each cluster's mean
and variance. For Euclidean distances each cluster is split into small cells, the members of each
cell are aggregated into moments, and every buyer is measured against those. No buyers are dropped
by sampling, and the means are within a few thousandths of the exact pairwise values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering import kernels
from tillwise.clustering.kmeans import Clustering, KMeansRun, lloyd_step
from tillwise.clustering.points import GLOBAL_GROUP, CachedPoints, cached_points
from tillwise.clustering.scaling import FeatureSpace
from tillwise.clustering.seeding import oversample_centres
from tillwise.functions.literals import sql_literal
from tillwise.functions.vectors import argmin, squared_distances
from tillwise.rfm.rules import SEGMENTS
from tillwise.rfm.scoring import score_buyers
from tillwise.rfm.statistics import ALL_BUYERS
from tillwise.sources.tables import create_local_dataframe

# Cell anchors are sampled over several passes, so each pass can cover the regions that earlier
# passes missed.
_ANCHORS_PER_PASS = (16, 32, 40, 40)
CELLS = sum(_ANCHORS_PER_PASS)

Anchors = Mapping[int, np.ndarray]


def cell_anchors(points: CachedPoints) -> Anchors:
    """Return the centres of the cells into which each group is split."""
    initial_centres = (
        oversample_centres(points, points.groups, _ANCHORS_PER_PASS)
        if points.groups
        else {}
    )
    steps = lloyd_step(points, [KMeansRun(*item) for item in initial_centres.items()])
    return {
        group: cells.means
        for group, (cells, _) in zip(initial_centres, steps, strict=True)
    }


def mean_silhouettes(
    points: CachedPoints, anchors: Anchors, fits: Mapping[tuple[int, int], Clustering]
) -> dict[tuple[int, int], float]:
    """Compute the mean Euclidean silhouette of each (group, k) clustering in two passes."""
    if not fits:
        return {}
    centres: dict[int, list[np.ndarray]] = {}
    for (group, _), fit in fits.items():
        centres.setdefault(group, []).append(fit.centres)

    def assign_labels(block: kernels.PointBlock) -> np.ndarray:
        return np.column_stack(
            [kernels.nearest(block.vectors, c) for c in centres[block.group]]
        )

    labelling_counts = {
        group: len(centre_sets) for group, centre_sets in centres.items()
    }
    silhouette_sums = _sum_silhouettes(
        points, anchors, assign_labels, labelling_counts, max(k for _, k in fits)
    )
    return {
        (group, len(fit_centres)): float(scores.sum() / points.groups[group].size)
        for group, (_, per_labelling) in silhouette_sums.items()
        for fit_centres, scores in zip(centres[group], per_labelling, strict=True)
    }


def segment_silhouette(space: FeatureSpace) -> DataFrame:
    """Return the mean Euclidean silhouette for each rule-based segment and for all buyers."""
    segment_index = F.array_position(F.lit(list(SEGMENTS)), F.col("rfm_segment")) - 1
    labelled_df = score_buyers(space.buyers).withColumn("segment_index", segment_index)
    rows = []
    if space.size:
        labelled_space = FeatureSpace(labelled_df, space.scaler, space.size)
        with cached_points(labelled_space, label="segment_index") as points:
            anchors = cell_anchors(points)
            silhouette_sums = _sum_silhouettes(
                points,
                anchors,
                lambda block: block.labels[:, None],
                {GLOBAL_GROUP: 1},
                len(SEGMENTS),
            )
        (sizes,), (scores,) = silhouette_sums[GLOBAL_GROUP]
        totals = [
            *zip(SEGMENTS, sizes, scores, strict=True),
            (ALL_BUYERS, sum(sizes), sum(scores)),
        ]
        has_multiple_segments = np.count_nonzero(sizes) > 1
        rows = [
            (name, int(n), total / n if has_multiple_segments else None)
            for name, n, total in totals
            if n
        ]
    ddl = "rfm_segment string, customers bigint, silhouette double"
    return create_local_dataframe(space.buyers.sparkSession, rows, ddl)


def squared_silhouettes(
    scaled_df: DataFrame, columns: Sequence[str], cluster_col: str
) -> DataFrame:
    """Add each row's exact squared-distance ``silhouette`` and ``next_<cluster_col>``.

    ``cluster_col`` is a low-cardinality integer column, and ``next_<cluster_col>`` is the nearest
    other cluster. Both added columns are null if there is only one cluster.
    """
    moments_df = scaled_df.groupBy(cluster_col).agg(
        F.count("*"),
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)})"),
        F.expr(" + ".join(f"var_pop({name})" for name in columns)),
    )
    cluster_stats = sorted(moments_df.collect())
    if len(cluster_stats) < 2:
        return scaled_df.selectExpr(
            "*", f"bigint(NULL) next_{cluster_col}", "double(NULL) silhouette"
        )
    ids, sizes, means, variances = zip(*cluster_stats, strict=True)
    # The mean squared distance to a cluster is the squared distance to its mean plus its variance.
    # Appending the standard deviation as an extra coordinate makes this a plain squared distance.
    distances = squared_distances([*columns, "0D"], np.c_[means, np.sqrt(variances)])
    cluster_index = (
        f"int(array_position({sql_literal(ids)}, bigint({cluster_col}))) - 1"
    )
    cluster_size = f"{sql_literal(sizes)}[_own]"
    return (
        scaled_df.selectExpr("*", f"{distances} AS _reach", f"{cluster_index} AS _own")
        .selectExpr(
            "*",
            f"try_divide(_reach[_own] * {cluster_size}, {cluster_size} - 1) AS _within",
            "transform(_reach, (gap, index) -> if(index = _own, NULL, gap)) AS _others",
        )
        .selectExpr(
            *scaled_df.columns,
            f"{sql_literal(ids)}[{argmin('_others')}] AS next_{cluster_col}",
            "coalesce(try_divide(array_min(_others) - _within, "
            "greatest(array_min(_others), _within)), 0) AS silhouette",
        )
    )


def _sum_silhouettes(
    points: CachedPoints,
    anchors: Anchors,
    assign_labels: Callable[[kernels.PointBlock], np.ndarray],
    labelling_counts: Mapping[int, int],
    num_clusters: int,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the size and silhouette sum of every cluster, for several labellings per group.

    ``assign_labels`` returns a block's labels, all below ``num_clusters``, with one column per
    labelling. ``labelling_counts`` maps each group to its number of labellings.
    """
    upper_indices = np.triu_indices(len(points.columns) + 2)
    shapes = {
        group: (count, num_clusters, CELLS, len(upper_indices[0]))
        for group, count in labelling_counts.items()
    }

    def compute_cell_moments(block: kernels.PointBlock) -> np.ndarray:
        cells = kernels.nearest(block.vectors, anchors[block.group])
        return kernels.cell_moments(
            block, cells, assign_labels(block), shapes[block.group]
        )

    moments = points.reduce(compute_cell_moments, shapes, len(upper_indices[0]))
    sizes = {
        group: group_moments[..., 0].sum(axis=2)
        for group, group_moments in moments.items()
    }
    cells_by_group = {
        group: _non_empty_cells(group_moments)
        for group, group_moments in moments.items()
    }

    def sum_cluster_scores(block: kernels.PointBlock) -> np.ndarray:
        (cells, member_counts), score_sums = cells_by_group[block.group], []
        distance_sums = kernels.mean_distances(block.vectors, cells) @ member_counts
        for labels, distances, cluster_sizes in zip(
            assign_labels(block).T, distance_sums, sizes[block.group], strict=True
        ):
            scores = kernels.silhouette_scores(distances, labels, cluster_sizes)
            score_sums.append(np.bincount(labels, scores * block.weights, num_clusters))
        return np.array(score_sums)

    scores = points.reduce(
        sum_cluster_scores,
        {g: counts.shape for g, counts in sizes.items()},
        num_clusters,
    )
    return {group: (sizes[group], scores[group]) for group in labelling_counts}


def _non_empty_cells(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean moments of non-empty cells, and their sizes by labelling, cell and cluster.

    Most cells fall entirely within one cluster under every labelling, so they are deduplicated.
    """
    labelling, cluster, _ = non_empty = np.nonzero(moments[..., 0])
    cells, cell_index = np.unique(moments[non_empty], axis=0, return_inverse=True)
    member_counts = np.zeros(
        (moments.shape[0], len(cells), moments.shape[1]), np.float32
    )
    np.add.at(member_counts, (labelling, cell_index, cluster), cells[cell_index, 0])
    return cells / cells[:, :1], member_counts
