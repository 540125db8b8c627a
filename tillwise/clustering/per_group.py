"""A separate K-Means model for each value of a column, such as the acquisition channel.

Every group goes through the same ``fit_kmeans``, with draws that depend only on its own buyers. Its
size decides only where the passes run: over the cluster, or, for the possibly countless tiny groups
that free text makes, inside one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.clustering import kernels
from tillwise.clustering.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    assign_clusters,
    fit_kmeans,
)
from tillwise.clustering.points import (
    GLOBAL_GROUP,
    TaskPoints,
    cached_points,
    distinct_points,
)
from tillwise.clustering.scaling import FeatureSpace
from tillwise.operators.joins import join_skewed_with_counts
from tillwise.operators.ordering import rank_rows
from tillwise.operators.totals import union_by_name
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_local_dataframe

SMALL_GROUP_ROWS = 500
GROUPS_PER_FIT = 2_000

_MODEL_DDL = "_centres array<array<double>>, _means array<array<double>>"


def cluster_per_group(
    space: FeatureSpace, by: str, k: int, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Give each buyer a ``kmeans_cluster`` within their group, and the ``distance`` to its mean.

    Null is a group like any other. A group with fewer than ``k`` distinct vectors gets that many
    clusters. The features stay scaled over all buyers.
    """
    # Inside a struct, null matches null in a join.
    keyed = space.buyers.withColumn("_key", F.struct(by))
    sizes = keyed.groupBy("_key").count()
    groups = materialize(
        rank_rows(sizes, [F.desc("count"), "_key"], largest_group=space.size)
    )
    numbered = join_skewed_with_counts(
        keyed, groups.drop("group_size"), "_key", ["customer_id"]
    )
    space = FeatureSpace(materialize(numbered), space.scaler, space.size)

    n_large = groups.filter(F.col("count") > SMALL_GROUP_ROWS).count()
    models = [
        _fit_in_tasks(
            _filter_by_group_rank(space, n_large + 1, space.size), k, settings
        )
    ]
    for first in range(1, n_large + 1, GROUPS_PER_FIT):
        last = min(first + GROUPS_PER_FIT - 1, n_large)
        models.append(
            _fit_distributed(_filter_by_group_rank(space, first, last), k, settings)
        )
    models = materialize(
        union_by_name(models).join(groups.select("rank", "count"), "rank")
    )
    modelled = join_skewed_with_counts(space.scaled, models, "rank", ["customer_id"])
    assigned = assign_clusters(modelled, space.columns, "_centres", "_means")
    return assigned.select("customer_id", by, "kmeans_cluster", "distance")


def _filter_by_group_rank(space: FeatureSpace, first: int, last: int) -> FeatureSpace:
    """The buyers of the groups whose ``rank`` by size lies in a range."""
    members = space.buyers.filter(F.col("rank").between(first, last))
    return FeatureSpace(members, space.scaler, members.count())


def _fit_distributed(
    space: FeatureSpace, k: int, settings: KMeansSettings
) -> DataFrame:
    with cached_points(space, group="rank") as points:
        problems = [
            (rank, min(k, stats.vectors)) for rank, stats in points.groups.items()
        ]
        fits = fit_kmeans(points, problems, settings)
    rows = [
        (rank, fit.centres.tolist(), fit.means.tolist())
        for (rank, _), fit in fits.items()
    ]
    return materialize(
        create_local_dataframe(
            space.buyers.sparkSession, rows, f"rank bigint, {_MODEL_DDL}"
        )
    )


def _fit_in_tasks(space: FeatureSpace, k: int, settings: KMeansSettings) -> DataFrame:
    columns = space.columns

    def solve(members: pa.Table) -> pa.Table:
        points = TaskPoints(
            list(kernels.blocks(members.sort_by("draw"), columns)), columns
        )
        (fit,) = fit_kmeans(
            points, [(GLOBAL_GROUP, min(k, len(members)))], settings
        ).values()
        model = {"_centres": [fit.centres.tolist()], "_means": [fit.means.tolist()]}
        return pa.table({"rank": members["rank"][:1], **model})

    return (
        distinct_points(space, F.col("rank"))
        .withColumns({"rank": F.col("group"), "group": F.lit(GLOBAL_GROUP)})
        .groupBy("rank")
        .applyInArrow(solve, f"rank bigint, {_MODEL_DDL}")
    )
