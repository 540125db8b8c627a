"""Incrementally update cluster centroids and labels from new purchases and counters.

This is sequential K-Means over buyers rather than events, so no refit is needed. Each buyer in a
micro-batch has their old features subtracted from their cluster and their new features added to
the nearest one. Each centroid therefore remains the exact mean of its members, and all buyers have
equal weight regardless of their event count.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.clustering.kmeans import cluster_buyers
from tillwise.clustering.model import ClusterModel
from tillwise.clustering.profiles import label_profiles
from tillwise.clustering.scaling import FeatureSpace
from tillwise.functions.arithmetic import safe_divide, ratio_half_even
from tillwise.functions.dates import utc_day
from tillwise.functions.literals import sql_literal
from tillwise.functions.vectors import squared_distance
from tillwise.incremental.behavior import (
    REFRESH_DDL,
    REFRESH_VERSION,
    never_refreshed,
    refreshed_counters,
)
from tillwise.operators.totals import union_by_name
from tillwise.rfm.features import (
    TOTALS_DDL,
    combine_totals,
    drop_anonymous_txns,
    measures_as_of,
    purchase_totals,
)
from tillwise.schemas import CLUSTER_COUNTERS, CLUSTER_FEATURES
from tillwise.session import run_concurrently
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize
from tillwise.streaming.ledger import PurchaseLedger
from tillwise.streaming.runner import run_batches

_COUNTER_COLUMNS = ("customer_id", *CLUSTER_COUNTERS, *REFRESH_VERSION)
_MEMBERS_DDL = (
    f"{TOTALS_DDL}, {', '.join(f'{name} int' for name in CLUSTER_COUNTERS)}, "
    f"{REFRESH_DDL}, kmeans_cluster int"
)
# Each member's contribution to the cluster sums. Recency is stored as the last purchase date, so
# it can be derived for any as-of date without updating member rows.
_CONTRIBUTION_EXPRS = {
    "customers": "1",
    "dated": "int(last_purchase IS NOT NULL)",
    "last_days": "unix_date(last_purchase)",
    **{name: name for name in CLUSTER_FEATURES if name != "recency"},
}
_CLUSTER_SUMS_DDL = "kmeans_cluster int, as_of date, " + ", ".join(
    f"{name} decimal(30,2)" for name in _CONTRIBUTION_EXPRS
)


class LiveClusters:
    """Maintain ``k`` clusters initially fitted on ``txns`` and ``behavior``, with a fixed scaler."""

    def __init__(
        self, txns: DataFrame, behavior: DataFrame, location: str, as_of: date, k: int
    ) -> None:
        spark = txns.sparkSession
        model_path = f"{location}/starting_model"
        self._location = location
        self._ledger = PurchaseLedger(txns, location)
        totals = purchase_totals(drop_anonymous_txns(txns))
        counters = never_refreshed(behavior)
        get_initial_features = cache(
            lambda: materialize(_features(totals, counters, as_of))
        )
        if not ClusterModel.is_saved(spark, model_path):
            buyers = (
                get_initial_features()
                .filter("frequency IS NOT NULL")
                .fillna(0, list(CLUSTER_COUNTERS))
            )
            feature_space = FeatureSpace.fit(buyers, CLUSTER_FEATURES)
            ClusterModel(
                feature_space.scaler, cluster_buyers(feature_space, k).means
            ).save(spark, model_path)
        self._start = ClusterModel.load(spark, model_path)
        self._started_on = as_of

        self.members = KeyedTable(
            spark, f"{location}/members", _MEMBERS_DDL, ["customer_id"]
        )
        self.members.seed(lambda: _assign_clusters(get_initial_features(), self._start))
        self._sums = KeyedTable(
            spark,
            f"{location}/cluster_sums",
            _CLUSTER_SUMS_DDL,
            ["kmeans_cluster"],
            buckets=1,
        )
        self._sums.seed(
            lambda: _sum_by_cluster(as_of, _compute_contributions(self.members.read()))
        )

    def start(
        self,
        txn_stream: DataFrame,
        behavior_stream: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a single query over the union of the purchase and counter refresh streams."""
        refreshes = behavior_stream.select(*_COUNTER_COLUMNS)
        events = self._ledger.trim(txn_stream).unionByName(
            refreshes, allowMissingColumns=True
        )
        return run_batches(
            drop_anonymous_txns(events), self._absorb, self._location, every
        )

    def read(self) -> DataFrame:
        """Return each non-empty cluster's current and initial label and size, and its feature means.

        ``as_of`` is the day after the latest event. ``drift`` is the distance between the initial
        and current centroids in scaled feature space.
        """
        scaler = self._start.scaler
        initial_centroid_expr = f"{sql_literal(self._start.centres)}[kmeans_cluster]"
        initial_profiles = _build_cluster_profiles(
            self._sums.read(before=1)
        ).selectExpr(
            "kmeans_cluster",
            "cluster_label AS first_label",
            "customers AS first_customers",
        )
        return (
            scaler.transform(_build_cluster_profiles(self._sums.read()))
            .withColumn("origin", F.expr(initial_centroid_expr))
            .join(F.broadcast(initial_profiles), "kmeans_cluster", "left")
            .selectExpr(
                "kmeans_cluster",
                "as_of",
                "cluster_label",
                "first_label",
                "customers",
                "first_customers",
                f"sqrt{squared_distance(scaler.columns, 'origin')} AS drift",
                *CLUSTER_FEATURES,
            )
            .orderBy("kmeans_cluster")
        )

    def _absorb(self, events: DataFrame, batch_id: int) -> None:
        sums = self._sums.read(before=batch_id)
        (as_of, model), previous_members, purchases = run_concurrently(
            events.sparkSession,
            lambda: self._model_at_latest(events, sums),
            lambda: materialize(self.members.lookup(events, before=batch_id)),
            lambda: self._ledger.admit(events.filter("txn_id IS NOT NULL"), batch_id),
        )
        totals = combine_totals(previous_members, purchase_totals(purchases))
        refreshes = events.filter("refresh_id IS NOT NULL").select(*_COUNTER_COLUMNS)
        counters = refreshed_counters(
            previous_members.select(*_COUNTER_COLUMNS), refreshes
        )
        self.members.upsert(
            _assign_clusters(_features(totals, counters, as_of), model), batch_id
        )
        updated_members = self.members.changes(after=batch_id - 1)
        self._sums.replace(
            _sum_by_cluster(
                as_of,
                sums,
                _compute_contributions(updated_members),
                _compute_contributions(previous_members, sign=-1),
            ),
            batch_id,
        )

    def _model_at_latest(
        self, events: DataFrame, sums: DataFrame
    ) -> tuple[date, ClusterModel]:
        """Return the as-of date, advanced past the latest event, and the model as of that date."""
        event_times = events.selectExpr("coalesce(booked_at, refreshed_at) AS time")
        candidate_dates = event_times.select(utc_day("time") + 1)
        as_of = (
            sums.select("as_of").union(candidate_dates).agg(F.max("as_of")).first()[0]
            or self._started_on
        )
        centroids = self._start.centres.copy()
        mean_exprs = (safe_divide(name, "customers") for name in CLUSTER_FEATURES)
        sums_with_recency = _with_recency(sums.withColumn("as_of", F.lit(as_of)))
        for cluster_id, *feature_means in sums_with_recency.select(
            "kmeans_cluster", *mean_exprs
        ).collect():
            centroids[cluster_id] = self._start.scaler.scale(np.array(feature_means))
        return as_of, replace(self._start, centres=centroids)


def _features(totals: DataFrame, counters: DataFrame, as_of: date) -> DataFrame:
    """Build customer features, keeping non-buyers so their counters are available once they buy."""
    return measures_as_of(totals.join(counters, "customer_id", "full"), as_of)


def _assign_clusters(customers: DataFrame, model: ClusterModel) -> DataFrame:
    """Assign each buyer to the nearest cluster. Customers without purchases get a null cluster."""
    cluster_id = F.when(F.col("frequency").isNotNull(), F.col("kmeans_cluster"))
    return model.predict(customers).withColumn("kmeans_cluster", cluster_id)


def _compute_contributions(members: DataFrame, sign: int = 1) -> DataFrame:
    signed_exprs = (
        f"{sign}L * zeroifnull({expr}) AS {name}"
        for name, expr in _CONTRIBUTION_EXPRS.items()
    )
    return members.filter("kmeans_cluster IS NOT NULL").selectExpr(
        "kmeans_cluster", *signed_exprs
    )


def _sum_by_cluster(as_of: date, *dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(df.select("kmeans_cluster", *_CONTRIBUTION_EXPRS) for df in dfs)
        .groupBy("kmeans_cluster")
        .agg(
            F.lit(as_of).alias("as_of"),
            *(F.sum(name).alias(name) for name in _CONTRIBUTION_EXPRS),
        )
    )


def _with_recency(sums: DataFrame) -> DataFrame:
    recency = F.expr("dated * unix_date(as_of) - last_days")
    return sums.filter("customers > 0").withColumn("recency", recency)


def _build_cluster_profiles(sums: DataFrame) -> DataFrame:
    """Return cluster profiles with exact means. Labels use rounded means to match the batch job."""
    exact_means = F.struct(
        *(safe_divide(name, "customers").alias(name) for name in CLUSTER_FEATURES)
    )
    rounded_profiles = _with_recency(sums).select(
        "kmeans_cluster",
        "as_of",
        F.col("customers").cast("bigint"),
        exact_means.alias("exact"),
        *(
            ratio_half_even(name, "bigint(customers)", 1).cast("double").alias(name)
            for name in ("recency", "monetary")
        ),
    )
    return label_profiles(rounded_profiles).select(
        "kmeans_cluster", "as_of", "cluster_label", "customers", "exact.*"
    )
