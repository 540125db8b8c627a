"""Customer RFM scoring and clustering, computed once and shared by all reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.clustering.kmeans import DEFAULT_SETTINGS, Clustering, KMeansSettings
from tillwise.clustering.pca import PrincipalComponents
from tillwise.clustering.profiles import cluster_profiles, label_profiles
from tillwise.clustering.scaling import FeatureSpace
from tillwise.clustering.sweep import CANDIDATE_KS, Sweep, sweep_k
from tillwise.rfm.features import (
    combine_totals,
    drop_anonymous_txns,
    aggregate_purchases,
    with_engagement_counters,
)
from tillwise.rfm.rules import QUANTILE_RULE, SCORED_COLUMNS, ScoringRule
from tillwise.rfm.scoring import CutPoints
from tillwise.schemas import CLUSTER_FEATURES, MEASURES
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Method:
    """Segmentation configuration: scoring rule, candidate values of k and K-Means settings."""

    rule: ScoringRule = QUANTILE_RULE
    ks: Sequence[int] = CANDIDATE_KS
    kmeans: KMeansSettings = DEFAULT_SETTINGS


DEFAULT_METHOD = Method()


class Segmentation:
    """RFM segments and K-Means clusters for the customers in ``txns`` as of a given date.

    Transactions are read once and aggregated into materialized features. Each model is fitted
    lazily on those features and cached, so every output DataFrame is a simple projection or
    aggregation of them. For reports that break down purchases, ``tallied`` holds the purchase
    aggregates, additionally grouped by ``group_cols``.
    """

    def __init__(
        self,
        txns: DataFrame,
        behavior: DataFrame,
        as_of: date | None = None,
        method: Method = DEFAULT_METHOD,
        group_cols: Sequence[str] = (),
    ) -> None:
        self.spark = txns.sparkSession
        self._method = method
        self.tallied = (
            materialize(aggregate_purchases(txns, *group_cols))
            if group_cols
            else aggregate_purchases(txns)
        )
        totals_df = combine_totals(self.tallied) if group_cols else self.tallied
        self._ranked = materialize(
            with_engagement_counters(method.rule.buyers(totals_df, as_of), behavior)
        )
        self.space = FeatureSpace.fit(_complete(self._ranked), CLUSTER_FEATURES)
        self._numbers = F.col("kmeans_cluster")

    def fit(self) -> Segmentation:
        """Eagerly fit the RFM cut points, clusters and principal components concurrently."""
        run_concurrently(
            self.spark,
            lambda: self.cut_points,
            lambda: self.cluster_labels,
            lambda: self.components,
        )
        return self

    def renumber(self, id_mapping: Mapping[int, int]) -> None:
        """Remap cluster IDs in all subsequent results using an old-to-new ID mapping."""
        labels = {
            id_mapping[old_id]: label for old_id, label in self.cluster_labels.items()
        }
        self.cluster_labels, self._numbers = labels, _lookup_by_cluster(
            id_mapping, "int"
        )

    @cached_property
    def cut_points(self) -> CutPoints:
        """The bucket boundaries for recency, frequency and monetary value."""
        return CutPoints.exact(self._ranked, self._method.rule)

    @cached_property
    def sweep(self) -> Sweep:
        """The fitted model and silhouette score for each candidate k."""
        sweep = sweep_k(self.space, self._method.ks, self._method.kmeans)
        log.info(
            "silhouette per k: %s; chosen k: %s", dict(sweep.silhouettes), sweep.best_k
        )
        return sweep

    @cached_property
    def components(self) -> PrincipalComponents:
        """The first two principal components of the customer features."""
        return PrincipalComponents.fit(self.space)

    @cached_property
    def cluster_labels(self) -> dict[int, str]:
        """The mapping from cluster ID to label for the best k."""
        profiles_df = cluster_profiles(
            self.clustered, "kmeans_cluster", ["recency", "monetary"]
        )
        return dict(
            label_profiles(profiles_df)
            .select("kmeans_cluster", "cluster_label")
            .collect()
        )

    @property
    def scored(self) -> DataFrame:
        """All customers ranked by the scoring rule, with features, scores and segment."""
        return self.cut_points.score(self._ranked)

    @property
    def clustered(self) -> DataFrame:
        """Each customer's features and ``kmeans_cluster``."""
        return self._with_cluster(self.space.buyers)

    @property
    def labelled(self) -> DataFrame:
        """Each customer's features, ``kmeans_cluster`` and ``cluster_label``."""
        return self._with_label(self.clustered)

    @property
    def segments(self) -> DataFrame:
        """Each customer's RFM measures, scores, segment, cluster and label."""
        labelled_df = self._with_label(
            self._with_cluster(drop_anonymous_txns(self.scored))
        )
        return labelled_df.select(*SCORED_COLUMNS, "kmeans_cluster", "cluster_label")

    @property
    def profiles(self) -> DataFrame:
        """The mean unscaled features and the mean total score of each cluster."""
        scored_df = self._with_cluster(_complete(self.scored))
        return (
            cluster_profiles(scored_df, "kmeans_cluster")
            .drop("customers")
            .sort("kmeans_cluster")
        )

    @property
    def cluster_scatter(self) -> DataFrame:
        """Each customer's two PCA coordinates, cluster and label, for scatter plots."""
        projected_df = self.components.project(self.labelled)
        return projected_df.select(
            "customer_id", "pca1", "pca2", "kmeans_cluster", "cluster_label"
        )

    def _with_cluster(self, df: DataFrame) -> DataFrame:
        """Assign clusters, using a single one if customers are too few or too similar for any k."""
        best_model = self.sweep.fits.get(self.sweep.best_k) or Clustering.single(
            len(self.space.columns)
        )
        clustered_df = best_model.assign(
            self.space.scaler.transform(df), self.space.columns
        )
        return clustered_df.withColumn("kmeans_cluster", self._numbers)

    def _with_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cluster_label", _lookup_by_cluster(self.cluster_labels, "string")
        )


def _complete(df: DataFrame) -> DataFrame:
    """Drop anonymous rows and fill null measures with 0 for clustering, under any scoring rule."""
    return drop_anonymous_txns(df).fillna(0, list(MEASURES))


def _lookup_by_cluster(
    value_by_cluster: Mapping[int, int | str], sql_type: str
) -> Column:
    literals = (F.lit(item) for pair in value_by_cluster.items() for item in pair)
    return F.create_map(*literals).cast(f"map<int,{sql_type}>")[F.col("kmeans_cluster")]
