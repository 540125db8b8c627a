"""The standardized feature space in which buyers are compared."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tillwise.functions.literals import sql_literal
from tillwise.rfm.features import rfm_features, with_engagement_counters
from tillwise.schemas import CLUSTER_FEATURES
from tillwise.sources.scratch import materialize


def clustering_features(
    txns_df: DataFrame, behavior_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute the nine unscaled features for each buyer, filling missing values with 0."""
    buyers_df = with_engagement_counters(rfm_features(txns_df, as_of), behavior_df)
    return buyers_df.select("customer_id", *CLUSTER_FEATURES)


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation. Constant features scale to 0."""

    features: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"z_{name}" for name in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns."""
        scaled_exprs = (
            (
                f"(coalesce(double({name}), 0D) - {sql_literal(mean)}) * {sql_literal(factor)}"
                if factor
                else "0D"
            )
            for name, mean, factor in zip(
                self.features, self.means, self._factors, strict=True
            )
        )
        return df.selectExpr("*", *map("{} AS {}".format, scaled_exprs, self.columns))

    def scale(self, vectors: np.ndarray) -> np.ndarray:
        """Scale a small in-memory array of vectors, such as predefined centres."""
        return (vectors - self.means) * self._factors

    @property
    def _factors(self) -> np.ndarray:
        return np.array([1 / stddev if stddev else 0.0 for stddev in self.deviations])


@dataclass(frozen=True)
class FeatureSpace:
    """A materialized table of ``size`` buyers and the scaler fitted on it."""

    buyers: DataFrame
    scaler: Scaler
    size: int

    @classmethod
    def of_buyers(
        cls, txns_df: DataFrame, behavior_df: DataFrame, as_of: date | None
    ) -> FeatureSpace:
        """Build the nine-feature clustering space from transactions and engagement counters."""
        return cls.fit(
            materialize(clustering_features(txns_df, behavior_df, as_of)),
            CLUSTER_FEATURES,
        )

    @classmethod
    def fit(cls, buyers_df: DataFrame, features: Sequence[str]) -> FeatureSpace:
        """Fit a scaler on the non-null numeric ``features`` of materialized buyers in one pass."""
        # Compare min and max to detect constant features, as rounding can leave a nonzero variance.
        stat_exprs = (
            f"array(coalesce(avg(double({name})), 0), "
            f"if(min({name}) < max({name}), stddev_pop(double({name})), 0))"
            for name in features
        )
        size, *stats = buyers_df.selectExpr("count(*)", *stat_exprs).first()
        means, stddevs = np.array(stats).T
        return cls(buyers_df, Scaler(tuple(features), means, stddevs), size)

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns."""
        return self.scaler.columns

    @property
    def scaled(self) -> DataFrame:
        """The buyers with their scaled columns."""
        return self.scaler.transform(self.buyers)

    def dominant_buyers(self, min_share: float = 0.01) -> DataFrame:
        """Find buyers who each account for more than ``min_share`` of a feature's variance.

        Such an outlier compresses the other buyers' scaled values until the feature no longer
        separates them, and tends to form a singleton cluster.
        """
        features = self.scaler.features
        share_exprs = (
            f"try_divide(power(z_{name}, 2), {self.size}) AS {name}"
            for name in features
        )
        return (
            self.scaled.selectExpr("customer_id", *share_exprs)
            .unpivot("customer_id", list(features), "feature", "variance_share")
            .filter(f"variance_share > {sql_literal(min_share)}")
        )
