"""A fitted clustering model that can be saved and applied to new buyers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering.scaling import Scaler
from tillwise.functions.vectors import with_nearest_centre
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import create_local_dataframe

MODEL_DDL = (
    "position int, feature string, mean double, deviation double, centres array<double>"
)


@dataclass(frozen=True)
class ClusterModel:
    """The feature order, scaling parameters and scaled cluster centres."""

    scaler: Scaler
    centres: np.ndarray

    def predict(self, buyers_df: DataFrame) -> DataFrame:
        """Add the nearest centre as ``kmeans_cluster`` and its ``distance``, without refitting."""
        scaled_df = self.scaler.transform(buyers_df)
        assigned_df = with_nearest_centre(
            scaled_df, self.scaler.columns, self.centres, "kmeans_cluster"
        )
        return assigned_df.drop(*self.scaler.columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, one row per feature, as the latest version at ``path``."""
        scaler = self.scaler
        rows = [
            (
                index,
                name,
                scaler.means[index],
                scaler.deviations[index],
                self.centres[:, index],
            )
            for index, name in enumerate(scaler.features)
        ]
        _model_table(spark, path).replace(
            create_local_dataframe(spark, rows, MODEL_DDL).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load the latest model saved at ``path``."""
        rows = sorted(_model_table(spark, path).read().collect())
        if not rows:
            raise FileNotFoundError(f"no cluster model in {path}")
        _, features, means, stddevs, centres = zip(*rows, strict=True)
        return cls(
            Scaler(features, np.array(means), np.array(stddevs)), np.array(centres).T
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model exists at ``path``."""
        return _model_table(spark, path).last_batch is not None


def _model_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, MODEL_DDL, ["position"], buckets=1)
