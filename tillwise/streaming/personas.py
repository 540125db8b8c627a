"""Reassign buyers to the nearest persona as their engagement counters are refreshed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.clustering.personas import Personas
from tillwise.clustering.scaling import FeatureSpace, clustering_features
from tillwise.incremental.behavior import REFRESH_VERSION
from tillwise.incremental.versions import newest_per_key
from tillwise.schemas import CLUSTER_COUNTERS, CLUSTER_FEATURES, MEASURES
from tillwise.sources.keyed_table import KeyedTable
from tillwise.streaming.runner import run_batches

_FEATURES_DDL = "customer_id bigint, " + ", ".join(
    f"{name} double" for name in CLUSTER_FEATURES
)
_ASSIGNMENTS_DDL = (
    "customer_id bigint, refresh_id bigint, persona_id bigint, distance double"
)


class LivePersonas:
    """Maintain persona assignments, with RFM features and scaling fixed at their initial values."""

    def __init__(
        self,
        txns: DataFrame,
        behavior: DataFrame,
        personas: DataFrame,
        location: str,
        as_of: date,
    ) -> None:
        spark = txns.sparkSession
        key_columns = ["customer_id"]
        self._location = location
        self._buyers = KeyedTable(
            spark, f"{location}/frozen_features", _FEATURES_DDL, key_columns
        )
        self._buyers.seed(lambda: clustering_features(txns, behavior, as_of))
        scaler = FeatureSpace.fit(self._buyers.read(), CLUSTER_FEATURES).scaler
        self._personas = Personas.of(personas, scaler)
        self.table = KeyedTable(
            spark, f"{location}/live_personas", _ASSIGNMENTS_DDL, key_columns
        )

    def start(
        self, behavior_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, keeping each customer's latest refresh in streaming state."""
        refreshes = behavior_stream.select(
            "customer_id", "refresh_id", "refreshed_at", *CLUSTER_COUNTERS
        )
        latest_refreshes = newest_per_key(refreshes, ["customer_id"], REFRESH_VERSION)
        return run_batches(latest_refreshes, self._reassign, self._location, every)

    def read(self) -> DataFrame:
        """Return the persona assignment of each buyer with at least one refresh."""
        return self.table.read()

    def _reassign(self, refreshes: DataFrame, batch_id: int) -> None:
        measures = self._buyers.lookup(refreshes).select("customer_id", *MEASURES)
        self.table.upsert(
            self._personas.assign(refreshes.join(measures, "customer_id")), batch_id
        )
