"""Maintain each buyer's RFM features from a stream of purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.rfm.features import (
    TOTALS_DDL,
    drop_anonymous_txns,
    measures_as_of,
    purchase_totals,
)
from tillwise.sources.keyed_table import KeyedTable
from tillwise.streaming.runner import run_batches


class LiveFeatures:
    """Run the batch aggregation as a stateful stream, upserting changed buyers per micro-batch."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self.table = KeyedTable(
            spark, f"{location}/live_features", TOTALS_DDL, ["customer_id"]
        )

    def start(self, txn_stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. ``txn_stream`` must already be deduplicated."""
        totals = purchase_totals(drop_anonymous_txns(txn_stream))
        return run_batches(totals, self.table.upsert, self._location, every)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the RFM features of every buyer processed so far."""
        return measures_as_of(self.table.read(), as_of)
