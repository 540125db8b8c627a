"""Streaming aggregation of daily transaction counts and revenue per segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.arithmetic import money_total
from tillwise.functions.dates import utc_day
from tillwise.rfm.features import aggregate_purchases
from tillwise.rfm.scoring import rfm_segments
from tillwise.rfm.snapshots import NEW_BUYER
from tillwise.schemas import MONEY
from tillwise.sources.keyed_table import KeyedTable
from tillwise.streaming.ledger import PurchaseLedger
from tillwise.streaming.runner import run_batches

ANONYMOUS = "Anonymous"
_GROUP_KEYS = ["booked_date", "rfm_segment"]


class LiveDailyRevenue:
    """Maintain totals by UTC booking date and buyer segment in ``txns`` as of ``snapshot_date``.

    Buyers without a segment count as ``New``, and purchases without a buyer as ``Anonymous``.
    """

    def __init__(self, txns: DataFrame, location: str, snapshot_date: date) -> None:
        spark = txns.sparkSession
        self._location = location
        self._ledger = PurchaseLedger(txns, location)
        ddl = "customer_id bigint, rfm_segment string"
        self._segments = KeyedTable(
            spark, f"{location}/frozen_segments", ddl, ["customer_id"]
        )
        self._segments.seed(lambda: rfm_segments(txns, snapshot_date))
        ddl = f"booked_date date, rfm_segment string, transactions bigint, revenue {MONEY}"
        self.table = KeyedTable(
            spark, f"{location}/daily_revenue", ddl, _GROUP_KEYS, buckets=1
        )

    def start(self, txn_stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. Duplicate and replayed purchases are ignored."""
        return run_batches(
            self._ledger.trim(txn_stream), self._add, self._location, every
        )

    def read(self) -> DataFrame:
        """Return one row per date and segment with at least one purchase."""
        return self.table.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = self._ledger.admit(batch_df, batch_id)
        buyer_totals = aggregate_purchases(
            purchases, utc_day("booked_at").alias("booked_date")
        )
        default_segment = F.when(F.col("customer_id").isNull(), ANONYMOUS).otherwise(
            NEW_BUYER
        )
        totals = (
            buyer_totals.join(self._segments.lookup(purchases), "customer_id", "left")
            .withColumn("rfm_segment", F.coalesce("rfm_segment", default_segment))
            .selectExpr(
                *_GROUP_KEYS, "frequency AS transactions", "monetary AS revenue"
            )
            .unionByName(self.table.read(before=batch_id))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum("transactions").alias("transactions"),
                money_total("revenue").alias("revenue"),
            )
        )
        # With only seven rows per day, a full overwrite is cheaper than an upsert.
        self.table.replace(totals, batch_id)
