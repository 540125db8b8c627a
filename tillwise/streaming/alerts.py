"""Raise an alert when a customer's running spend crosses the high-value threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.joins import join_skewed
from tillwise.operators.ordering import with_running_totals
from tillwise.reports.high_value import HIGH_VALUE_MULTIPLE, spend_threshold
from tillwise.rfm.features import drop_anonymous_txns, purchase_totals
from tillwise.schemas import AMOUNT, MONEY
from tillwise.session import run_concurrently
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize
from tillwise.streaming.ledger import PurchaseLedger
from tillwise.streaming.runner import run_batches

_BOOKING_ORDER = ["booked_at", "txn_id"]
_POSITION_DDL = "booked_at timestamp, txn_id bigint"
_OPENING_BALANCE_DDL = f"customer_id bigint, monetary {MONEY}"
_TIMELINE_DDL = f"customer_id bigint, {_POSITION_DDL}, amount {AMOUNT}"
_STATE_DDL = (
    f"customer_id bigint, spend {MONEY}, reached struct<{_POSITION_DDL}>, "
    f"alert struct<{_POSITION_DDL}, total_spend {MONEY}>"
)


class LiveHighValueAlerts:
    """Streaming high-value alerts, using a threshold from ``txns`` that is frozen on the first run.

    Each batch updates a running total per customer. Purchases are ordered by booking time, not
    arrival time, so an out-of-order purchase triggers a recomputation from that customer's
    timeline, which can move or retract their alert.
    """

    def __init__(
        self, txns: DataFrame, location: str, multiple: float = HIGH_VALUE_MULTIPLE
    ) -> None:
        spark, key = txns.sparkSession, ["customer_id"]
        self._location = location
        self._ledger = PurchaseLedger(txns, location)
        self._opening = KeyedTable(
            spark, f"{location}/opening_spend", _OPENING_BALANCE_DDL, key
        )
        self._opening.seed(lambda: purchase_totals(txns))
        self._threshold = F.lit(spend_threshold(self._opening.read(), multiple))
        self.timeline = KeyedTable(
            spark, f"{location}/timeline", _TIMELINE_DDL, [*key, "txn_id"]
        )
        self.table = KeyedTable(spark, f"{location}/alerts", _STATE_DDL, key)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a purchase stream, which may contain duplicate or replayed records."""
        return run_batches(self._ledger.trim(feed), self._update, self._location, every)

    def read(self) -> DataFrame:
        """Return each flagged customer's triggering purchase and their total spend after it."""
        flagged = self.table.read().filter("alert IS NOT NULL")
        return flagged.select(
            "customer_id", "alert.txn_id", "alert.booked_at", "alert.total_spend"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = drop_anonymous_txns(self._ledger.admit(batch_df, batch_id)).select(
            "customer_id", *_BOOKING_ORDER, F.zeroifnull("amount").alias("amount")
        )
        customer_state, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(self._starting_points(purchases, batch_id)),
            lambda: self.timeline.insert(purchases, batch_id),
        )
        if not (late_customers := customer_state.filter("is_late")).isEmpty():
            purchases = purchases.unionByName(
                self.timeline.lookup(late_customers, before=batch_id)
            )
        candidates = customer_state.filter("may_cross").select("customer_id", "start")
        candidate_purchases = join_skewed(
            purchases, candidates, "customer_id", "txn_id"
        )
        crossings = (
            with_running_totals(
                candidate_purchases, ["amount"], _BOOKING_ORDER, by=["customer_id"]
            )
            .withColumn("total_spend", F.expr("start + running_amount").cast(MONEY))
            .filter(F.col("total_spend") > self._threshold)
            .groupBy("customer_id")
            .agg(F.min(F.struct(*_BOOKING_ORDER, "total_spend")).alias("crossing"))
        )
        updated_state = customer_state.join(crossings, "customer_id", "left")
        self.table.upsert(
            updated_state.withColumn("alert", F.coalesce("alert", "crossing")), batch_id
        )

    def _starting_points(self, purchases: DataFrame, batch_id: int) -> DataFrame:
        """Return updated state for the batch's buyers with opening spend at or below the threshold.

        The running total resumes from ``start``, and ``alert`` holds the previous alert if it is
        still valid. A buyer who would stay below the threshold even without refunds cannot cross it.
        """
        position = F.struct(*_BOOKING_ORDER)
        return (
            purchases.groupBy("customer_id")
            .agg(
                F.min(position).alias("first"),
                F.max(position).alias("last"),
                F.expr("sum(amount) AS added"),
                F.expr("sum(greatest(amount, 0)) AS paid"),
            )
            .join(self._opening.lookup(purchases), "customer_id", "left")
            .withColumn("opening", F.zeroifnull("monetary"))
            .filter(F.col("opening") <= self._threshold)
            .join(self.table.lookup(purchases, before=batch_id), "customer_id", "left")
            .withColumn("is_late", F.expr("reached IS NOT NULL AND first < reached"))
            .withColumns(
                {
                    "start": F.expr("if(is_late, opening, coalesce(spend, opening))"),
                    "spend": F.expr("coalesce(spend, opening) + added"),
                    "reached": F.greatest("reached", "last"),
                    "alert": F.expr("if(is_late, NULL, alert)"),
                }
            )
            .withColumn("in_reach", F.col("start") + F.col("paid") > self._threshold)
            .withColumn("may_cross", F.expr("is_late OR alert IS NULL AND in_reach"))
        )
