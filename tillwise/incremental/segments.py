"""Persisted RFM scores, updated incrementally for each as-of date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.incremental.purchases import without_replays
from tillwise.rfm.features import (
    TOTALS_DDL,
    combine_totals,
    drop_anonymous_txns,
    measures_as_of,
    purchase_totals,
)
from tillwise.rfm.rules import SCORED_COLUMNS, SCORES_DDL
from tillwise.rfm.scoring import rfm_segments, score_buyers
from tillwise.schemas import AMOUNT
from tillwise.sources.exports import export_parquet
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize, short_lived_scratch

SCORED_TOTALS_DDL = f"{TOTALS_DDL}, recency int, {SCORES_DDL}"
_PROCESSED_TXNS_DDL = (
    f"txn_id bigint, customer_id bigint, txn_date date, amount {AMOUNT}"
)


class SegmentTable:
    """Scores and segment for every buyer, versioned by as-of date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self.table = KeyedTable(
            spark, f"{location}/scores", SCORED_TOTALS_DDL, ["customer_id"]
        )
        self._absorbed = KeyedTable(
            spark, f"{location}/absorbed", _PROCESSED_TXNS_DDL, ["txn_id"]
        )

    def seed(self, txns_df: DataFrame, as_of: date) -> SegmentTable:
        """Initialise the table with the scores of ``txns_df``, unless it already exists."""
        self.table.seed(lambda: rfm_segments(txns_df, as_of))
        return self

    def advance(self, incoming_df: DataFrame, as_of: date) -> DataFrame:
        """Apply unprocessed purchases, rescore all buyers, and return the segment changes.

        ``incoming_df`` may contain duplicates and replays of earlier deliveries, but must not
        contain the seed purchases. New buyers and changed segments are written to
        ``segment_changes``. Earlier purchases are not reread, and the call is idempotent per date.
        """
        version = as_of.toordinal()
        if version < (self.table.last_batch or 0):
            raise ValueError(f"the stored scores are already past {as_of}")
        previous_df = self.table.read(before=version)
        with short_lived_scratch(previous_df.sparkSession):
            incoming_df = materialize(incoming_df)
            processed_keys_df = self._absorbed.keys_near(incoming_df, before=version)
            self._absorbed.insert(
                without_replays(incoming_df, processed_keys_df), version
            )
            # This includes purchases recorded by an interrupted run for an earlier date.
            new_txns_df = self._absorbed.changes(
                after=self.table.batch_before(version) or 0
            )
            totals_df = combine_totals(
                previous_df, purchase_totals(drop_anonymous_txns(new_txns_df))
            )
            self.table.replace(
                score_buyers(materialize(measures_as_of(totals_df, as_of))), version
            )
        old_segments_df = previous_df.selectExpr(
            "customer_id", "rfm_segment AS old_segment"
        )
        changes_df = (
            self.table.read()
            .join(old_segments_df, "customer_id", "left")
            .filter("old_segment IS DISTINCT FROM rfm_segment")
            .selectExpr(
                "customer_id", "old_segment", "rfm_segment AS new_segment", "rfm_total"
            )
        )
        return export_parquet(
            changes_df, f"{self.location}/segment_changes", as_of.isoformat()
        )

    def read(self) -> DataFrame:
        """Return the latest scores."""
        return self.table.read().select(*SCORED_COLUMNS)
