"""Segment membership history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.rfm.snapshots import SnapshotTable
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import create_local_dataframe

HISTORY_DDL = (
    "customer_id bigint, valid_from date, valid_to date, "
    "rfm_segment string, previous_segment string"
)
_VERSIONS_DDL = "snapshot_date date, version string"


class SegmentHistory:
    """An SCD Type 2 table where each buyer's periods are contiguous and the last is open-ended."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        key_cols = ["customer_id", "valid_from"]
        self.table = KeyedTable(
            spark, f"{location}/segment_history", HISTORY_DDL, key_cols
        )
        self._absorbed = KeyedTable(
            spark,
            f"{location}/absorbed_snapshots",
            _VERSIONS_DDL,
            ["snapshot_date"],
            buckets=1,
        )

    def extend(self, snapshots: SnapshotTable) -> None:
        """Apply the snapshots added or recomputed since the last call.

        Dates after the last processed snapshot close and open periods incrementally. Any other
        change rebuilds the history from that date onward.
        """
        versions = snapshots.versions()
        processed_versions = dict(self._absorbed.read().collect())
        if not (changed_versions := versions.items() ^ processed_versions.items()):
            return
        # Versions are committed last, so a retry after a failure rewrites the same batch.
        batch_id, (since, _) = (self._absorbed.last_batch or 0) + 1, min(
            changed_versions
        )
        prior_periods = self.table.read(before=batch_id).filter(
            F.col("valid_from") < since
        )
        open_periods = prior_periods.filter(
            F.col("valid_to").isNull() | (F.col("valid_to") >= since)
        )
        pending_snapshots = snapshots.read().filter(F.col("snapshot_date") >= since)
        updates = compute_period_updates(open_periods, pending_snapshots)
        if processed_versions and since > max(processed_versions):
            self.table.upsert(
                updates.filter("is_new OR valid_to IS NOT NULL"), batch_id
            )
        else:
            closed_periods = prior_periods.filter(F.col("valid_to") < since)
            self.table.replace(
                closed_periods.unionByName(updates.drop("is_new")), batch_id
            )
        self._absorbed.replace(
            create_local_dataframe(snapshots.spark, versions.items(), _VERSIONS_DDL),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per buyer and validity period."""
        return self.table.read()


def compute_period_updates(open_periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``open_periods`` updated from later ``snapshots``, plus new periods (``is_new``)."""
    snapshot_rows = snapshots.selectExpr(
        "customer_id", "snapshot_date AS valid_from", "rfm_segment", "true AS is_new"
    )
    timeline = open_periods.withColumn("is_new", F.lit(False)).unionByName(
        snapshot_rows, allowMissingColumns=True
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    previous_segment = F.coalesce(
        F.lag("rfm_segment").over(customer_window), "previous_segment"
    )
    return (
        timeline.withColumn("previous_segment", previous_segment)
        .filter("previous_segment IS DISTINCT FROM rfm_segment")
        .withColumn("valid_to", F.lead("valid_from").over(customer_window))
    )
