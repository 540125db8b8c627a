"""Point-in-time snapshots of RFM scores and segments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_total, percent
from tillwise.functions.literals import sql_literal
from tillwise.rfm.features import drop_anonymous_txns, aggregate_purchases
from tillwise.rfm.rules import SCORED_COLUMNS, SCORES_DDL
from tillwise.rfm.scoring import score_per_period
from tillwise.schemas import MONEY
from tillwise.sources.filesystem import list_names
from tillwise.sources.scratch import materialize

NEW_BUYER = "New"
SNAPSHOTS_DDL = (
    "snapshot_date date, customer_id bigint, "
    f"recency int, frequency bigint, monetary {MONEY}, {SCORES_DDL}"
)


def month_starts(until: date, months: int) -> list[date]:
    """Return the first days of the last ``months`` months, ending with the month of ``until``."""
    last = until.year * 12 + until.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(last - months + 1, last + 1)
    ]


def score_snapshots(txns: DataFrame, snapshot_dates: Iterable[date]) -> DataFrame:
    """Score every buyer as of each snapshot date, using only purchases before that date."""
    measures = materialize(_measures_per_day(txns, sorted(set(snapshot_dates))))
    return score_per_period(measures, "snapshot_date").select(
        "snapshot_date", *SCORED_COLUMNS
    )


def segment_migration(txns: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the buyer count and revenue change for each segment transition between two dates."""

    def value_at(day: date, column: str) -> str:
        return f"max({column}) FILTER (WHERE snapshot_date = {sql_literal(day)})"

    transitions = (
        score_snapshots(txns, [start, end])
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"coalesce({value_at(start, 'rfm_segment')}, '{NEW_BUYER}') AS from_segment"
            ),
            F.expr(f"{value_at(end, 'rfm_segment')} AS to_segment"),
            F.expr(
                f"{value_at(end, 'monetary')} - coalesce({value_at(start, 'monetary')}, 0) AS added"
            ),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            money_total("added").alias("revenue_change"),
        )
    )
    share = percent("customers", "sum(customers) OVER (PARTITION BY from_segment)")
    return transitions.select(
        "from_segment",
        "to_segment",
        "customers",
        share.alias("pct_of_from"),
        "revenue_change",
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A table of snapshots, partitioned by date. Spark commits each partition as a whole."""

    spark: SparkSession
    location: str

    @property
    def folder(self) -> str:
        return f"{self.location}/segment_snapshots"

    def dates(self) -> list[date]:
        """Return the stored snapshot dates in ascending order."""
        partitions = (
            name.partition("=") for name in list_names(self.spark, self.folder)
        )
        return [
            date.fromisoformat(day)
            for key, _, day in partitions
            if key == "snapshot_date"
        ]

    def versions(self) -> dict[date, str]:
        """Map each date to a version: a file name from its partition, which changes on rewrite."""
        paths = {day: f"{self.folder}/snapshot_date={day}" for day in self.dates()}
        return {
            day: max(list_names(self.spark, path), default="")
            for day, path in paths.items()
        }

    def backfill(self, txns: DataFrame, snapshot_dates: Iterable[date]) -> None:
        """Compute and write snapshots for any ``snapshot_dates`` that are missing."""
        if missing_dates := set(snapshot_dates) - set(self.dates()):
            self.redo(txns, missing_dates)

    def redo(self, txns: DataFrame, snapshot_dates: Iterable[date]) -> None:
        """Recompute and overwrite only the partitions for ``snapshot_dates``."""
        writer = score_snapshots(txns, snapshot_dates).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy="snapshot_date")

    def read(self) -> DataFrame:
        """Return one row per snapshot date and buyer."""
        snapshots = self.spark.read.schema(SNAPSHOTS_DDL).parquet(self.folder)
        return snapshots.select("snapshot_date", *SCORED_COLUMNS)


def _measures_per_day(txns: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute the RFM measures for all ``snapshot_dates`` (sorted ascending) in a single scan.

    Each purchase is aggregated into the first snapshot after its date. Each buyer's running totals
    are then forward-filled across snapshots with no new purchases.
    """
    snapshot_index = " + ".join(
        f"int(txn_date >= {sql_literal(day)})" for day in snapshot_dates
    )
    dated_txns = drop_anonymous_txns(txns).filter(
        F.col("txn_date") < snapshot_dates[-1]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    return (
        aggregate_purchases(dated_txns, F.expr(snapshot_index).alias("step"))
        .select(
            "customer_id",
            "step",
            "last_purchase",
            F.sum("frequency").over(customer_window).alias("frequency"),
            F.zeroifnull(F.sum("monetary").over(customer_window))
            .cast(MONEY)
            .alias("monetary"),
            F.lead("step", 1, len(snapshot_dates))
            .over(customer_window)
            .alias("next_step"),
        )
        .withColumn(
            "snapshot_date",
            F.expr(
                f"explode(slice({sql_literal(snapshot_dates)}, step + 1, next_step - step))"
            ),
        )
        .select(
            "snapshot_date",
            "customer_id",
            F.datediff("snapshot_date", "last_purchase").alias("recency"),
            "frequency",
            "monetary",
        )
    )
