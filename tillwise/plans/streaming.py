"""Named queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.ingest.warehouse import Warehouse
from tillwise.plans.calendar import AS_OF, NEXT_QUARTER
from tillwise.plans.clustering import NUM_CLUSTERS
from tillwise.schemas import TXNS
from tillwise.sources.scratch import create_scratch_folder
from tillwise.sources.tables import read_table, read_tables, stream_table
from tillwise.streaming.alerts import LiveHighValueAlerts
from tillwise.streaming.clusters import LiveClusters
from tillwise.streaming.features import LiveFeatures
from tillwise.streaming.ingest import ingest_export
from tillwise.streaming.personas import LivePersonas
from tillwise.streaming.revenue import LiveDailyRevenue
from tillwise.streaming.segments import LiveSegments


def stream_csv_ingest(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the transaction export as a stream and return each loaded row with its source file."""
    warehouse = Warehouse(
        spark, workspace or create_scratch_folder(spark)
    ).load_exports(folder)
    ingest_export(warehouse, TXNS, folder).awaitTermination()
    return warehouse.read(TXNS, "file_name")


def stream_rfm_features(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Compute each buyer's RFM measures from the transaction stream."""
    job = LiveFeatures(spark, workspace or create_scratch_folder(spark))
    job.start(stream_table(spark, folder, "txns")).awaitTermination()
    return job.read(as_of)


def stream_rfm_segments(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    frozen_on: date = AS_OF,
    as_of: date = NEXT_QUARTER,
) -> DataFrame:
    """Rescore buyers with new transactions using the last full run's quintile cut points."""
    txns = read_table(spark, folder, "txns")
    job = LiveSegments(
        txns, workspace or create_scratch_folder(spark), frozen_on, as_of
    )
    job.start(stream_table(spark, folder, "txn_feed")).awaitTermination()
    return job.read()


def stream_segment_daily_revenue(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate new transactions by booking date and the buyer's last known segment."""
    txns = read_table(spark, folder, "txns")
    job = LiveDailyRevenue(txns, workspace or create_scratch_folder(spark), as_of)
    job.start(stream_table(spark, folder, "txn_feed")).awaitTermination()
    return job.read()


def stream_high_value_alerts(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Return the new transaction at which each customer's spend first exceeds twice the mean."""
    job = LiveHighValueAlerts(
        read_table(spark, folder, "txns"), workspace or create_scratch_folder(spark)
    )
    job.start(stream_table(spark, folder, "txn_feed")).awaitTermination()
    return job.read()


def stream_persona_assignment(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Assign each buyer to the nearest persona based on their latest engagement counters."""
    tables = read_tables(spark, folder, "txns", "behavior", "personas")
    job = LivePersonas(*tables, workspace or create_scratch_folder(spark), as_of)
    job.start(stream_table(spark, folder, "behavior_feed")).awaitTermination()
    return job.read()


def stream_cluster_updates(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update five fitted clusters from both feeds and return their centroids, labels and drift."""
    tables = read_tables(spark, folder, "txns", "behavior")
    job = LiveClusters(
        *tables, workspace or create_scratch_folder(spark), as_of, NUM_CLUSTERS
    )
    feeds = (
        stream_table(spark, folder, name) for name in ("txn_feed", "behavior_feed")
    )
    job.start(*feeds).awaitTermination()
    return job.read()
