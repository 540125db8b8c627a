"""Named queries that apply the change feeds to stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.incremental.behavior import BehaviorTable
from tillwise.incremental.features import FeatureTable
from tillwise.incremental.purchases import PurchaseTable, without_replays
from tillwise.incremental.segments import SegmentTable
from tillwise.plans.calendar import AS_OF, NEXT_QUARTER
from tillwise.sources.scratch import create_scratch_folder
from tillwise.sources.tables import read_tables


def append_txn_feed(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Append new, deduplicated purchases from the feed and return the updated table."""
    txns, feed = read_tables(spark, folder, "txns", "txn_feed")
    return (
        PurchaseTable(spark, workspace or create_scratch_folder(spark))
        .seed(txns)
        .append(feed)
        .read()
    )


def apply_txn_corrections(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Apply each purchase's latest correction (update or void) and return the updated table."""
    txns, corrections = read_tables(spark, folder, "txns", "txn_corrections")
    purchases = PurchaseTable(spark, workspace or create_scratch_folder(spark))
    return purchases.seed(txns).correct(corrections).read()


def upsert_behavior(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Upsert each customer's latest engagement counters and return the updated table."""
    behavior, feed = read_tables(spark, folder, "behavior", "behavior_feed")
    behavior_table = BehaviorTable(spark, workspace or create_scratch_folder(spark))
    return behavior_table.seed(behavior).refresh(feed).read()


def refresh_rfm_features(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = NEXT_QUARTER,
) -> DataFrame:
    """Recompute features for buyers with new or corrected purchases and return the full table."""
    txns, feed, corrections = read_tables(
        spark, folder, "txns", "txn_feed", "txn_corrections"
    )
    location = workspace or create_scratch_folder(spark)
    purchases = PurchaseTable(spark, location).seed(txns)
    features = FeatureTable(spark, location).catch_up(purchases)
    return features.catch_up(purchases.append(feed).correct(corrections)).read(as_of)


def refresh_segments(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    since: date = AS_OF,
    as_of: date = NEXT_QUARTER,
) -> DataFrame:
    """Rescore the stored buyers with the new purchases and return those whose segment changed."""
    txns, feed = read_tables(spark, folder, "txns", "txn_feed")
    segment_table = SegmentTable(spark, workspace or create_scratch_folder(spark)).seed(
        txns, since
    )
    return segment_table.advance(without_replays(feed, txns), as_of)
