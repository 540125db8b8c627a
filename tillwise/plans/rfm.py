"""Named queries for RFM measures, scores and segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.calendar import AS_OF, PREVIOUS_QUARTER
from tillwise.reports import segments
from tillwise.rfm import features, scoring, snapshots, statistics
from tillwise.rfm.history import SegmentHistory
from tillwise.rfm.rules import SCORED_COLUMNS, TILE_RULE
from tillwise.sources.scratch import materialize, create_scratch_folder
from tillwise.sources.tables import read_table, read_tables

SNAPSHOT_MONTHS = 12


def rfm_features(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate transactions into last purchase date, recency, frequency and spend per buyer."""
    return features.rfm_features(read_table(spark, folder, "txns"), as_of)


def customer_features(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Join each buyer's RFM measures, engagement counters, age and channel into one wide row."""
    tables = read_tables(spark, folder, "txns", "behavior", "customers")
    return features.customer_features(*tables, as_of)


def rfm_stats(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the mean and exact median of each RFM measure."""
    return statistics.means_and_medians(materialize(rfm_features(spark, folder, as_of)))


def rfm_ranks(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each buyer's exact global rank on each RFM measure."""
    return scoring.measure_ranks(rfm_features(spark, folder, as_of))


def rfm_segments_quantile(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score and segment every buyer by rank quintiles; the most recent buyers score 5."""
    return scoring.rfm_segments(read_table(spark, folder, "txns"), as_of).select(
        *SCORED_COLUMNS
    )


def rfm_segments_ntile(
    spark: SparkSession, folder: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Score and segment every buyer by ``ntile(5)`` buckets; the most recent buyers score 1."""
    scored = scoring.rfm_segments(read_table(spark, folder, "txns"), as_of, TILE_RULE)
    return segments.score_sheet(scored)


def rfm_segments_by_city(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score and segment each buyer relative to other buyers in the same city."""
    customers = read_table(spark, folder, "customers")
    buyers = features.left_join_accounts(
        rfm_features(spark, folder, as_of), customers, "city"
    )
    return scoring.score_per_group(buyers, "city")


def approx_rfm_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score and segment buyers by approximate quintile cut points; ties get equal scores."""
    buyers = materialize(rfm_features(spark, folder, as_of))
    return scoring.CutPoints.approximate(buyers).score(buyers).select(*SCORED_COLUMNS)


def approx_rfm_quantiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the quartiles and upper percentiles of each measure, per segment and overall."""
    return statistics.approximate_percentiles(
        rfm_segments_quantile(spark, folder, as_of)
    )


def score_cut_points(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the minimum value, maximum value and buyer count per measure and score."""
    return statistics.score_ranges(rfm_segments_quantile(spark, folder, as_of))


def revenue_concentration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative revenue curve by buyer percentile, in descending order of spend."""
    return statistics.concentration_curve(rfm_features(spark, folder))


def compare_scoring_rules(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the buyers for whom the quantile, tile and corrected tile rules agree or differ."""
    return segments.compare_scoring_rules(read_table(spark, folder, "txns"), as_of)


def segment_migration(
    spark: SparkSession,
    folder: str,
    since: date = PREVIOUS_QUARTER,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the buyer count and incremental revenue per segment transition between two dates."""
    return snapshots.segment_migration(read_table(spark, folder, "txns"), since, as_of)


def monthly_segment_snapshots(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write snapshots of buyer scores as of the first day of each of the last twelve months."""
    return _backfill_snapshots(spark, folder, workspace, as_of).read()


def segment_history(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write each buyer's segment history, with validity intervals from the monthly snapshots."""
    snapshot_table = _backfill_snapshots(spark, folder, workspace, as_of)
    history = SegmentHistory(spark, snapshot_table.location)
    history.extend(snapshot_table)
    return history.read()


def _backfill_snapshots(
    spark: SparkSession, folder: str, workspace: str | None, as_of: date
) -> snapshots.SnapshotTable:
    snapshot_table = snapshots.SnapshotTable(
        spark, workspace or create_scratch_folder(spark)
    )
    snapshot_dates = snapshots.month_starts(as_of, SNAPSHOT_MONTHS)
    snapshot_table.backfill(read_table(spark, folder, "txns"), snapshot_dates)
    return snapshot_table
