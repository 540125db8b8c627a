"""Named queries that report on segments, spend, channels and campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.calendar import AS_OF
from tillwise.reports import (
    audiences,
    charts,
    high_value,
    inventory,
    lifetime_value,
    preferences,
    reach,
    segments,
    spending,
)
from tillwise.rfm.features import roll_up_by_customer, aggregate_purchases
from tillwise.rfm.rules import QUANTILE_RULE, TILE_RULE, ScoringRule
from tillwise.rfm.scoring import rfm_segments, score_totals, aggregate_and_score
from tillwise.schemas import TABLES
from tillwise.sources.exports import export_parquet
from tillwise.sources.scratch import materialize, create_scratch_folder
from tillwise.sources.tables import read_table, read_tables

MAIN_CATEGORIES = (
    "Grocery",
    "Apparel",
    "Electronics",
    "Home",
    "Beauty",
    "Sports",
    "Books",
    "Toys",
)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct customers in each input table."""
    return inventory.table_counts(
        {t.name: read_table(spark, folder, t.name) for t in TABLES}
    )


def segment_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF, rule: ScoringRule = TILE_RULE
) -> DataFrame:
    """Summarize size, spend, orders and recency by segment."""
    txns = read_table(spark, folder, "txns")
    return segments.segment_summary(rfm_segments(txns, as_of, rule))


def category_by_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF, rule: ScoringRule = TILE_RULE
) -> DataFrame:
    """Aggregate sales by segment and category."""
    txns = read_table(spark, folder, "txns")
    return spending.category_by_segment(
        *aggregate_and_score(txns, "category", as_of, rule)
    )


def payment_by_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF, rule: ScoringRule = TILE_RULE
) -> DataFrame:
    """Summarize payment method usage by segment."""
    txns = read_table(spark, folder, "txns")
    return spending.payment_by_segment(
        *aggregate_and_score(txns, "payment", as_of, rule)
    )


def behavior_by_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF, rule: ScoringRule = TILE_RULE
) -> DataFrame:
    """Return the mean of each engagement counter by segment."""
    txns, behavior = read_tables(spark, folder, "txns", "behavior")
    return segments.behavior_by_segment(behavior, rfm_segments(txns, as_of, rule))


def segment_distribution(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    rule: ScoringRule = QUANTILE_RULE,
) -> DataFrame:
    """Return the count and share of buyers in each of the five segments."""
    txns = read_table(spark, folder, "txns")
    return segments.segment_distribution(rfm_segments(txns, as_of, rule))


def segment_revenue(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    rule: ScoringRule = QUANTILE_RULE,
) -> DataFrame:
    """Return the revenue of each of the five segments."""
    txns = read_table(spark, folder, "txns")
    return segments.segment_revenue(rfm_segments(txns, as_of, rule))


def champion_concentration(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    rule: ScoringRule = QUANTILE_RULE,
) -> DataFrame:
    """Compare the Champions segment's share of buyers with its share of revenue."""
    txns = read_table(spark, folder, "txns")
    return segments.champion_concentration(rfm_segments(txns, as_of, rule))


def category_spend_pivot(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    categories: Sequence[str] = MAIN_CATEGORIES,
    rule: ScoringRule = QUANTILE_RULE,
) -> DataFrame:
    """Pivot spend to one row per segment and one column per main category."""
    txns = read_table(spark, folder, "txns")
    return spending.category_spend_pivot(
        *aggregate_and_score(txns, "category", as_of, rule), categories
    )


def category_spend_share(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    rule: ScoringRule = QUANTILE_RULE,
) -> DataFrame:
    """Return each category's percentage of spend within each segment."""
    txns = read_table(spark, folder, "txns")
    return spending.category_spend_share(
        *aggregate_and_score(txns, "category", as_of, rule)
    )


def customer_preferences(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's segment, top category and preferred payment method."""
    purchase_totals = materialize(
        aggregate_purchases(read_table(spark, folder, "txns"), "category", "payment")
    )
    scored = score_totals(materialize(roll_up_by_customer(purchase_totals)), as_of)
    by_category, by_payment = (
        roll_up_by_customer(purchase_totals, name) for name in ("category", "payment")
    )
    return preferences.customer_preferences(by_category, by_payment, scored)


def segment_label_agreement(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Cross-tabulate staff-assigned labels against computed segments."""
    txns = read_table(spark, folder, "txns")
    return preferences.label_agreement(
        *aggregate_and_score(txns, "true_segment", as_of)
    )


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List customers whose spend exceeds twice the mean."""
    return high_value.high_value_customers(
        materialize(aggregate_purchases(read_table(spark, folder, "txns")))
    )


def high_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 demographic groups by number of high-value customers."""
    customers = read_table(spark, folder, "customers")
    return high_value.high_value_profile(high_value_customers(spark, folder), customers)


def city_channel_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 city and channel pairs by spend per buyer."""
    txns, customers = read_tables(spark, folder, "txns", "customers")
    return lifetime_value.city_channel_ltv(aggregate_purchases(txns), customers)


def channel_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's revenue, order value and revenue per acquired customer."""
    txns, customers = read_tables(spark, folder, "txns", "customers")
    return lifetime_value.channel_ltv(aggregate_purchases(txns), customers)


def channel_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the average order value of App and Web customers."""
    return lifetime_value.channel_uplift(channel_ltv(spark, folder))


def signup_cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue per customer by monthly sign-up cohort and channel."""
    return lifetime_value.signup_cohort_ltv(
        *read_tables(spark, folder, "txns", "customers")
    )


def ltv_cube(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return a cube of buyer counts and revenue over city, channel and segment."""
    txns, customers = read_tables(spark, folder, "txns", "customers")
    return lifetime_value.ltv_cube(rfm_segments(txns, as_of), customers)


def approx_distinct_buyers(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Write monthly sketches by city and channel; estimate distinct buyers per month and year."""
    summaries = reach.monthly_summaries(
        *read_tables(spark, folder, "txns", "customers")
    )
    stored_summaries = export_parquet(
        summaries, workspace or create_scratch_folder(spark), "monthly_summaries"
    )
    return reach.buyers_per_period(stored_summaries)


def recency_monetary_scatter(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's recency, spend and segment for a scatter plot."""
    return charts.scatter_points(rfm_segments(read_table(spark, folder, "txns"), as_of))


def recency_monetary_density(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Bin each segment's buyers by recency (one-week bins) and spend (bins of 1,000)."""
    return charts.density_grid(rfm_segments(read_table(spark, folder, "txns"), as_of))


def scatter_sample(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return a reproducible random sample of 200 buyers per segment for plotting."""
    return charts.scatter_sample(rfm_segments(read_table(spark, folder, "txns"), as_of))


def campaign_audiences(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write a prioritized audience list for each of three campaigns."""
    txns, behavior, customers = read_tables(
        spark, folder, "txns", "behavior", "customers"
    )
    audience_lists = audiences.campaign_audiences(
        rfm_segments(txns, as_of), behavior, customers
    )
    return export_parquet(
        audience_lists,
        workspace or create_scratch_folder(spark),
        "audiences",
        "campaign",
    )
