"""Lifetime value (LTV): revenue per customer, by city, acquisition channel and sign-up cohort.

``totals`` is the output of ``aggregate_purchases`` with one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    money_sum,
    money_total,
    safe_divide,
    ratio_half_up,
)
from tillwise.functions.dates import month_number
from tillwise.rfm.features import aggregate_purchases, inner_join_accounts
from tillwise.schemas import MONEY
from tillwise.sources.tables import estimate_num_partitions

CUBE_DIMENSIONS = ("city", "channel", "rfm_segment")


def city_channel_ltv(
    totals: DataFrame, customers: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the city and channel pairs with the highest revenue per *buyer*."""
    return (
        inner_join_accounts(totals, customers, "city", "channel")
        .groupBy("city", "channel")
        .agg(
            F.count("*").alias("customers"),
            money_sum("monetary").alias("total_revenue"),
            ratio_half_up("sum(monetary)", "sum(amounts)", 2)
            .cast(MONEY)
            .alias("avg_order_value"),
            ratio_half_up("sum(monetary)", "count(*)", 2)
            .cast(MONEY)
            .alias("ltv_per_customer"),
        )
        .orderBy(
            F.desc_nulls_first("ltv_per_customer"),
            F.asc_nulls_last("city"),
            F.asc_nulls_last("channel"),
        )
        .limit(top_n)
    )


def channel_ltv(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, order value and revenue per *acquired customer* for channels with sales."""
    return (
        customers.filter("channel IS NOT NULL")
        .join(totals, "customer_id", "left")
        .groupBy("channel")
        .agg(
            money_total("monetary").alias("total_revenue"),
            safe_divide("sum(monetary)", "sum(amounts)").alias("avg_order"),
            F.sum("amounts").alias("transactions"),
            safe_divide("coalesce(sum(monetary), 0)", "count(*)").alias(
                "ltv_per_customer"
            ),
        )
        .filter("transactions IS NOT NULL")
    )


def channel_uplift(
    ltv: DataFrame, channel: str = "App", baseline: str = "Web"
) -> DataFrame:
    """Compute the percent uplift in average order value over ``baseline`` from ``channel_ltv``."""
    channel_avg, baseline_avg = (
        F.max(F.when(F.col("channel") == name, F.col("avg_order")))
        for name in (channel, baseline)
    )
    return ltv.filter(F.col("channel").isin(channel, baseline)).agg(
        channel_avg.alias(f"{channel.lower()}_avg_order"),
        baseline_avg.alias(f"{baseline.lower()}_avg_order"),
        ((F.try_divide(channel_avg, baseline_avg) - 1) * 100).alias("uplift_pct"),
    )


def signup_cohort_ltv(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute cumulative monthly revenue per acquired customer, by sign-up month and channel.

    Purchases from before the sign-up month count towards that month.
    """
    members = customers.filter("signup_date IS NOT NULL").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"), "channel"
    )
    # There are nearly as many buyer-months as purchases, so the partition count must scale with the
    # input size. Partition by customer and month first to reduce skew from shared accounts.
    num_partitions = estimate_num_partitions(txns, customers)
    dated_txns = txns.filter("txn_date IS NOT NULL").withColumn(
        "month", month_number("txn_date")
    )
    monthly_totals = aggregate_purchases(
        dated_txns.repartition(num_partitions, "customer_id", "month"), "month"
    )
    offset = F.greatest(F.col("month") - month_number("cohort_month"), F.lit(0))
    activity = (
        monthly_totals.repartition(num_partitions, "customer_id")
        .join(
            members.repartition(num_partitions, "customer_id").hint("shuffle_hash"),
            "customer_id",
        )
        .groupBy("customer_id", "cohort_month", "channel", offset.alias("month_offset"))
        .agg(F.sum("monetary").alias("spend"))
        .groupBy("cohort_month", "channel", "month_offset")
        .agg(F.count("*").alias("buyers"), money_total("spend").alias("revenue"))
    )
    cohort_sizes = members.groupBy("cohort_month", "channel").agg(
        F.count("*").alias("members")
    )
    # Window partitions are small: each cohort has one row per month plus one row for its size.
    cohort_window = "PARTITION BY cohort_month, channel"
    size_sql = f"max(members) OVER ({cohort_window})"
    return (
        activity.unionByName(cohort_sizes, allowMissingColumns=True)
        .select(
            "cohort_month",
            "channel",
            "month_offset",
            F.expr(size_sql).alias("cohort_size"),
            "buyers",
            "revenue",
            safe_divide(
                f"sum(revenue) OVER ({cohort_window} ORDER BY month_offset)", size_sql
            ).alias("cumulative_ltv"),
        )
        .filter("month_offset IS NOT NULL")
    )


def ltv_cube(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Precompute LTV for every combination of ``CUBE_DIMENSIONS``, for dashboard filtering.

    ``rolled_up`` is the grouping ID bitmask (4, 2 and 1 in dimension order), which distinguishes
    subtotals from nulls in the data. Buyers are pre-aggregated before the cube's 8x row expansion.
    """
    base_aggregates = (
        inner_join_accounts(scored, customers, "city", "channel")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("members"),
            F.sum("frequency").alias("purchases"),
            F.sum("monetary").alias("spend"),
        )
    )
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        F.sum("members").alias("buyers"),
        F.sum("purchases").alias("transactions"),
        money_total("spend").alias("total_revenue"),
        safe_divide("sum(spend)", "sum(members)").alias("ltv_per_customer"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])
