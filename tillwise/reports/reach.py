"""Approximate distinct buyer counts over any month range, from mergeable HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_total
from tillwise.rfm.features import aggregate_purchases, inner_join_accounts

# Log2 of the number of registers per sketch: at most 8 KB, for a standard error near 1%.
SKETCH_BITS = 13
ALL_TIME = "All"


def monthly_summaries(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue and an HLL sketch of buyers for each city, channel and month."""
    month = F.trunc("txn_date", "month").alias("month")
    monthly_totals = aggregate_purchases(txns.filter("txn_date IS NOT NULL"), month)
    return (
        inner_join_accounts(monthly_totals, customers, "city", "channel")
        .groupBy("city", "channel", "month")
        .agg(
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyer_sketch"),
            money_total("monetary").alias("revenue"),
        )
    )


def buyers_per_period(summaries: DataFrame) -> DataFrame:
    """Roll the summaries up to months, years and ``All``, counting each buyer once per period."""
    month = F.date_format("month", "yyyy-MM")
    year = F.date_format("month", "yyyy")
    periods = summaries.withColumn(
        "period", F.explode(F.array(month, year, F.lit(ALL_TIME)))
    )
    return _merge(periods, "period")


def buyers_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct buyers per city and channel over an inclusive month range."""
    return _merge(
        summaries.filter(F.col("month").between(first_month.replace(day=1), last_month))
    )


def _merge(summaries: DataFrame, *group_cols: str) -> DataFrame:
    return summaries.groupBy("city", "channel", *group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        money_total("revenue").alias("total_revenue"),
    )
