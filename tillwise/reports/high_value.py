"""Identify and profile customers whose spend exceeds a multiple of the average."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import mean_half_up
from tillwise.rfm.features import inner_join_accounts
from tillwise.schemas import MONEY

HIGH_VALUE_MULTIPLE = 2
PROFILE_COLUMNS = ("age", "gender", "city", "channel")


def spend_threshold(
    totals: DataFrame, multiple: float = HIGH_VALUE_MULTIPLE
) -> Decimal | None:
    """Return ``multiple`` times the mean of ``monetary``, or None if it has no non-null values.

    The result is rounded down to the cent, which does not affect ``spend > threshold`` comparisons.
    """
    total_spend, num_customers = totals.agg(
        F.sum("monetary"), F.count("monetary")
    ).first()
    if not num_customers:
        return None
    cents = math.floor(
        100 * Fraction(str(multiple)) * Fraction(total_spend) / num_customers
    )
    return Decimal(cents).scaleb(-2)


def high_value_customers(
    totals: DataFrame, multiple: float = HIGH_VALUE_MULTIPLE
) -> DataFrame:
    """Filter materialized totals, anonymous included, to those strictly above the threshold."""
    return totals.filter(
        F.col("monetary") > F.lit(spend_threshold(totals, multiple))
    ).selectExpr("customer_id", "monetary AS total_spend", "frequency AS order_count")


def high_value_profile(
    high_value: DataFrame, customers: DataFrame, top_n: int = 15
) -> DataFrame:
    """Rank the demographic groups of ``PROFILE_COLUMNS`` by high-value customer count."""
    return (
        inner_join_accounts(high_value, customers, *PROFILE_COLUMNS)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("high_value_count"),
            mean_half_up("total_spend", 2).cast(MONEY).alias("avg_spend"),
            mean_half_up("order_count", 1).cast("double").alias("avg_orders"),
        )
        .orderBy(F.desc("high_value_count"), *map(F.asc_nulls_last, PROFILE_COLUMNS))
        .limit(top_n)
    )
