"""Aggregate purchases into one row of features per buyer.

These rows feed all downstream steps. Partial aggregation runs within each input partition before
the shuffle, so even a shared account with a third of all purchases causes no skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum, sum_in_cents
from tillwise.functions.dates import days_since
from tillwise.operators.totals import union_by_name
from tillwise.schemas import COUNTERS, MEASURES, MONEY

TOTALS_COLUMNS = ("customer_id", "last_purchase", "frequency", "monetary")
TOTALS_DDL = (
    f"customer_id bigint, last_purchase date, frequency bigint, monetary {MONEY}"
)

# Integer code for each acquisition channel. Unknown values and nulls map to 0.
CHANNEL_CODES = {"App": 0, "Web": 1, "In-Store": 2}


def drop_anonymous_txns(txns: DataFrame) -> DataFrame:
    """Filter out purchases with a null ``customer_id``."""
    return txns.filter("customer_id IS NOT NULL")


def aggregate_purchases(txns: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate purchases by ``customer_id`` and ``group_cols``.

    Returns ``last_purchase``, ``frequency``, ``monetary`` and the count of non-null ``amounts``.
    Anonymous purchases are grouped as one customer. A date or sum is null if all its inputs are.
    """
    return txns.groupBy("customer_id", *group_cols).agg(
        F.max("txn_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        sum_in_cents("amount").alias("monetary"),
        F.count("amount").alias("amounts"),
    )


def roll_up_by_customer(aggregated: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up purchase aggregates to one row per customer and ``group_cols``."""
    agg_funcs = {
        "last_purchase": F.max,
        "frequency": F.sum,
        "monetary": money_sum,
        "amounts": F.sum,
    }
    agg_exprs = (
        func(name).alias(name)
        for name, func in agg_funcs.items()
        if name in aggregated.columns
    )
    return aggregated.groupBy("customer_id", *group_cols).agg(*agg_exprs)


def purchase_totals(txns: DataFrame) -> DataFrame:
    """Return the per-customer aggregates needed to compute the RFM measures."""
    return aggregate_purchases(txns).select(*TOTALS_COLUMNS)


def combine_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge totals from disjoint sets of purchases into one row per customer."""
    return roll_up_by_customer(
        union_by_name(df.select(*TOTALS_COLUMNS) for df in partial_totals)
    )


def measures_as_of(
    totals: DataFrame, as_of: date | None, fill: bool = True
) -> DataFrame:
    """Add ``recency`` in days to purchase totals. If ``fill``, replace null measures with 0."""
    recency = days_since("last_purchase", as_of)
    monetary = F.col("monetary")
    if fill:
        recency = F.zeroifnull(recency)
        monetary = F.zeroifnull(monetary)
    return totals.select(
        "customer_id",
        "last_purchase",
        recency.alias("recency"),
        "frequency",
        monetary.alias("monetary"),
        *(name for name in totals.columns if name not in (*TOTALS_COLUMNS, "recency")),
    )


def rfm_features(txns: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute recency, frequency and monetary value for each buyer."""
    return measures_as_of(purchase_totals(drop_anonymous_txns(txns)), as_of)


def with_engagement_counters(buyers: DataFrame, behavior: DataFrame) -> DataFrame:
    """Join the engagement counters to buyers, filling missing values with 0."""
    counters = behavior.select("customer_id", *COUNTERS)
    return buyers.join(counters, "customer_id", "left").fillna(0, list(COUNTERS))


def left_join_accounts(
    buyers: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Join account columns to buyers, leaving them null for buyers without an account."""
    return buyers.join(customers.select("customer_id", *columns), "customer_id", "left")


def inner_join_accounts(
    buyers: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Join account columns to buyers, dropping buyers without an account."""
    return buyers.join(customers.select("customer_id", *columns), "customer_id")


def encode_channel(channel_col: str = "channel") -> Column:
    """Encode the acquisition channel as a small integer."""
    codes = F.create_map(
        *(F.lit(item) for pair in CHANNEL_CODES.items() for item in pair)
    )
    return F.zeroifnull(F.try_element_at(codes, channel_col))


def customer_features(
    txns: DataFrame,
    behavior: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build the per-buyer feature table: RFM measures, engagement counters, age and channel."""
    return customer_features_from_totals(
        purchase_totals(drop_anonymous_txns(txns)), behavior, customers, as_of
    )


def customer_features_from_totals(
    totals: DataFrame,
    behavior: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build the same table as ``customer_features`` from precomputed purchase totals."""
    buyers = with_engagement_counters(
        measures_as_of(totals, as_of).select("customer_id", *MEASURES), behavior
    )
    return left_join_accounts(buyers, customers, "age", "channel").withColumn(
        "channel_enc", encode_channel()
    )
