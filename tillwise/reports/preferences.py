"""Each buyer's top category, top payment method and most frequent manually assigned label.

Each ``by_*`` input holds purchases aggregated by customer and only the column it is named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import percent


def customer_preferences(
    by_category: DataFrame, by_payment: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return each buyer's segment, top category by spend and most frequent payment method."""
    top_categories = _top_value_per_customer(
        by_category, "category", "zeroifnull(monetary)"
    )
    top_payments = _top_value_per_customer(by_payment, "payment", "frequency")
    join_key = "customer_id"
    return (
        scored.select(join_key, "rfm_segment")
        .join(
            top_categories.toDF(join_key, "top_category", "category_spend"),
            join_key,
            "left",
        )
        .join(
            top_payments.toDF(join_key, "top_payment", "payment_count"),
            join_key,
            "left",
        )
    )


def buyer_labels(by_label: DataFrame) -> DataFrame:
    """Return the most frequent ``true_segment`` across each labelled buyer's purchases."""
    return _top_value_per_customer(by_label, "true_segment", "frequency").drop("weight")


def label_agreement(by_label: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the RFM segment distribution for each manual label, including unlabelled buyers."""
    share = percent("customers", "sum(customers) OVER (PARTITION BY true_segment)")
    return (
        scored.join(buyer_labels(by_label), "customer_id", "left")
        .groupBy("true_segment", "rfm_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("pct_of_label", share)
    )


def _top_value_per_customer(
    aggregated: DataFrame, column: str, weight: str
) -> DataFrame:
    """Return each buyer's top non-null ``column`` value by ``weight``, ties by ascending value."""
    return (
        aggregated.filter(F.col(column).isNotNull())
        .groupBy("customer_id")
        .agg(F.expr(f"min(struct(-{weight} AS negated, {column})) AS best"))
        .selectExpr("customer_id", f"best.{column}", "-best.negated AS weight")
    )
