"""Train a classifier on staff-assigned segment labels and predict a label for every buyer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillwise.prediction.discriminant import classify
from tillwise.prediction.logistic import CHANNEL_FLAGS, signed_log
from tillwise.reports.preferences import buyer_labels
from tillwise.rfm.features import (
    combine_totals,
    drop_anonymous_txns,
    aggregate_purchases,
    customer_features_from_totals,
)
from tillwise.schemas import COUNTERS, MEASURES
from tillwise.sources.scratch import materialize

HOLDOUT_MODULUS = 5
_RAW_FEATURES = [f"double({name})" for name in (*MEASURES, *COUNTERS)]
_FEATURES = {
    f"feature_{index}": expr
    for index, expr in enumerate(
        [*_RAW_FEATURES, *map(signed_log, _RAW_FEATURES), *CHANNEL_FLAGS]
    )
}


def predict_labels(
    txns: DataFrame,
    behavior: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return each buyer's ``true_segment``, if any, and ``predicted_segment``.

    A hash of the customer ID marks about 20% of labelled buyers as ``held_out`` from training.
    """
    holdout_condition = f"pmod(xxhash64(customer_id, {seed}), {HOLDOUT_MODULUS}) = 0"
    purchase_totals = materialize(
        aggregate_purchases(drop_anonymous_txns(txns), "true_segment")
    )
    buyers = materialize(
        customer_features_from_totals(
            combine_totals(purchase_totals), behavior, customers, as_of
        )
        .join(buyer_labels(purchase_totals), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "true_segment",
            f"true_segment IS NOT NULL AND {holdout_condition} AS held_out",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    training_df = buyers.filter("true_segment IS NOT NULL AND NOT held_out")
    predictions = classify(buyers, training_df, list(_FEATURES), "true_segment")
    return predictions.withColumnRenamed("predicted", "predicted_segment")


def label_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the buyer count and classification accuracy for the holdout set."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_buyers",
        "avg(int(predicted_segment <=> true_segment)) AS accuracy",
    )
