"""Predict customer churn.

Training features are computed as of one horizon before the cutoff. A buyer is labelled as churned
if they made no purchase between then and the cutoff, so no later transactions leak into training.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import safe_divide
from tillwise.functions.literals import sql_literal
from tillwise.operators.ordering import with_running_totals
from tillwise.prediction.logistic import (
    CHANNEL_FLAGS,
    MAX_ITERATIONS,
    fit_logistic_regression,
    signed_log,
)
from tillwise.rfm.features import (
    encode_channel,
    drop_anonymous_txns,
    left_join_accounts,
)
from tillwise.sources.scratch import materialize

HORIZON_DAYS = 60
_LOOKBACK_DAYS = (90, 365)
_FEATURES = [
    *(signed_log(f"state.{name}") for name in ("recency", "tenure", "purchases")),
    *(signed_log(f"state.last_{days}") for days in _LOOKBACK_DAYS),
    # Recency as a multiple of the buyer's average interval between purchases.
    signed_log("state.recency * state.purchases / state.tenure"),
    *CHANNEL_FLAGS,
]


def predict_churn(
    txns: DataFrame,
    customers: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each existing buyer's probability of no purchase in the horizon after ``cutoff``.

    ``recency`` is measured at the cutoff, and ``churned`` is the outcome observed in ``txns``.
    """
    horizon = timedelta(days=horizon_days)
    buyer_states = (
        drop_anonymous_txns(txns)
        .filter(F.col("txn_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            _buyer_state_as_of(cutoff - horizon, horizon).alias("past"),
            _buyer_state_as_of(cutoff, horizon).alias("now"),
        )
    )
    buyers = materialize(
        left_join_accounts(buyer_states, customers, "channel").withColumn(
            "channel_enc", encode_channel()
        )
    )
    training_df, scoring_df = (
        buyers.withColumnRenamed(state_col, "state").filter("state.purchases > 0")
        for state_col in ("past", "now")
    )
    if training_df.select("state.churned").distinct().count() == 2:
        probability_sql = fit_logistic_regression(
            training_df, _FEATURES, "state.churned", max_iterations
        )
    else:
        # Training needs both classes; fall back to a probability that increases with recency.
        probability_sql = f"state.recency / (state.recency + {horizon_days})"
    return scoring_df.selectExpr(
        "customer_id",
        "state.recency",
        "state.churned",
        f"{probability_sql} AS churn_probability",
    )


def churn_backtest(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC against ``churned`` for the model and a recency-only baseline.

    AUC is the probability that a churned buyer scores above a retained one; ties count as half.
    """
    counts_by_score = (
        predictions.selectExpr("churned", "churn_probability AS model", "recency")
        .unpivot("churned", ["model", "recency"], "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            F.expr("count_if(churned) AS lost"), F.expr("count_if(NOT churned) AS kept")
        )
    )
    u_statistic_sql = "sum(lost * (running_kept - kept / 2))"
    return (
        with_running_totals(counts_by_score, ["kept"], ["score"], ["predictor"])
        .groupBy("predictor")
        .agg(
            F.expr("sum(lost + kept) AS buyers"),
            safe_divide("sum(lost)", "sum(lost + kept)").alias("churned_share"),
            safe_divide(u_statistic_sql, "double(sum(lost)) * sum(kept)").alias(
                "roc_area"
            ),
        )
    )


def _buyer_state_as_of(as_of: date, horizon: timedelta) -> Column:
    """Build a struct of a buyer's features before ``as_of`` and churn label for the horizon."""

    def count_purchases_sql(start: date, end: date) -> str:
        return f"count_if(txn_date >= {sql_literal(start)} AND txn_date < {sql_literal(end)})"

    as_of_sql = sql_literal(as_of)
    lookback_counts = (
        f"{count_purchases_sql(as_of - timedelta(days), as_of)} AS last_{days}"
        for days in _LOOKBACK_DAYS
    )
    return F.expr(f"""struct(
        datediff({as_of_sql}, max(txn_date) FILTER (WHERE txn_date < {as_of_sql})) AS recency,
        datediff({as_of_sql}, min(txn_date)) AS tenure,
        count_if(txn_date < {as_of_sql}) AS purchases,
        {", ".join(lookback_counts)},
        {count_purchases_sql(as_of, as_of + horizon)} = 0 AS churned)""")
