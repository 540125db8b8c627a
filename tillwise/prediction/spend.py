"""Forecast each buyer's incremental lifetime value.

The forecast is top-down: total spend by existing buyers is assumed to match the previous horizon.
It is allocated by each buyer's *activity* (a time-decayed purchase count) times their average order
value. The purchase rate for each activity level is calibrated on the previous horizon, so lapsed
and one-time buyers are forecast to spend less than their history suggests.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_total, safe_divide
from tillwise.functions.literals import sql_literal
from tillwise.rfm.features import drop_anonymous_txns
from tillwise.sources.scratch import materialize

HORIZON_DAYS = 184
# Smoothing pseudo-counts, in purchases. They shrink each buyer's average order value towards the
# global average, and each activity level's yield towards 1.
PRIOR_ORDERS, PRIOR_ACTIVITY = 1, 20
# Absolute error is minimized by the median, which for a count is about this far below the mean.
MEDIAN_GAP = 0.33
# Activity is bucketed in steps of 0.5 on a log2 scale. Above this level, all buyers behave alike.
MAX_ACTIVITY_LEVEL = 12


def forecast_spend(
    txns: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute ``predicted_spend`` over the horizon after ``cutoff`` for each existing buyer.

    ``naive_spend`` repeats the previous horizon, and ``actual_spend`` is the spend observed in
    ``txns``. Undated purchases are ignored, and those on or after the cutoff do not affect the
    forecast.
    """
    horizon = timedelta(days=horizon_days)
    lookback_sql = sql_literal(cutoff - horizon)
    cutoff_sql = sql_literal(cutoff)
    is_past = f"txn_date < {cutoff_sql}"
    is_recent = f"txn_date >= {lookback_sql} AND txn_date < {cutoff_sql}"
    buyers = materialize(
        drop_anonymous_txns(txns)
        .filter(F.col("txn_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            money_total(f"if({is_past}, amount, 0)").alias("spend_to_date"),
            money_total(f"if({is_past}, 0, amount)").alias("actual_spend"),
            money_total(f"if({is_recent}, amount, 0)").alias("naive_spend"),
            F.expr(f"count_if({is_past}) AS orders"),
            F.expr(f"count_if({is_recent}) AS recent_orders"),
            _activity_as_of(cutoff_sql, horizon_days).alias("activity"),
            _activity_as_of(lookback_sql, horizon_days).alias("past_activity"),
        )
        .filter("orders > 0")
    )
    yield_sql = f"(sum(recent_orders) + {PRIOR_ACTIVITY}) / (sum(past_activity) + {PRIOR_ACTIVITY})"
    yield_by_level = (
        buyers.dropna(subset="past_activity")
        .groupBy(_activity_level("past_activity"))
        .agg(F.expr(f"double({yield_sql}) AS yield"))
    )
    total_spend, global_avg_order = buyers.agg(
        F.expr("double(zeroifnull(sum(naive_spend)))"),
        F.zeroifnull(safe_divide("sum(spend_to_date)", "sum(orders)")),
    ).first()
    prior_spend = sql_literal(PRIOR_ORDERS * global_avg_order)
    order_value = (
        f"greatest(spend_to_date + {prior_spend}, 0) / (orders + {PRIOR_ORDERS})"
    )
    predicted_orders = f"greatest(activity * ifnull(yield, 1) - {MEDIAN_GAP}, 0)"
    weighted = (
        buyers.select("*", _activity_level("activity"))
        .join(F.broadcast(materialize(yield_by_level)), "level", "left")
        .selectExpr(
            "*", f"CAST({predicted_orders} * {order_value} AS decimal(26,4)) AS weight"
        )
    )
    (total_weight,) = weighted.agg(F.sum("weight")).first()
    allocated_spend = (
        f"weight * {sql_literal(total_spend / float(total_weight))}"
        if total_weight
        else "naive_spend"
    )
    return weighted.selectExpr(
        "customer_id",
        "spend_to_date",
        "actual_spend",
        f"double({allocated_spend}) AS predicted_spend",
        "double(naive_spend) AS naive_spend",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute each forecast's mean absolute error and total, along with the actual total."""
    return (
        forecast.unpivot(
            "actual_spend", ["predicted_spend", "naive_spend"], "forecast", "spend"
        )
        .groupBy("forecast")
        .agg(
            F.expr("avg(abs(spend - actual_spend)) AS mean_absolute_error"),
            F.expr("sum(spend) AS total"),
            F.expr("double(sum(actual_spend)) AS actual_total"),
        )
    )


def _activity_as_of(as_of_sql: str, horizon_days: int) -> Column:
    """Return the exponentially decayed count of purchases before the given date.

    For a steady buyer, this approximates purchases per horizon. Weights are cast to decimal so the
    sum does not depend on row order.
    """
    weight = f"CAST(exp(least(datediff(txn_date, {as_of_sql}), 0) / {horizon_days}) AS decimal(7,6))"
    return F.expr(f"sum({weight}) FILTER (WHERE txn_date < {as_of_sql})")


def _activity_level(activity_col: str) -> Column:
    return F.expr(
        f"least(floor(2 * log2({activity_col} + 1e-6)), {MAX_ACTIVITY_LEVEL}) AS level"
    )
