"""Named prediction queries. Each also writes its evaluation to the workspace's ``reports``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.calendar import (
    AS_OF,
    CHURN_CUTOFF,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
)
from tillwise.prediction import churn, labels, spend
from tillwise.prediction.recommendations import Recommender
from tillwise.sources.exports import publish_report
from tillwise.sources.scratch import create_scratch_folder
from tillwise.sources.tables import read_table, read_tables


def true_segment_classifier(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict each buyer's staff-assigned label and report accuracy on the holdout set."""
    tables = read_tables(spark, folder, "txns", "behavior", "customers")
    predictions = labels.predict_labels(*tables, as_of)
    accuracy = labels.label_accuracy(predictions)
    publish_report(
        accuracy, workspace or create_scratch_folder(spark), "label_accuracy"
    )
    return predictions


def churn_prediction(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    cutoff: date = CHURN_CUTOFF,
) -> DataFrame:
    """Predict each buyer's 60-day churn probability and report backtest metrics."""
    predictions = churn.predict_churn(
        *read_tables(spark, folder, "txns", "customers"), cutoff
    )
    backtest = churn.churn_backtest(predictions)
    publish_report(
        backtest, workspace or create_scratch_folder(spark), "churn_backtest"
    )
    return predictions


def churn_backtest(
    spark: SparkSession, folder: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Compare the churn model with a recency-only baseline by ROC AUC."""
    tables = read_tables(spark, folder, "txns", "customers")
    return churn.churn_backtest(churn.predict_churn(*tables, cutoff))


def category_recommendations(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    cutoff: date = RECOMMENDATION_CUTOFF,
) -> DataFrame:
    """Recommend three unpurchased categories to each buyer and report the hit rate."""
    txns = read_table(spark, folder, "txns")
    recommender = Recommender.fit(txns, cutoff)
    recommendations = recommender.recommend()
    hit_rates = recommender.hit_shares(
        txns, model=recommendations, popular=recommender.most_popular()
    )
    publish_report(
        hit_rates, workspace or create_scratch_folder(spark), "recommendation_hits"
    )
    return recommendations


def ltv_forecast(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
    horizon_days: int = spend.HORIZON_DAYS,
) -> DataFrame:
    """Forecast each buyer's spend (six months ahead by default) and report forecast errors."""
    forecast = spend.forecast_spend(
        read_table(spark, folder, "txns"), cutoff, horizon_days
    )
    errors = spend.forecast_errors(forecast)
    publish_report(errors, workspace or create_scratch_folder(spark), "forecast_errors")
    return forecast.drop("naive_spend")
