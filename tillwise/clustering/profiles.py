"""Profile clusters in unscaled business units and assign descriptive labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    money_total,
    percent,
    safe_divide,
    ratio_half_even,
)
from tillwise.operators.totals import with_global_aggregates
from tillwise.schemas import CLUSTER_FEATURES

PROFILE_MEANS = (*CLUSTER_FEATURES, "rfm_total")
# Engagement counters that the dashboard compares across cluster labels.
SIGNALS = ("app_sessions_30d", "cart_abandons_30d", "wishlist_items", "referrals_made")


def cluster_profiles(
    assigned_df: DataFrame, cluster_col: str, columns: Sequence[str] = PROFILE_MEANS
) -> DataFrame:
    """Return each cluster's customer count and exact means, rounded half-even to one decimal."""
    mean_exprs = (
        ratio_half_even(f"sum({c})", "count(*)", 1).cast("double").alias(c)
        for c in columns
    )
    return assigned_df.groupBy(cluster_col).agg(
        F.count("*").alias("customers"), *mean_exprs
    )


def label_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add ``cluster_label`` and the three thresholds used to derive it.

    The thresholds are quantiles of the profiles, unweighted by cluster size. Labels are therefore
    relative to the other clusters, and several clusters may share a label.
    """
    with_thresholds_df = with_global_aggregates(
        profiles_df,
        monetary_q75=F.percentile("monetary", 0.75),
        recency_q33=F.percentile("recency", 0.33),
        recency_q67=F.percentile("recency", 0.67),
    )
    label_expr = """
        CASE WHEN monetary > monetary_q75 THEN 'High-Value'
             WHEN recency < recency_q33 THEN 'Active-Occasional'
             WHEN recency > recency_q67 THEN 'Dormant'
             ELSE 'Regular' END"""
    return with_thresholds_df.withColumn("cluster_label", F.expr(label_expr))


def cluster_summary(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's label, size, mean spend and mean recency."""
    return (
        labelled_df.groupBy("kmeans_cluster", "cluster_label")
        .agg(
            F.count("*").alias("customers"),
            safe_divide("sum(monetary)", "count(*)").alias("avg_spend"),
            F.avg("recency").alias("avg_recency"),
        )
        .orderBy("kmeans_cluster")
    )


def behavior_by_label(
    labelled_df: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Compute the mean of each signal per label and min-max scale it across labels."""
    min_expr, max_expr = (
        f"{agg}(mean_value) OVER (PARTITION BY signal)" for agg in ("min", "max")
    )
    return (
        labelled_df.groupBy("cluster_label")
        .agg(*(F.avg(signal).alias(signal) for signal in signals))
        .unpivot("cluster_label", list(signals), "signal", "mean_value")
        .withColumn(
            "scaled_value",
            safe_divide(f"mean_value - {min_expr}", f"{max_expr} - {min_expr}"),
        )
    )


def segment_crosstab(labelled_df: DataFrame) -> DataFrame:
    """Break down each RFM segment's buyer count and revenue by cluster."""
    segment_pct = percent("customers", "sum(customers) OVER (PARTITION BY rfm_segment)")
    return (
        labelled_df.groupBy("rfm_segment", "kmeans_cluster", "cluster_label")
        .agg(F.count("*").alias("customers"), money_total("monetary").alias("revenue"))
        .withColumn("pct_of_segment", segment_pct)
    )
