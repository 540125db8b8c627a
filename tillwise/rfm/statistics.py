"""Distribution statistics for recency, frequency and monetary value across buyers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import percent, safe_divide
from tillwise.operators.ordering import with_running_totals
from tillwise.operators.selection import values_at_ranks
from tillwise.rfm.rules import SCORE_COLUMN_BY_MEASURE
from tillwise.rfm.scoring import QUANTILE_ACCURACY
from tillwise.schemas import MEASURES, MONEY

ALL_BUYERS = "All"
PERCENTILES = (25, 50, 75, 90, 99)


def means_and_medians(buyers: DataFrame) -> DataFrame:
    """Return the mean and exact median of each measure. ``buyers`` should be materialized."""
    middle_values = values_at_ranks(
        buyers, MEASURES, lambda n: [(n + 1) // 2, n // 2 + 1], "customer_id"
    )
    medians = middle_values.groupBy("measure").agg(
        safe_divide("sum(value)", "2").alias("median_value")
    )
    means = buyers.agg(
        *(safe_divide(f"sum({name})", "count(*)").alias(name) for name in MEASURES)
    )
    return means.unpivot([], list(MEASURES), "measure", "mean_value").join(
        F.broadcast(medians), "measure", "left"
    )


def approximate_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure per segment and for all buyers, in one pass."""
    fractions = [pct / 100 for pct in percentiles]
    percentile_exprs = (
        F.percentile_approx(
            F.col(name).cast("double"), fractions, QUANTILE_ACCURACY
        ).alias(name)
        for name in MEASURES
    )
    return (
        scored.withColumn(
            "rfm_segment", F.explode(F.array("rfm_segment", F.lit(ALL_BUYERS)))
        )
        .groupBy("rfm_segment")
        .agg(F.count("*").alias("customers"), *percentile_exprs)
        .unpivot(["rfm_segment", "customers"], list(MEASURES), "measure", "estimate")
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "rfm_segment",
            "measure",
            "customers",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("rfm_segment", "measure", "pct", "customers", "estimate")
    )


def score_ranges(scored: DataFrame) -> DataFrame:
    """Return the customer count and the minimum and maximum value for each measure and score."""
    stack_args = ", ".join(
        f"'{name}', {score_column}, CAST({name} AS {MONEY})"
        for name, score_column in SCORE_COLUMN_BY_MEASURE.items()
    )
    return (
        scored.selectExpr(
            f"stack({len(SCORE_COLUMN_BY_MEASURE)}, {stack_args}) AS (measure, score, value)"
        )
        .groupBy("measure", "score")
        .agg(
            F.count("*").alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def concentration_curve(buyers: DataFrame) -> DataFrame:
    """Return the cumulative revenue and revenue share of the top 1%, 2%, ... 100% of buyers.

    Buyers with equal spend are interchangeable here, so only the distinct totals are sorted.
    """
    spend_levels = buyers.groupBy("monetary").agg(
        F.count("*").alias("buyers"), F.sum("monetary").alias("spend")
    )
    curve_points = (
        with_running_totals(spend_levels, ["buyers", "spend"], [F.desc("monetary")])
        .withColumn(
            "first_pct", F.expr("100 * (running_buyers - buyers) div total_buyers + 1")
        )
        .withColumn("last_pct", F.expr("100 * running_buyers div total_buyers"))
        .filter("first_pct <= last_pct")
        .withColumn(
            "top_pct", F.expr("explode(sequence(int(first_pct), int(last_pct)))")
        )
        .withColumn("customers", F.expr("(top_pct * total_buyers + 99) div 100"))
        .withColumn(
            "revenue", F.expr("running_spend - (running_buyers - customers) * monetary")
        )
        .select("top_pct", "customers", "revenue", "total_spend")
    )
    pct_grid = buyers.sparkSession.range(1, 101, numPartitions=1).selectExpr(
        "int(id) AS top_pct"
    )
    return pct_grid.join(F.broadcast(curve_points), "top_pct", "left").select(
        "top_pct",
        F.zeroifnull("customers").alias("customers"),
        F.zeroifnull("revenue").cast(MONEY).alias("revenue"),
        percent("revenue", "total_spend").alias("pct_of_revenue"),
    )
