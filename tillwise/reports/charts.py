"""Data for the recency vs. spend chart: scatter points, a density grid and a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_total, safe_divide, uniform_hash


def scatter_points(scored: DataFrame) -> DataFrame:
    """Return one point per buyer: recency, spend in thousands and segment."""
    spend_thousands = safe_divide("monetary", "1000").alias("monetary_thousands")
    return scored.select("customer_id", "recency", spend_thousands, "rfm_segment")


def density_grid(
    scored: DataFrame, cell_days: int = 7, cell_spend: int = 1000
) -> DataFrame:
    """Aggregate buyer counts and revenue by segment and grid cell, keyed by its lower bounds."""
    return scored.groupBy(
        "rfm_segment",
        F.expr(f"recency - pmod(recency, {cell_days}) AS recency_from"),
        F.expr(f"bigint(monetary - pmod(monetary, {cell_spend})) AS monetary_from"),
    ).agg(F.count("*").alias("customers"), money_total("monetary").alias("revenue"))


def scatter_sample(
    scored: DataFrame, per_segment: int = 200, seed: int = 42
) -> DataFrame:
    """Sample up to ``per_segment`` buyers from each segment, with their sampling ``weight``.

    The buyers with the lowest id hashes are selected, so the sample does not depend on row order.
    Rows are prefiltered by hash to reduce the shuffle and sort. The filter keeps over twice as many
    as needed, so the probability of an undersized sample is below 1e-40.
    """
    segment_sizes = scored.groupBy("rfm_segment").agg(F.count("*").alias("members"))
    sample_window = Window.partitionBy("rfm_segment").orderBy("ticket", "customer_id")
    weight = safe_divide("members", f"least(members, {per_segment})").alias("weight")
    return (
        scored.withColumn("ticket", F.expr(uniform_hash(["customer_id", str(seed)])))
        .join(F.broadcast(segment_sizes), "rfm_segment")
        .filter(f"ticket * members < {2 * per_segment + 400}")
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= per_segment)
        .select("customer_id", "rfm_segment", "recency", "monetary", weight)
    )
