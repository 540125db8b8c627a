"""Merge overlapping and adjacent spans within each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(
    spans: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans that share the same document key."""
    window_spec = Window.partitionBy(*key_columns).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("gap").over(window_spec))
        .groupBy(*key_columns, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )
