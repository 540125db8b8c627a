"""Aggregation and union helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_global_aggregates(report: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates computed over the entire report to every row.

    Use only for reports with a bounded row count, such as one row per segment or cluster.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    aggregated = report.agg(F.collect_list(F.struct("*")).alias("_rows"), *agg_exprs)
    return aggregated.select(F.inline("_rows"), *aggregates)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
