"""Row and customer counts for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.totals import union_by_name


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and exact distinct customer count of each table."""
    return union_by_name(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
        for name, table in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return only the row count of each table, which requires no column scan in Parquet."""
    return union_by_name(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
