"""Validate the lines of a load against each other and against stored data.

The checks run once, on IDs and hashes, and produce rows only for lines that will not be inserted.
A line's raw text is retained only if it cannot be reconstructed from its parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.ingest.validation import parse_lines
from tillwise.operators.joins import (
    is_broadcastable,
    join_skewed_with_counts,
    join_sparse,
)
from tillwise.operators.totals import union_by_name
from tillwise.schemas import TableSpec
from tillwise.sources.scratch import materialize

UNKNOWN_CUSTOMER = "unknown_customer"
REPEATED_KEY = "repeated_key"
# Not an error: an earlier load already stored this exact line.
ALREADY_STORED = "already_stored"


def typed_lines(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse lines and replace ``line_text`` with ``odd_text``, set only for non-canonical lines.

    ``line_hash`` identifies a line by file name, line number and text, regardless of delivery.
    """
    return (
        parse_lines(lines_df, table)
        .withColumn("line_hash", F.xxhash64("file_name", "line_no", "line_text"))
        .withColumn("odd_text", F.nullif("line_text", _canonical_line_text(table)))
        .drop("line_text")
    )


def reconstruct_line_text(table: TableSpec) -> Column:
    """Reconstruct the original ``line_text`` of a row from ``typed_lines``."""
    return F.coalesce("odd_text", _canonical_line_text(table)).alias("line_text")


def assign_reject_reasons(
    typed_df: DataFrame, key: str, stored_df: DataFrame, customers_df: DataFrame | None
) -> DataFrame:
    """Fill in the reject ``reason`` of materialized typed lines; it stays null for lines to insert.

    ``stored_df`` holds the ``key`` and ``line_hash`` of previously loaded rows. If ``customers_df``
    is given, each line's ``customer_id`` must be null or exist in it.
    """
    valid_df = typed_df.filter("reason IS NULL")
    rejections = []
    if customers_df is not None:
        customer_counts_df = (
            valid_df.dropna(subset="customer_id").groupBy("customer_id").count()
        )
        unknown_df = materialize(
            customer_counts_df.join(
                customers_df.select("customer_id"), "customer_id", "anti"
            )
        )
        unknown_df = unknown_df.withColumn("verdict", F.lit(UNKNOWN_CUSTOMER))
        flagged_df = join_skewed_with_counts(
            valid_df, unknown_df, "customer_id", ["line_id"], "left"
        )
        rejections.append(
            flagged_df.filter("verdict IS NOT NULL").select("line_id", "verdict")
        )
        valid_df = flagged_df.filter("verdict IS NULL")
    rejections.append(
        _resolve_key_conflicts(
            valid_df.select("line_id", key, "line_hash"), key, stored_df
        )
    )
    rejections = materialize(union_by_name(rejections))

    result_df = join_sparse(typed_df, rejections, ["line_id"], "left")
    result_df = result_df.withColumn("reason", F.coalesce("reason", "verdict")).drop(
        "verdict"
    )
    return result_df if is_broadcastable(rejections) else materialize(result_df)


def _resolve_key_conflicts(
    incoming_df: DataFrame, key: str, stored_df: DataFrame
) -> DataFrame:
    """Flag lines that are already stored, or duplicate the key of a stored row or earlier line."""
    conflicts_df = materialize(
        incoming_df.groupBy(key)
        .agg(F.min("line_id").alias("first_id"), F.count("*").alias("count"))
        .join(stored_df.select(key, F.col("line_hash").alias("holder")), key, "left")
        .filter("count > 1 OR holder IS NOT NULL")
    )
    reason = F.when(F.expr("holder = line_hash"), ALREADY_STORED).otherwise(
        REPEATED_KEY
    )
    return (
        join_skewed_with_counts(incoming_df, conflicts_df, key, ["line_id"])
        .filter("holder IS NOT NULL OR line_id != first_id")
        .select("line_id", reason.alias("verdict"))
    )


def _canonical_line_text(table: TableSpec) -> Column:
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in table.columns)), ",", ""
    )
