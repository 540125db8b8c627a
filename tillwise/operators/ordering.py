"""Exact ranks and running totals over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition on the
group and the full sort key, so a large group or a long run of equal values spans many tasks. A
*slice* is the part of one group within one range partition. Each slice is computed independently
and then offset by the totals of the preceding slices.

In both functions, ``order_by`` must be unique within a group, and null is a valid group key. If the
caller passes a small upper bound on the group size as ``largest_group``, a plain window is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.operators.joins import broadcast_if_small
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

MAX_WINDOW_ROWS = 2_000_000


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``rank`` (the 1-based row number within each group) and ``group_size`` columns."""
    if _fits_single_window(largest_group):
        group_window = Window.partitionBy(*by)
        rank = F.row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        return df.withColumns(
            {"rank": rank, "group_size": F.count("*").over(group_window)}
        )

    sliced = _with_range_slices(df, order_by, by).sortWithinPartitions(*by, *order_by)
    # Generated IDs are consecutive within a partition, which avoids a window and its shuffle.
    numbered = materialize(sliced.withColumn("_row", F.monotonically_increasing_id()))
    preceding_window, full_window = _slice_windows()
    slice_offsets = (
        numbered.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first"))
        .select(
            "_slice",
            (
                F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first") + 1
            ).alias("_shift"),
            F.sum("size").over(full_window).alias("group_size"),
        )
    )
    return numbered.join(
        broadcast_if_small(materialize(slice_offsets)), "_slice"
    ).select(*df.columns, F.expr("_row + _shift AS rank"), "group_size")


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``running_<column>`` (the cumulative sum) and ``total_<column>`` (the group total).

    The summed columns must not contain nulls.
    """
    if _fits_single_window(largest_group):
        group_window = Window.partitionBy(*by)
        return df.select(
            "*",
            *(
                F.sum(c)
                .over(_cumulative_window(group_window, order_by))
                .alias(f"running_{c}")
                for c in columns
            ),
            *(F.sum(c).over(group_window).alias(f"total_{c}") for c in columns),
        )

    sliced = materialize(_with_range_slices(df, order_by, by)).withColumn(
        "_range", F.col("_slice.range")
    )
    preceding_window, full_window = _slice_windows()
    slice_offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .select(
            "_slice",
            *(
                F.zeroifnull(F.sum(c).over(preceding_window)).alias(f"_before_{c}")
                for c in columns
            ),
            *(F.sum(c).over(full_window).alias(f"total_{c}") for c in columns),
        )
    )
    slice_window = _cumulative_window(Window.partitionBy("_range", *by), order_by)
    return (
        sliced.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns({f"_inside_{c}": F.sum(c).over(slice_window) for c in columns})
        .join(broadcast_if_small(materialize(slice_offsets)), "_slice")
        .selectExpr(
            *df.columns,
            *(f"_before_{c} + _inside_{c} AS running_{c}" for c in columns),
            *(f"total_{c}" for c in columns),
        )
    )


def _fits_single_window(largest_group: int | None) -> bool:
    return largest_group is not None and largest_group <= MAX_WINDOW_ROWS


def _with_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add ``_slice``, a struct that acts as a null-safe join key.

    Every action resamples the range boundaries, so the result must be materialized before reuse.
    """
    group_key = F.struct(*by) if by else F.lit("all")
    slice_key = F.struct(
        group_key.alias("group"), F.spark_partition_id().alias("range")
    )
    return df.repartitionByRange(*by, *order_by).withColumn("_slice", slice_key)


def _slice_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a group's preceding slices and over all of its slices.

    Each window holds at most one row per range partition.
    """
    full_window = Window.partitionBy("_slice.group")
    return (
        full_window.orderBy("_slice.range").rowsBetween(Window.unboundedPreceding, -1),
        full_window,
    )


def _cumulative_window(
    window: WindowSpec, order_by: Sequence[Column | str]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
