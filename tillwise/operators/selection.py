"""Select the rows at a few exact ranks without a global sort.

The first pass builds a histogram with log-scale bins about 1% wide. Its counts give the bin and the
offset within that bin for each target rank, so the second pass only has to sort those bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import rank_rows
from tillwise.sources.tables import create_local_dataframe

# Binning preserves sort order, with nulls last. All 64-bit integers fit in 9,000 bins.
_BIN_EXPR = (
    "coalesce(int(sign(double(value)) * log1p(abs(double(value))) * 100), 1000000)"
)


def values_at_ranks(
    df: DataFrame,
    measures: Sequence[str],
    get_ranks: Callable[[int], Sequence[int]],
    tiebreaker: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``value`` and ``tiebreaker`` at the target ranks of each numeric ``measure``.

    Ranks are 1-based, ascending by the measure and then by the unique ``tiebreaker`` column, with
    nulls last in both. ``get_ranks`` maps a row count to the target ranks, and the ``slot`` column
    is the index into that list. Ranks are computed within the groups defined by ``group_cols``,
    which must be low-cardinality and non-null. ``df`` is scanned twice.
    """
    series_cols = [*group_cols, "measure"]
    unpivoted = df.unpivot(
        [*group_cols, tiebreaker], list(measures), "measure", "value"
    )
    binned = unpivoted.withColumn("bin", F.expr(_BIN_EXPR))
    histogram = (
        binned.groupBy(*series_cols, "bin").count().toArrow().sort_by("bin").to_pandas()
    )

    targets, max_bin_size = [], 0
    for key, bins in histogram.groupby(series_cols):
        cum_counts = bins["count"].cumsum().to_numpy()
        for slot, rank in enumerate(get_ranks(int(cum_counts[-1]))):
            index = cum_counts.searchsorted(rank)
            bin_size = bins["count"].iloc[index]
            targets.append(
                (
                    *key,
                    bins["bin"].iloc[index],
                    slot,
                    rank - cum_counts[index] + bin_size,
                )
            )
            max_bin_size = max(max_bin_size, bin_size)

    bin_cols = [*series_cols, "bin"]
    ddl = f"{binned.select(*bin_cols).schema.toDDL()}, slot int, rank bigint"
    targets_df = F.broadcast(create_local_dataframe(df.sparkSession, targets, ddl))
    order_by = [F.asc_nulls_last("value"), F.asc_nulls_last(tiebreaker)]
    return (
        rank_rows(
            binned.join(targets_df, bin_cols, "left_semi"),
            order_by,
            bin_cols,
            max_bin_size,
        )
        .join(targets_df, [*bin_cols, "rank"])
        .select(*series_cols, "slot", "value", tiebreaker)
    )
