"""Count text features across a corpus, and sum per-feature values for each text.

A feature is a model's lookup key, such as a word or a byte n-gram. Feature tables grow with the
corpus, so they remain DataFrames. Only the most frequent features, up to a fixed size limit, are
broadcast; the long tail is fetched with a join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import nest, run_starts, text_slices
from tillwise.llm.words import sum_per_text
from tillwise.sources.scratch import materialize

HEAD_BYTES = 8 << 20
# A task merges its buffered counts above this size, and flushes if the buffer is still mostly full.
_MAX_HELD_COUNTS = 1_000_000


class FeatureExtractor(NamedTuple):
    """A feature's SQL type (``bigint`` or ``binary``) and the function that extracts it from texts.

    ``extract`` yields blocks of features, each paired with the start offset of every text in it.
    """

    sql_type: str
    extract: Callable[[pa.Array], Iterable[tuple[pa.Array, np.ndarray]]]


class ValueTable(NamedTuple):
    """A materialized table of each corpus ``feature``, its ``occurrences`` and numeric values."""

    features: FeatureExtractor
    rows: DataFrame
    values: Sequence[str]


class _FeatureCounts(NamedTuple):
    feature: pa.Array | np.ndarray
    occurrences: np.ndarray
    in_training: np.ndarray


def count_features(texts: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Count each ``feature`` in all texts (``occurrences``) and ``training`` texts (``count``)."""
    is_numeric = extractor.sql_type == "bigint"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _block_counts(batches, extractor)
        # Blocks share most of their n-grams, so pre-aggregate to send fewer rows to Spark.
        for block in _merge_counts(counts) if is_numeric else counts:
            yield pa.record_batch(block._asdict())

    return (
        texts.select("training", "text")
        .mapInArrow(
            count_partition,
            f"feature {extractor.sql_type}, occurrences bigint, in_training bigint",
        )
        .groupBy("feature")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("in_training").alias("count"),
        )
    )


def sum_values(texts: DataFrame, tables: Sequence[ValueTable]) -> DataFrame:
    """Replace each row's ``text`` with the sums of each table's values over the text's features."""
    passthrough_schema = texts.drop("text").schema
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        [_most_frequent_features(table) for table in tables]
    )
    extractors = [table.features for table in tables]

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = [
            _FrequentFeatureLookup(frequent) for frequent in frequent_broadcast.value
        ]
        for batch in text_slices(batches):
            columns = {name: batch[name] for name in passthrough_schema.names}
            for index, (extractor, lookup) in enumerate(
                zip(extractors, lookups, strict=True)
            ):
                sums, misses = lookup.sum(extractor.extract(batch["text"]), len(batch))
                columns |= sums | {f"misses_{index}": misses}
            yield pa.record_batch(columns)

    fields = [passthrough_schema.toDDL()]
    for index, table in enumerate(tables):
        fields += [f"{name} double" for name in table.values]
        fields.append(f"misses_{index} array<{table.features.sql_type}>")
    frequent_sums = texts.mapInArrow(sum_frequent_values, ", ".join(fields))
    partial_sums = materialize(
        frequent_sums.withColumn("row", F.monotonically_increasing_id())
    )

    result, totals = partial_sums, []
    for index, table in enumerate(tables):
        tail_sums = (
            partial_sums.select("row", F.explode(f"misses_{index}").alias("feature"))
            .join(table.rows, "feature")
            .groupBy("row")
            .agg(*(F.sum(name).alias(f"rest_{name}") for name in table.values))
        )
        result = result.join(tail_sums, "row", "left")
        totals += [
            F.expr(f"{name} + zeroifnull(rest_{name}) AS {name}")
            for name in table.values
        ]
    return result.select(*passthrough_schema.names, *totals)


def _block_counts(
    batches: Iterator[pa.RecordBatch], extractor: FeatureExtractor
) -> Iterator[_FeatureCounts]:
    for batch in text_slices(batches):
        for is_training in batch["training"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["training"], is_training))
            for features, _ in extractor.extract(texts):
                distinct, counts = _value_counts(features)
                yield _FeatureCounts(distinct, counts, counts * is_training)


def _value_counts(features: pa.Array) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    if pa.types.is_integer(features.type):
        return np.unique(features.to_numpy(), return_counts=True)
    distinct, counts = pc.value_counts(features).flatten()
    return distinct, counts.to_numpy()


def _merge_counts(blocks: Iterable[_FeatureCounts]) -> Iterator[_FeatureCounts]:
    buffer: list[_FeatureCounts] = []
    for block in blocks:
        buffer.append(block)
        if sum(len(counts.feature) for counts in buffer) > _MAX_HELD_COUNTS:
            buffer = [_sum_sorted_runs(buffer)]
            if len(buffer[0].feature) > 0.75 * _MAX_HELD_COUNTS:
                yield buffer.pop()
    if buffer:
        yield _sum_sorted_runs(buffer)


def _sum_sorted_runs(runs: list[_FeatureCounts]) -> _FeatureCounts:
    """Sum counts by feature, one column at a time so that only one is duplicated in memory."""
    columns = map(np.concatenate, zip(*runs, strict=True))
    features = next(columns)
    order = features.argsort(kind="stable")
    group_starts = run_starts(features[order])
    features = features[order[group_starts]]
    return _FeatureCounts(
        features, *(np.add.reduceat(col[order], group_starts) for col in columns)
    )


def _most_frequent_features(table: ValueTable) -> pa.Table:
    """Collect the most frequent features that fit in ``HEAD_BYTES``, using a 512-bin histogram."""
    frequency_bin = F.floor(8 * F.log2("occurrences"))
    key_bytes = (
        F.octet_length("feature") + 4
        if table.features.sql_type == "binary"
        else F.lit(8)
    )
    histogram = (
        table.rows.groupBy(frequency_bin)
        .agg(F.sum(key_bytes + 8 * len(table.values)))
        .collect()
    )
    remaining_bytes, cutoff_bin = HEAD_BYTES, -1
    for bin_index, bin_bytes in sorted(histogram, reverse=True):
        remaining_bytes -= bin_bytes
        if remaining_bytes < 0:
            cutoff_bin = bin_index
            break
    return (
        table.rows.where(frequency_bin > cutoff_bin)
        .select("feature", *table.values)
        .toArrow()
    )


class _FrequentFeatureLookup:
    """Task-local lookup over the most frequent features of a value table."""

    def __init__(self, table: pa.Table) -> None:
        self._features = table["feature"].combine_chunks()
        # Unlike Arrow's lookup, a pandas index reuses its hash table across calls.
        is_numeric = pa.types.is_integer(self._features.type)
        self._index = pd.Index(self._features.to_numpy()) if is_numeric else None
        # Append a zero sentinel so that misses (position -1) add nothing to the sums.
        self._values = {
            name: np.r_[table[name].to_numpy(), 0.0] for name in table.column_names[1:]
        }

    def sum(
        self, blocks: Iterable[tuple[pa.Array, np.ndarray]], n_texts: int
    ) -> tuple[dict[str, np.ndarray], pa.ListArray]:
        """Return each text's sums over its matched features, and a list of its unmatched ones."""
        sums = {name: np.zeros(n_texts) for name in self._values}
        misses = []
        miss_offsets = np.zeros(n_texts + 1, np.int64)
        for features, offsets in blocks:
            positions = self._positions(features)
            for name, values in self._values.items():
                sums[name] += sum_per_text(values[positions], offsets)
            miss_indices = np.flatnonzero(positions < 0)
            misses.append(features.take(miss_indices))
            miss_offsets += np.searchsorted(miss_indices, offsets)
        return sums, nest(pa.concat_arrays(misses), miss_offsets)

    def _positions(self, features: pa.Array) -> np.ndarray:
        if self._index is not None:
            return self._index.get_indexer(features.to_numpy())
        return pc.index_in(features, self._features).fill_null(-1).to_numpy()
