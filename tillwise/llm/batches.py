"""Helpers for rebatching Arrow data within a task and indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing text takes about 20x its size in memory; this keeps workers small and cache-friendly.
SLICE_BYTES = 1 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``max_bytes`` of ``text``, with output schema ``ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in text_slices(batches, max_bytes):
            yield pa.record_batch(func(batch_slice), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], list], ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``.

    ``ddl`` is the output schema. Unlike ``applyInArrow``, this avoids one Python call per group,
    which is costly with many small groups. The caller must ensure that group sizes are bounded.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield pa.record_batch(func(batch), schema=schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_partition, ddl)
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, not counting their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
            # Otherwise Arrow's memory pool retains freed memory, and NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ranges, and the range ID of each index."""
    offsets = lengths_to_offsets(lengths)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), range_ids


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def nest(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``unnest``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
