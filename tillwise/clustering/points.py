"""Buyers represented as weighted points for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.clustering import kernels
from tillwise.clustering.scaling import FeatureSpace

# The id of the group that contains all buyers.
GLOBAL_GROUP = 0
# Every pass incurs task startup overhead, and a task may load its whole partition at once.
MIN_PARTITION_ROWS = 8_000
MAX_PARTITION_ROWS = 500_000
# Above this many tasks, partial results are merged in a shuffle before being collected.
MAX_COLLECTED_TASKS = 16

Kernel = Callable[[kernels.PointBlock], np.ndarray]
Shapes = Mapping[int, tuple[int, ...]]


class GroupStats(NamedTuple):
    """A group's buyer count and distinct vector count."""

    size: int
    vectors: int


class Points(Protocol):
    """The distinct scaled vectors of a few numbered groups, weighted by buyer count.

    Groups are independent datasets, such as channels or resamples, that share every pass.
    """

    columns: list[str]

    def reduce(
        self, kernel: Kernel, shapes: Shapes, summed: int
    ) -> dict[int, np.ndarray]:
        """Apply ``kernel`` to all points of the groups in ``shapes`` and merge results by group.

        All shapes must have the same small last dimension. See ``kernels.merge_partials`` for
        the meaning of ``summed``.
        """


@dataclass(frozen=True)
class TaskPoints:
    """Points held in memory by a single task."""

    blocks: list[kernels.PointBlock]
    columns: list[str]

    def reduce(
        self, kernel: Kernel, shapes: Shapes, summed: int
    ) -> dict[int, np.ndarray]:
        return _reduce_blocks(self.blocks, kernel, shapes, summed)


@dataclass(frozen=True)
class CachedPoints:
    """Cached points. Data collected per pass does not grow with point or executor count.

    ``packed`` caches one serialized Arrow batch per row to avoid row-by-row conversion on each
    pass. ``frame`` exposes the same data with one row per point.
    """

    packed: DataFrame
    frame: DataFrame
    columns: list[str]
    groups: Mapping[int, GroupStats]
    samples: int
    partitions: int

    def reduce(
        self, kernel: Kernel, shapes: Shapes, summed: int
    ) -> dict[int, np.ndarray]:
        columns, n_samples, (width,) = (
            self.columns,
            self.samples,
            {s[-1] for s in shapes.values()},
        )

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_blocks = (
                kernels.blocks(batch, columns, n_samples, shapes)
                for batch in _deserialize_batches(batches)
            )
            blocks = chain.from_iterable(batch_blocks)
            for group, total in _reduce_blocks(blocks, kernel, shapes, summed).items():
                matrix = total.reshape(-1, width)
                row_idx = np.flatnonzero(matrix.any(axis=1))
                values = pa.array(list(matrix[row_idx]), pa.list_(pa.float64()))
                yield pa.record_batch(
                    [np.full(len(row_idx), group), row_idx, values], names
                )

        names = ["group", "row", "values"]
        schema = "group bigint, row bigint, values array<double>"
        partials_df = self.packed.mapInArrow(reduce_partition, schema)
        if self.partitions > MAX_COLLECTED_TASKS:
            agg_exprs = [f"sum(values[{i}])" for i in range(summed)]
            agg_exprs += [
                f"min_by(values[{i}], values[{summed}])" for i in range(summed, width)
            ]
            partials_df = partials_df.groupBy("group", "row").agg(
                F.expr(f"array({', '.join(agg_exprs)})")
            )
        groups, row_idx, values = (
            column.combine_chunks() for column in partials_df.toArrow().columns
        )
        groups, row_idx, values = map(np.asarray, (groups, row_idx, values.flatten()))
        values = values.reshape(-1, width)
        return {
            group: _merge_task_results(
                row_idx[groups == group], values[groups == group], shape, summed
            )
            for group, shape in shapes.items()
        }


def distinct_points(
    space: FeatureSpace,
    group: Column,
    label: str = "0",
    samples: Sequence[str] = ("true",),
) -> DataFrame:
    """Deduplicate scaled vectors within each ``group`` and ``label``, with one weight per sample.

    Each point's random ``draw`` is a hash of its unscaled features, so results are independent of
    partitioning and group numbering.
    """
    features = space.scaler.features
    weight_cols = [f"weight_{index}" for index in range(len(samples))]
    count_exprs = map("double(count_if({})) AS {}".format, samples, weight_cols)
    keys = group.alias("group"), F.expr(f"int({label}) AS label"), *features
    distinct_df = space.buyers.groupBy(*keys).agg(*map(F.expr, count_exprs))
    draw = F.xxhash64(*features).alias("draw")
    return space.scaler.transform(distinct_df).select(
        "group", "label", draw, *weight_cols, *space.columns
    )


@contextmanager
def cached_points(
    space: FeatureSpace,
    group: str = str(GLOBAL_GROUP),
    label: str = "0",
    samples: Sequence[str] = ("true",),
) -> Iterator[CachedPoints]:
    """Cache buyers as points; ``group`` and ``label`` are SQL expressions yielding small integers.

    ``samples`` are SQL predicates on a buyer. Each defines a separate group, although every point
    is cached only once. If an executor is lost, the cache is rebuilt from the materialized buyers.
    """
    cores = space.buyers.sparkSession.sparkContext.defaultParallelism
    active_cores = min(cores, math.ceil(space.size * len(samples) / MIN_PARTITION_ROWS))
    task_waves = math.ceil(space.size / (cores * MAX_PARTITION_ROWS))
    n_partitions = max(1, active_cores * task_waves)
    points_df = (
        distinct_points(space, F.expr(f"int({group})"), label, samples)
        .repartition(n_partitions, "draw")
        .sortWithinPartitions("group", "draw")
    )
    packed_df = points_df.mapInArrow(_serialize_batches, "batch binary").persist()
    try:
        unpacked_df = packed_df.mapInArrow(_deserialize_batches, points_df.schema)
        stats = _group_stats(unpacked_df, len(samples))
        yield CachedPoints(
            packed_df, unpacked_df, space.columns, stats, len(samples), n_partitions
        )
    finally:
        packed_df.unpersist()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch([[sink.getvalue().to_pybytes()]], ["batch"])


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def _group_stats(points_df: DataFrame, n_samples: int) -> dict[int, GroupStats]:
    agg_exprs = (
        f"struct(bigint(sum(weight_{i})), count_if(weight_{i} > 0))"
        for i in range(n_samples)
    )
    return {
        group * n_samples + sample: GroupStats(size, n_vectors)
        for group, *sample_stats in sorted(
            points_df.groupBy("group").agg(*map(F.expr, agg_exprs)).collect()
        )
        for sample, (size, n_vectors) in enumerate(sample_stats)
        if size
    }


def _reduce_blocks(
    blocks: Iterable[kernels.PointBlock], kernel: Kernel, shapes: Shapes, summed: int
) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for block in blocks:
        if block.group in totals:
            totals[block.group] = kernels.merge_partials(
                totals[block.group], kernel(block), summed
            )
        elif block.group in shapes:
            totals[block.group] = kernel(block)
    return totals


def _merge_task_results(
    row_idx: np.ndarray, values: np.ndarray, shape: tuple, summed: int
) -> np.ndarray:
    """Merge partial results from multiple tasks into one array by row index."""
    merged = np.zeros(shape).reshape(-1, shape[-1])
    np.add.at(merged[:, :summed], row_idx, values[:, :summed])
    if summed < shape[-1]:
        order = values[:, summed].argsort()
        unique_rows, min_idx = np.unique(row_idx[order], return_index=True)
        merged[unique_rows, summed:] = values[order[min_idx], summed:]
    return merged.reshape(shape)
