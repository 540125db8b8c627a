"""A merge-on-read Parquet table with a primary key, updated in batches.

Plain Parquet cannot be updated in place, and rewriting a whole table for each batch does not scale.
Instead, each batch is written to its own folder (a *part*), and readers take the latest row for
each key. A part is visible only once Spark has committed it with a ``_SUCCESS`` marker, which makes
batches atomic. Rewriting the last batch supersedes the earlier attempt, which makes retries
idempotent. Files are never overwritten or deleted. A table supports one writer at a time.

All parts are partitioned the same way, into *buckets* by a hash of the leading key column, and
sorted by key within each bucket. A lookup reads only the buckets for its keys. A bucket is
compacted into a ``FOLDED`` part when its deltas grow large relative to its base, as is every bucket
with upserts once the upserted keys are too large to broadcast. Reads therefore never shuffle the
bulk of the table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prefilter_by_keys,
)
from tillwise.sources.filesystem import exists, list_names, get_size_bytes
from tillwise.sources.tables import estimate_input_bytes, create_local_dataframe

FULL = "full"
INSERTS = "inserts"
UPSERTS = "upserts"
FOLDED = "folded"
_PART_NAME = re.compile(rf"(\d+)-(\d+)-(\d+)-({FULL}|{INSERTS}|{UPSERTS}|{FOLDED})")
# Target bucket sizes: the smaller applies until there is one bucket per core, then the larger.
SMALL_BUCKET_BYTES = 1 << 20
LARGE_BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 8_192
# Rewrite the table once its target bucket count reaches this multiple of the current count.
MAX_GROWTH_FACTOR = 8
# Smaller deltas add too little read overhead to justify compaction on the size ratio alone.
MIN_FOLD_BYTES = 1 << 20


class _Part(NamedTuple):
    batch: int
    attempt: int
    buckets: int
    kind: str
    folder: str


class _PartBucket(NamedTuple):
    """A single bucket partition within a part."""

    bucket: int
    kind: str
    folder: str
    size: int


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in ``folder``, with schema ``ddl`` and a non-null primary ``key``.

    Writes use the next batch ID by default. Reads accept ``before`` to time travel to the state
    before that batch. A full snapshot has ``buckets`` buckets, by default derived from its size,
    and later deltas use the same count. A bucket is compacted when its deltas exceed ``fold_share``
    of its base size, or when it has at least ``compact_after`` delta folders.
    """

    spark: SparkSession
    folder: str
    ddl: str
    key: Sequence[str]
    compact_after: int = 64
    buckets: int | None = None
    fold_share: float = 0.25
    _listings: dict[str, list[_PartBucket]] = field(
        default_factory=dict, init=False, compare=False
    )

    @property
    def last_batch(self) -> int | None:
        """The latest committed batch ID, or None if there is none."""
        return self.batch_before(None)

    def batch_before(self, batch_id: int | None) -> int | None:
        """Return the latest committed batch ID below ``batch_id``, or None if there is none."""
        return next(
            (part.batch for part in self._complete(self._parts(batch_id))), None
        )

    def seed(self, build_df: Callable[[], DataFrame]) -> KeyedTable:
        """Write the initial rows as batch 0, unless the table is already initialized."""
        if self.last_batch is None:
            self.replace(build_df(), 0)
        return self

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, FULL, batch_id)

    def insert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows whose keys have never been in the table. Inserts need no join on read."""
        self._fold_where_due(self._write(df, INSERTS, batch_id))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._fold_where_due(self._write(df, UPSERTS, batch_id))

    def compact(self) -> None:
        """Rewrite the table as a full snapshot, which also recomputes its bucket count."""
        self.replace(self.read(), self.last_batch)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key.

        The optional ``prefilter`` is applied to all data except the upserts, before that data is
        merged with them. Upserted rows are not filtered.
        """
        return self._merge(list(chain(*self._current(before).values())), prefilter)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows whose leading key value occurs in the materialized ``keys_df``."""
        partitions = self._touched_by(keys_df, before)
        df = prefilter_by_keys(
            self._scan(partitions), keys_df, self.key[0], exactly=True
        )
        if any(partition.kind == UPSERTS for partition in partitions):
            df = self._newest(df)
        return df.select(*self._columns)

    def keys_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return all keys in the buckets that the materialized ``keys_df`` hashes to.

        Intended for membership checks: keys appear once per version and are not deduplicated.
        """
        return self._scan(self._touched_by(keys_df, before)).select(*self.key)

    def changes(self, after: int) -> DataFrame:
        """Return every row inserted or upserted by a batch later than ``after``."""
        parts = self._complete(
            part for part in self._parts() if part.kind in (INSERTS, UPSERTS)
        )
        later_parts = takewhile(lambda part: part.batch > after, parts)
        return self._scan(chain(*map(self._pieces, later_parts))).select(*self._columns)

    def obsolete_folders(self) -> list[str]:
        """Return the folders no longer needed by ``read`` or by a retry.

        A retention job may delete them once every consumer of ``changes`` has caught up.
        """
        last_batch_id = self.last_batch
        partitions = chain(
            *self._current().values(), *self._current(before=last_batch_id).values()
        )
        retained_folders = {
            partition.folder.rpartition("/")[0] for partition in partitions
        }
        # Retain the latest folder before the last batch: even if empty, it marks its batch's commit.
        retained_folders |= {
            part.folder
            for part in islice(self._complete(self._parts(last_batch_id)), 1)
        }
        return [
            part.folder
            for part in self._parts(last_batch_id or 0)
            if part.folder not in retained_folders
        ]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names

    def _bucket(self, num_buckets: int) -> Column:
        key_field = StructType.fromDDL(self.ddl)[self.key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
            F.lit(num_buckets),
        )

    def _buckets_for(self, size_bytes: int) -> int:
        parallelism = min(
            math.ceil(size_bytes / SMALL_BUCKET_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        return self.buckets or min(
            max(1, parallelism, size_bytes // LARGE_BUCKET_BYTES), MAX_BUCKETS
        )

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> int:
        parts = self._parts()
        latest_part = next(self._complete(parts), None)
        if batch_id is None:
            batch_id = latest_part.batch + 1 if latest_part else 0
        elif latest_part and batch_id < latest_part.batch:
            raise ValueError(f"{self.folder} is already past batch {batch_id}")
        attempt = 1 + max(
            (part.attempt for part in parts if part.batch == batch_id), default=0
        )
        previous_part = (
            latest_part
            if kind == FOLDED
            else next(self._complete(self._parts(batch_id)), None)
        )
        num_buckets = (
            previous_part.buckets
            if previous_part and kind != FULL
            else self._buckets_for(estimate_input_bytes(df))
        )
        (
            df.select(*self._columns, F.lit(batch_id).cast("bigint").alias("_batch"))
            .to(StructType.fromDDL(f"{self.ddl}, _batch bigint"))
            .withColumn("_bucket", self._bucket(num_buckets))
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", *self.key)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy("_bucket")
            .parquet(
                f"{self.folder}/{batch_id:010d}-{attempt:03d}-{num_buckets}-{kind}"
            )
        )
        return batch_id

    def _fold_where_due(self, batch_id: int) -> None:
        partitions_by_bucket = self._current()
        latest_part = next(self._complete(self._parts()))
        size_bytes = sum(
            partition.size for partition in chain(*partitions_by_bucket.values())
        )
        if self._buckets_for(size_bytes) >= MAX_GROWTH_FACTOR * latest_part.buckets:
            return self.compact()
        buckets_to_compact = {
            bucket
            for bucket, (*deltas, base) in partitions_by_bucket.items()
            if len(deltas) >= self.compact_after
            or sum(p.size for p in deltas)
            > max(self.fold_share * base.size, MIN_FOLD_BYTES)
        }
        upserts = [
            p
            for p in chain(*partitions_by_bucket.values())
            if p.kind == UPSERTS and p.bucket not in buckets_to_compact
        ]
        if upserts and not is_broadcastable(self._scan(upserts).select(*self.key)):
            buckets_to_compact |= {partition.bucket for partition in upserts}
        if buckets_to_compact:
            partitions = [
                partition
                for bucket in buckets_to_compact
                for partition in partitions_by_bucket[bucket]
            ]
            self._write(self._merge(partitions), FOLDED, batch_id)

    def _merge(
        self,
        partitions: Sequence[_PartBucket],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._scan(
            partition for partition in partitions if partition.kind != UPSERTS
        )
        if prefilter:
            df = prefilter(df)
        if upserts := [
            partition for partition in partitions if partition.kind == UPSERTS
        ]:
            upserts_df = self._scan(upserts)
            df = df.join(
                broadcast_if_small(upserts_df.select(*self.key)), list(self.key), "anti"
            )
            may_have_duplicates = len(upserts) > len(
                {partition.bucket for partition in upserts}
            )
            df = df.unionByName(
                self._newest(upserts_df) if may_have_duplicates else upserts_df
            )
        return df.select(*self._columns)

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List every write attempt of every batch, committed or not, newest first."""
        matches = filter(
            None, map(_PART_NAME.fullmatch, list_names(self.spark, self.folder))
        )
        parts = (
            _Part(*map(int, m.groups()[:3]), m[4], f"{self.folder}/{m[0]}")
            for m in matches
        )
        return sorted(
            (p for p in parts if before is None or p.batch < before), reverse=True
        )

    def _complete(self, parts: Iterable[_Part]) -> Iterator[_Part]:
        """Yield each batch's last committed attempt, preceded by any later compaction of it."""
        resolved_batch_id = None
        for part in parts:
            if part.batch != resolved_batch_id and exists(
                self.spark, f"{part.folder}/_SUCCESS"
            ):
                resolved_batch_id = None if part.kind == FOLDED else part.batch
                yield part

    def _pieces(self, part: _Part) -> list[_PartBucket]:
        """List a committed part's bucket partitions. Parts are immutable, so this is cached."""
        if part.folder not in self._listings:
            names = (
                name
                for name in list_names(self.spark, part.folder)
                if "_bucket=" in name
            )
            folders = (f"{part.folder}/{name}" for name in names)
            self._listings[part.folder] = [
                _PartBucket(
                    int(folder.rpartition("=")[2]),
                    part.kind,
                    folder,
                    get_size_bytes(self.spark, folder),
                )
                for folder in folders
            ]
        return self._listings[part.folder]

    def _current(self, before: int | None = None) -> dict[int, list[_PartBucket]]:
        """Map each bucket to its active partitions: deltas, newest first, then its latest base."""
        partitions_by_bucket, compacted_buckets = {}, set()
        for part in self._complete(self._parts(before)):
            partitions = [
                partition
                for partition in self._pieces(part)
                if partition.bucket not in compacted_buckets
            ]
            for partition in partitions:
                partitions_by_bucket.setdefault(partition.bucket, []).append(partition)
            if part.kind == FOLDED:
                compacted_buckets |= {partition.bucket for partition in partitions}
            if part.kind == FULL or len(compacted_buckets) == part.buckets:
                break
        return partitions_by_bucket

    def _touched_by(self, keys_df: DataFrame, before: int | None) -> list[_PartBucket]:
        if not (partitions_by_bucket := self._current(before)):
            return []
        latest_part = next(self._complete(self._parts(before)))
        (buckets,) = keys_df.agg(
            F.collect_set(self._bucket(latest_part.buckets))
        ).first()
        return [
            partition
            for bucket in buckets
            for partition in partitions_by_bucket.get(bucket, ())
        ]

    def _scan(self, partitions: Iterable[_PartBucket]) -> DataFrame:
        ddl = f"{self.ddl}, _batch bigint"
        if folders := [partition.folder for partition in partitions]:
            return self.spark.read.schema(ddl).parquet(*folders)
        return create_local_dataframe(self.spark, [], ddl)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest batch.

        A key has at most one row per batch, so the window partitions stay small.
        """
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
