"""Convert single-stream gzipped WARC archives to a splittable format and read them via an index.

Reading a record from a single gzip stream requires decompressing everything before it.
Normalisation decompresses each file once within a single task, rewrites every record as a separate
gzip member, and indexes the members in a JSON Lines sidecar file. This gives every task random
access to any record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.shared_files import (
    resolve_folder_uri,
    create_output_folder,
    open_folder,
    published,
)
from tillwise.llm.warc_export import base32_digest
from tillwise.llm.warc_format import iter_gzip_members, parse_member
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
# Target sizes for each read split (compressed bytes) and output batch (decompressed bytes).
SPLIT_BYTES = BATCH_BYTES = 4 << 20

# Maps index columns to the WARC header fields they are copied from.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "digest": "warc-payload-digest",
}
_INDEX_DDL = "archive string, offset bigint, length bigint, record_type string, url string, digest string"
_REPORT_DDL = "archive string, n_records bigint, n_bytes bigint, error string"
_RECORDS_DDL = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite and index every ``*.warc.gz`` file in ``source`` into the new folder ``target``.

    Returns one row per ``archive`` with ``n_records``, ``n_bytes`` and any ``error``. For a corrupt
    archive, complete records before the corruption are kept and ``error`` describes the failure.
    Archives that already have one gzip member per record are supported, duplicate records are
    preserved, and an empty folder returns no rows. Each task holds one compressed record in memory
    at a time, regardless of archive size.
    """
    source_uri = resolve_folder_uri(spark, source)
    target_uri = create_output_folder(spark, target)
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_DDL))
    # Only file names are read here, but Spark still assigns files to partitions by size.
    files = spark.read.load(source, format="binaryFile", pathGlobFilter="*.warc.gz")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystems = open_folder(source_uri), open_folder(target_uri)
        for batch in batches:
            reports = [
                _normalise_archive(*filesystems, name, level)
                for name in batch[0].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    archive_names = files.select(F.substring_index("path", "/", -1).alias("archive"))
    return materialize(archive_names.mapInArrow(normalise_partition, _REPORT_DDL))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, type, URL and digest of each record in a normalised folder."""
    return spark.read.json(
        folder, _INDEX_DDL, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the WARC records referenced by the given ``read_index`` rows.

    ``payload_bytes`` and ``payload_digest`` (Base32-encoded SHA-1) are computed from the full
    payload. Revisit records have a null ``payload``, so both values come from their headers.
    """
    spark = index.sparkSession
    uri = resolve_folder_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_DDL))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        records = []
        buffered_bytes = 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, members in groupby(entries, itemgetter("archive")):
            with filesystem.open_input_file(name) as file:
                for member in members:
                    records.append(
                        _parse_record_row(
                            file.read_at(member["length"], member["offset"])
                        )
                    )
                    buffered_bytes += member["length"] + len(
                        records[-1]["payload"] or b""
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        index.select("archive", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark),
            "archive",
            F.floor(F.col("offset") / SPLIT_BYTES),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, _RECORDS_DDL)
    )


def _normalise_archive(
    source: FileSystem, target: FileSystem, name: str, level: int
) -> dict:
    report = {"archive": name, "n_records": 0, "n_bytes": 0, "error": None}
    with (
        source.open_input_stream(name, compression=None) as compressed,
        published(target, name + INDEX_SUFFIX) as index,
        published(target, name) as archive,
    ):
        try:
            for warc_headers, member in iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    "archive": name,
                    "offset": report["n_bytes"],
                    "length": len(member),
                }
                entry |= {
                    column: warc_headers.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
                report["n_bytes"] += len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            report["error"] = str(exc)
    return report


def _parse_record_row(member: bytes) -> dict:
    warc_headers, http_headers, payload = parse_member(member)
    row = {
        "page_id": _parse_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers.get("warc-type"),
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
    }
    if row["record_type"] == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        payload = None
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        size = len(payload)
        digest = base32_digest(hashlib.sha1(payload).digest())
    return row | {"payload_bytes": size, "payload_digest": digest, "payload": payload}


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
