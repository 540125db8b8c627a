"""Export web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import text_slices
from tillwise.llm.documents import sanitize_text
from tillwise.llm.shared_files import create_output_folder, open_folder, published
from tillwise.llm.warc_format import REVISIT_PROFILE, format_header, format_record
from tillwise.operators.joins import join_skewed_with_counts, join_sparse
from tillwise.sources.scratch import materialize

# Placeholder for pages without a URL, since every record requires a target URI.
DEFAULT_TARGET_URI = "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to the new ``folder`` and return ``n_records`` per ``archive``.

    Each partition is written as one single-stream gzip file. Among pages with identical HTML of at
    least ``min_revisit_bytes``, the one with the largest ``page_id`` becomes the response record
    and the rest become revisit records that refer to it. IDs are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers.

    Null HTML is treated as empty, null URLs default to ``about:blank``, and invalid URL characters
    are percent-encoded. Null IDs rank lowest. Duplicate rows each produce a record of the same
    type. Long pages are not truncated, empty input produces no files, and extra columns are
    ignored.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    key = F.struct(
        F.col("page_id").cast("bigint").alias("id"), F.sha1(payload).alias("sha1")
    )
    keyed_pages = pages.select(
        key.alias("key"), F.col("url").cast("string"), payload.alias("text")
    )
    revisits = _find_revisits(
        keyed_pages.filter(F.octet_length("text") >= min_revisit_bytes)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(row, warc_date)
            for batch in text_slices(batches)
            for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = 0
            with published(open_folder(uri), name) as file:
                with gzip.GzipFile("", "wb", level, file, mtime=0) as stream:
                    for record in chain([first_record], records):
                        stream.write(record)
                        n_records += 1
            yield pa.record_batch({"archive": [name], "n_records": [n_records]})

    pages_with_revisits = join_sparse(keyed_pages, revisits, ["key"], "left")
    return materialize(
        pages_with_revisits.mapInArrow(
            write_partition, "archive string, n_records bigint"
        )
    )


def base32_digest(digest: bytes) -> str:
    """Encode a digest as Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _find_revisits(keyed_pages: DataFrame) -> DataFrame:
    """Return the ``key`` and ``refers_to`` ID of each revisit without shuffling payloads."""
    keys = materialize(keyed_pages.select("key")).select("key", "key.sha1")
    canonical_pages = keys.groupBy("sha1").agg(
        F.max("key.id").alias("refers_to"), F.count("*").alias("count")
    )
    return materialize(
        join_skewed_with_counts(
            keys, materialize(canonical_pages.filter("count > 1")), "sha1", ["key"]
        )
        .filter("key.id IS DISTINCT FROM refers_to")
        .select("key", "refers_to")
        .distinct()
    )


def _serialize_page(page: dict, warc_date: str) -> bytes:
    page_id = page["key"]["id"]
    sha1 = page["key"]["sha1"]
    payload = page["text"]
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or DEFAULT_TARGET_URI, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base32_digest(bytes.fromhex(sha1))}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = format_header("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        return format_record(warc_headers, http_header_bytes + payload)
    warc_headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["refers_to"], sha1),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return format_record(warc_headers, http_header_bytes)


def _record_id(page_id: int | None, sha1: str) -> str:
    """Build a deterministic record ID so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1}').urn}>"
