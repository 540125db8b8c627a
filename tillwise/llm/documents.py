"""Helpers for reading corpus tables and identifying their rows.

Operators select only the columns they need, which avoids name collisions with other columns. A row
is identified by a composite *key*: its ``doc_id`` and a hash of its text. Rows with a null ID, or
with the same ID but different text, therefore still get their own results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import broadcast_if_small, join_sparse
from tillwise.sources.filesystem import get_size_bytes

KEY_TYPE = "struct<doc_id: bigint, version: bigint>"
# Within this range of bytes per task, repartitioning costs less than leaving cores idle.
_MIN_TASK_BYTES = 1 << 19
_MAX_TASK_BYTES = 1 << 27


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning where worthwhile if it has fewer files than cores."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    if n_files >= parallelism:
        return df
    size = get_size_bytes(spark, path)
    n_tasks = min(parallelism, size // _MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_files < n_tasks and size < n_tasks * _MAX_TASK_BYTES
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the row's ``key``. Using a struct keeps joins null-safe when the ID is null."""
    version = F.xxhash64(F.col("text").cast("string")).alias("version")
    return F.struct(document_id(), version).alias("key")


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def bounded_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking the lowest hashes of ``columns``."""
    normalised_hash = F.xxhash64(*columns) / 2.0**64 + 0.5
    candidates = df.filter(normalised_hash <= 2 * max_rows / max(df.count(), 1))
    return candidates.orderBy(normalised_hash).limit(max_rows)


def exclude_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in the materialized ``excluded_keys``."""
    filtered = join_sparse(
        _pack_documents(docs), excluded_keys.select("key"), ["key"], "left_anti"
    )
    return filtered.select("document.*")


def fetch_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join the full ``document`` to each row of the materialized ``keys_df`` on ``key``.

    ``keys_df`` must have one row per key, with the number of matching ``docs`` rows in ``n_rows``.
    Where several match, the lowest content hash is selected; only those rows are aggregated.
    """
    packed = _pack_documents(docs)
    unique_docs = packed.join(broadcast_if_small(keys_df.filter("n_rows = 1")), "key")
    duplicate_keys = keys_df.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    min_hash_doc = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
        "document"
    )
    deduped = (
        packed.join(broadcast_if_small(duplicate_keys), "key")
        .groupBy(*keys_df.columns)
        .agg(min_hash_doc)
    )
    return unique_docs.unionByName(deduped)


def _pack_documents(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.struct("*").alias("document"))
