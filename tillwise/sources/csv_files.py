"""Raw CSV exports as numbered lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

``line_no`` is the position within the file, where line 1 is the header. ``line_id`` increases in
ingestion order: by file name for batch reads and by arrival time for streams. A file registry
assigns each ingested file its ID range once, so IDs stay unique across loads and batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ordering import with_running_totals
from tillwise.schemas import TableSpec
from tillwise.sources.filesystem import exists, glob_paths
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_file_stream_reader, read_table

_FILE_STEMS = {"txns": "{txns,transactions}"}
_TEXT_WITH_METADATA = (
    "value AS line_text",
    "struct(_metadata.file_name, _metadata.file_path, _metadata.file_modification_time) AS file",
    "_metadata.file_block_start AS split",
)
_REGISTRY_DDL = "file_id bigint, file_path string, last_line_id bigint"


def find_export_path(spark: SparkSession, folder: str, table: TableSpec) -> str | None:
    """Return the path of a table's CSV files, or None if its lines are already staged as Parquet.

    For ``txns`` the folder contains one of: the numbered lines as ``txns_csv.parquet``, a ``txns``
    folder of CSV files with headers, or such files named ``txns*.csv`` or ``transactions*.csv``.
    """
    if exists(spark, f"{folder}/{table.export_name}.parquet"):
        return None
    if exists(spark, f"{folder}/{table.name}"):
        return f"{folder}/{table.name}"
    return f"{folder}/{_FILE_STEMS.get(table.name, table.name)}*.csv"


def open_file_registry(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the file registry in ``folder``: one row per file version, with its last line ID."""
    return KeyedTable(spark, folder, _REGISTRY_DDL, ["file_id"], buckets=1)


def read_export(
    spark: SparkSession,
    folder: str,
    table: TableSpec,
    registry: KeyedTable | None = None,
) -> DataFrame:
    """Read a table's export as numbered lines, from either CSV files or staged Parquet."""
    if path := find_export_path(spark, folder, table):
        return read_lines(spark, path, registry)
    return read_table(spark, folder, table.export_name)


def read_lines(
    spark: SparkSession, path: str, registry: KeyedTable | None = None
) -> DataFrame:
    """Read and number the lines of a file, folder or glob. Large files are read in splits."""
    if not (matched_paths := glob_paths(spark, path)):
        raise FileNotFoundError(f"no export at {path}")
    return number_lines(
        land_text(spark.read.text(matched_paths).selectExpr(*_TEXT_WITH_METADATA)),
        registry,
    )


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the lines of files as they arrive. Pass each micro-batch to ``land_text``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(path)
        .selectExpr(*_TEXT_WITH_METADATA)
    )


def land_text(text: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize freshly scanned text with a stable ``position`` that records the read order."""
    return materialize(
        text.withColumn("position", F.monotonically_increasing_id()), spark
    )


def number_lines(
    staged_lines: DataFrame,
    registry: KeyedTable | None = None,
    by_arrival: bool = False,
) -> DataFrame:
    """Assign line numbers and IDs to staged lines, offset by the line counts of earlier splits."""
    splits = materialize(
        staged_lines.groupBy("file", "split").agg(
            F.count("*").alias("size"),
            F.max("position").alias("end"),
            F.sum(F.hash("line_text")).alias("content"),
        )
    )
    files = splits.groupBy("file").agg(
        F.sum("size").alias("lines"),
        F.xxhash64("file", F.sum("content")).alias("file_id"),
    )
    order_by = ["file.file_modification_time", "file"] if by_arrival else ["file"]
    line_no_offset = F.sum("size").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("end")
    offsets = (
        splits.withColumn("to_no", line_no_offset)
        .join(_assign_last_line_ids(files, order_by, registry), "file")
        .selectExpr("file", "split", "to_no", "to_no + last_line_id - lines AS to_id")
    )
    return staged_lines.join(
        broadcast_if_small(materialize(offsets)), ["file", "split"]
    ).selectExpr(
        "position + to_id AS line_id",
        "url_decode(replace(file.file_name, '+', '%2B')) AS file_name",
        "int(position + to_no) AS line_no",
        "line_text",
    )


def _assign_last_line_ids(
    files: DataFrame, order_by: list[str], registry: KeyedTable | None
) -> DataFrame:
    """Add ``last_line_id``. Registered files keep their IDs; new files start after the highest."""

    def with_last_line_id(df: DataFrame, offset: int) -> DataFrame:
        totals = with_running_totals(
            df, ["lines"], order_by, largest_group=files.count()
        )
        return totals.withColumn("last_line_id", F.col("running_lines") + offset)

    if registry is None:
        return with_last_line_id(files, 0)
    registered_files = registry.read()
    if not (new_files := files.join(registered_files, "file_id", "anti")).isEmpty():
        (max_line_id,) = registered_files.agg(
            F.zeroifnull(F.max("last_line_id"))
        ).first()
        registry.insert(
            with_last_line_id(new_files, max_line_id).select("*", "file.file_path")
        )
    return files.join(registry.read(), "file_id")


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files with headers, inferring only numeric types and parsing ``date_columns``."""
    options = {"header": True, "escape": '"'}
    schema = StructType()
    for field in spark.read.csv(path, inferSchema=True, **options).schema:
        is_numeric = (
            isinstance(field.dataType, NumericType) and field.name not in date_columns
        )
        schema.add(field.name, field.dataType if is_numeric else "string")
    df = spark.read.csv(path, schema, **options)
    return df.withColumns({name: F.col(name).try_cast("date") for name in date_columns})
