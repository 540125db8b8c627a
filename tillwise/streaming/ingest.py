"""Incrementally ingest CSV exports into the warehouse as files arrive."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillwise.ingest.warehouse import Warehouse
from tillwise.schemas import TableSpec
from tillwise.sources.csv_files import (
    find_export_path,
    land_text,
    number_lines,
    stream_text,
)
from tillwise.sources.tables import stream_table
from tillwise.streaming.runner import run_batches


def ingest_export(
    warehouse: Warehouse,
    table: TableSpec,
    source_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream a table's export from ``source_dir``, as CSV files with headers or landed raw lines.

    Each micro-batch uses the same load logic as a full export: keys are validated against all
    stored data, invalid lines are quarantined, and reprocessing a batch is idempotent.
    """
    spark = warehouse.spark
    location = f"{warehouse.location}/{table.name}_stream"
    warehouse.create(table)
    if path := find_export_path(spark, source_dir, table):
        file_registry = warehouse.register(table)
        return run_batches(
            stream_text(spark, path, files_per_batch),
            lambda text_df, _: warehouse.load(
                table, number_lines(text_df, file_registry, by_arrival=True)
            ),
            location,
            every,
            land=land_text,
        )
    lines = stream_table(spark, source_dir, table.export_name, files_per_batch)
    return run_batches(
        lines, lambda batch_df, _: warehouse.load(table, batch_df), location, every
    )
