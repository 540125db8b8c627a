"""Named queries that load and validate the raw CSV exports.

The input folder may hold each export as CSV files or as landed raw lines; see ``find_export_path``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.analysis import DEFAULT_METHOD, Method
from tillwise.ingest import checks
from tillwise.ingest.warehouse import Warehouse
from tillwise.jobs import segmentation, warehouse
from tillwise.operators.totals import union_by_name
from tillwise.plans.calendar import AS_OF
from tillwise.rfm.rules import TILE_RULE, ScoringRule
from tillwise.schemas import BEHAVIOR, CUSTOMERS, TABLES, TXNS, TableSpec
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_export
from tillwise.sources.exports import export_parquet
from tillwise.sources.scratch import create_scratch_folder
from tillwise.sources.tables import read_tables


def segment_csv_files(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Build buyer segments, profiles, reports and dashboard data from the three CSV exports."""
    output_path = workspace or create_scratch_folder(spark)
    return segmentation.segment_files(spark, folder, output_path, as_of, method)


def load_and_report(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: date = AS_OF,
    rule: ScoringRule = TILE_RULE,
) -> DataFrame:
    """Load the three CSV exports, write seven reports, and return each table's control totals."""
    return warehouse.load_and_report(
        spark, folder, workspace or create_scratch_folder(spark), as_of, rule
    )


def load_customers_csv(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Load valid customer records into a typed table, keeping the first record per ID."""
    return _load_warehouse(spark, folder, workspace, CUSTOMERS).read(CUSTOMERS)


def load_txns_csv(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Load valid transactions that are anonymous or reference a loaded customer."""
    return _load_warehouse(spark, folder, workspace, TXNS).read(TXNS)


def load_behavior_csv(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Load the first valid record of engagement counters for each loaded customer."""
    return _load_warehouse(spark, folder, workspace, BEHAVIOR).read(BEHAVIOR)


def load_rejects(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Load all three exports and return quarantined lines with their file, position and reason."""
    return _load_warehouse(spark, folder, workspace, *TABLES).rejects(*TABLES)


def scan_csv_strict(
    spark: SparkSession, folder: str, workspace: str | None = None
) -> DataFrame:
    """Accept or reject each CSV file as a whole, and write the typed rows of accepted files."""
    output_path = f"{workspace or create_scratch_folder(spark)}/accepted"

    def scan_table(table: TableSpec) -> DataFrame:
        file_results, accepted_rows = checks.scan_strict(
            read_export(spark, folder, table), table
        )
        export_parquet(accepted_rows, output_path, table.name)
        return file_results

    return union_by_name(
        run_concurrently(spark, *(partial(scan_table, table) for table in TABLES))
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of each file."""
    return union_by_name(
        checks.infer_types(read_export(spark, folder, t), t) for t in TABLES
    )


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, unexpected, duplicate or out-of-order columns in each file's header."""
    return union_by_name(
        checks.audit_headers(read_export(spark, folder, t), t) for t in TABLES
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List missing or duplicate primary keys in each export."""

    def find_violations(table: TableSpec) -> DataFrame:
        return checks.find_key_violations(read_export(spark, folder, table), table)

    return union_by_name(
        run_concurrently(spark, *(partial(find_violations, table) for table in TABLES))
    )


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Count exported strings and amounts that exceed their column's size limits."""
    bounded_tables = (CUSTOMERS, TXNS)
    return union_by_name(
        checks.find_bound_violations(read_export(spark, folder, t), t)
        for t in bounded_tables
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List customer IDs in ``txns`` or ``behavior`` that have no match in ``customers``."""
    customers, txns, behavior = read_tables(
        spark, folder, "customers", "txns", "behavior"
    )
    return checks.find_orphans(customers, {"txns": txns, "behavior": behavior})


def _load_warehouse(
    spark: SparkSession, folder: str, workspace: str | None, *tables: TableSpec
) -> Warehouse:
    return Warehouse(spark, workspace or create_scratch_folder(spark)).load_exports(
        folder, *tables
    )
