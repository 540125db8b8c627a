"""Typed Parquet tables with key constraints enforced on load, and a quarantine for rejects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.ingest import verdicts
from tillwise.operators.joins import broadcast_if_small, prefilter_by_keys
from tillwise.operators.totals import union_by_name
from tillwise.schemas import CUSTOMERS, LINE_COLUMNS, LINES_DDL, TABLES, TableSpec
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import open_file_registry, read_export
from tillwise.sources.filesystem import exists, list_names
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize, short_lived_scratch
from tillwise.sources.tables import create_local_dataframe

_LOG_DDL = f"source_table string, {LINES_DDL}, reason string, line_hash bigint, retired boolean"
# When an unknown-customer reject later gets a different result, a tombstone (retired) is appended.
_ACTIVE_REJECTS_SQL = """
    SELECT {columns} FROM {log}
    ANTI JOIN (SELECT line_id, line_hash, reason FROM {log} WHERE retired)
    USING (line_id, line_hash, reason)"""
_REJECT_COLUMNS = ("source_table", *LINE_COLUMNS, "reason")


@dataclass(frozen=True)
class _AppendOnlyTable:
    """A Parquet table with one partition per load. An initial empty partition holds the schema."""

    spark: SparkSession
    folder: str
    ddl: str

    def create(self) -> None:
        if not exists(self.spark, self.folder):
            self.append(create_local_dataframe(self.spark, [], self.ddl))

    def append(self, df: DataFrame) -> None:
        """Write to a new partition, isolated from the partial output of any interrupted load."""
        df.write.parquet(
            f"{self.folder}/load={len(list_names(self.spark, self.folder))}"
        )

    def has_loads(self) -> bool:
        return len(list_names(self.spark, self.folder)) > 1

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.ddl)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def declare(self, name: str) -> None:
        if not self.spark.catalog.tableExists(name):
            schema = self.read().schema
            self.spark.catalog.createTable(
                name, self.folder, "parquet", schema, recursiveFileLookup="true"
            )
        self.spark.catalog.refreshTable(name)


@dataclass(frozen=True)
class Warehouse:
    """The customer, purchase and engagement tables under one ``location``.

    Every stored row records its source file, line number and a hash of the raw line. Loads append
    only missing rows, so they are idempotent and can be resumed at any point. Every ingested line
    is always either stored or quarantined.
    """

    spark: SparkSession
    location: str

    def load_exports(self, folder: str, *tables: TableSpec) -> Warehouse:
        """Load customers from an input folder, then load the other ``tables`` concurrently."""
        child_tables = [table for table in tables if table != CUSTOMERS]

        def parse(table: TableSpec) -> DataFrame:
            return self._parse(
                table, read_export(self.spark, folder, table, self.register(table))
            )

        with short_lived_scratch(self.spark):
            parsed_dfs = run_concurrently(
                self.spark, *(partial(parse, t) for t in (CUSTOMERS, *child_tables))
            )
            self._store(CUSTOMERS, parsed_dfs[0])
            pairs = zip(child_tables, parsed_dfs[1:], strict=True)
            run_concurrently(
                self.spark, *(partial(self._store, *pair) for pair in pairs)
            )
        return self

    def load(self, table: TableSpec, lines: DataFrame) -> None:
        """Append the valid ``lines`` to a table, creating it if needed, and quarantine the rest.

        In addition to row-level validation, a line is rejected for an ``unknown_customer``, or for
        a ``repeated_key`` if a stored row or a valid line with a lower ``line_id`` has the same key.
        """
        with short_lived_scratch(self.spark):
            self._store(table, self._parse(table, lines))

    def register(self, table: TableSpec) -> KeyedTable:
        """Return the file registry used to assign line IDs for a table's source files."""
        return open_file_registry(self.spark, f"{self.location}/{table.name}_files")

    def create(self, table: TableSpec) -> None:
        """Create a table and its quarantine table if they do not exist."""
        run_concurrently(
            self.spark, self._rows(table).create, self._quarantine(table).create
        )

    def read(self, table: TableSpec, *lineage_columns: str) -> DataFrame:
        """Read a table's stored rows, optionally including ``file_name`` or ``line_no``."""
        return self._rows(table).read().select(*table.columns, *lineage_columns)

    def rejects(self, *tables: TableSpec) -> DataFrame:
        """Return the tables' quarantined lines with their source location and reject reason."""
        return union_by_name(self._standing(table, _REJECT_COLUMNS) for table in tables)

    def line_counts(self, *tables: TableSpec) -> DataFrame:
        """Count the loaded and rejected lines of each table's export."""
        return union_by_name(
            self.read(table)
            .selectExpr("true AS loaded")
            .union(self.rejects(table).selectExpr("false AS loaded"))
            .selectExpr(
                f"'{table.export_name}' AS source_table",
                "count_if(loaded) AS loaded_lines",
                "count_if(NOT loaded) AS rejected_lines",
            )
            for table in tables
        )

    def declare(self, database: str) -> None:
        """Register the tables and their quarantines in the Spark catalog under ``database``."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for table in TABLES:
            self.create(table)
            self._rows(table).declare(f"{database}.{table.name}")
            rejects_view = f"{database}.{table.name}_rejects"
            self._quarantine(table).declare(f"{rejects_view}_log")
            query = _ACTIVE_REJECTS_SQL.format(
                columns=", ".join(_REJECT_COLUMNS), log=f"{rejects_view}_log"
            )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {rejects_view} AS {query}")

    def _rows(self, table: TableSpec) -> _AppendOnlyTable:
        ddl = f"{table.ddl}, file_name string, line_no int, line_hash bigint"
        return _AppendOnlyTable(self.spark, f"{self.location}/{table.name}", ddl)

    def _quarantine(self, table: TableSpec) -> _AppendOnlyTable:
        return _AppendOnlyTable(
            self.spark, f"{self.location}/{table.name}_rejects", _LOG_DDL
        )

    def _standing(self, table: TableSpec, columns: Sequence[str]) -> DataFrame:
        query = _ACTIVE_REJECTS_SQL.format(columns=", ".join(columns), log="{log}")
        return self.spark.sql(query, log=self._quarantine(table).read())

    def _parse(self, table: TableSpec, lines: DataFrame) -> DataFrame:
        parse = partial(materialize, verdicts.typed_lines(lines, table))
        return run_concurrently(self.spark, parse, partial(self.create, table))[0]

    def _store(self, table: TableSpec, parsed_df: DataFrame) -> None:
        target, customers_df = self._rows(table), None
        existing_df = (
            prefilter_by_keys(target.read(), parsed_df, table.key)
            if target.has_loads()
            else target.read()
        )
        if table.needs_known_customer:
            customers_df = prefilter_by_keys(
                self.read(CUSTOMERS), parsed_df, "customer_id"
            )
        validated_df = verdicts.assign_reject_reasons(
            parsed_df, table.key, existing_df, customers_df
        )
        run_concurrently(
            self.spark,
            lambda: target.append(
                validated_df.filter("reason IS NULL").select(*target.read().columns)
            ),
            lambda: self._quarantine(table).append(
                self._new_verdicts(table, validated_df)
            ),
        )

    def _new_verdicts(self, table: TableSpec, validated_df: DataFrame) -> DataFrame:
        """Return rejects not yet logged, plus tombstones for logged ones that no longer apply."""
        rejected_df = validated_df.filter(
            F.col("reason") != verdicts.ALREADY_STORED
        ).select(
            F.lit(table.export_name).alias("source_table"),
            "line_id",
            "file_name",
            "line_no",
            verdicts.reconstruct_line_text(table),
            "reason",
            "line_hash",
            F.lit(False).alias("retired"),
        )
        if not self._quarantine(table).has_loads():
            return rejected_df
        source_files = broadcast_if_small(
            materialize(validated_df.select("file_name").distinct())
        )
        columns = [name for name in rejected_df.columns if name != "line_text"]
        logged_df = materialize(
            self._standing(table, columns).join(source_files, "file_name", "semi")
        )
        is_orphan = F.col("reason").eqNullSafe(verdicts.UNKNOWN_CUSTOMER)
        orphan_hashes = broadcast_if_small(
            logged_df.filter(is_orphan).select("line_hash")
        )
        resolved_hashes = (
            validated_df.filter(~is_orphan)
            .select("line_hash")
            .join(orphan_hashes, "line_hash", "semi")
        )
        retired_df = logged_df.filter(is_orphan).join(
            resolved_hashes, "line_hash", "semi"
        )
        logged_keys = broadcast_if_small(logged_df.select("line_hash", "reason"))
        return rejected_df.join(
            logged_keys, ["line_hash", "reason"], "anti"
        ).unionByName(
            retired_df.withColumn("retired", F.lit(True)), allowMissingColumns=True
        )
