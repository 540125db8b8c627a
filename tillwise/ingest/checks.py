"""Read-only data quality checks for exports and tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum
from tillwise.functions.csv_fields import (
    matches_type_pattern,
    is_valid_record,
    raw_fields,
    parse_value,
    unquote_field,
)
from tillwise.ingest.validation import parse_lines, split_lines
from tillwise.operators.joins import join_skewed_with_counts, join_skewed
from tillwise.operators.totals import union_by_name
from tillwise.schemas import AMOUNT, FieldSpec, TableSpec
from tillwise.sources.scratch import materialize


def scan_strict(lines_df: DataFrame, table: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Return a validation summary per file, and the rows of the files with no invalid lines.

    Only line-level errors reject a file; duplicate keys and unknown customers are not checked.
    """
    headers_df = lines_df.filter("line_no = 1").select("file_name")
    parsed_df = materialize(parse_lines(lines_df, table).drop("line_text"))
    with_headers_df = parsed_df.unionByName(headers_df, allowMissingColumns=True)
    file_summary_df = materialize(
        with_headers_df.groupBy(
            F.lit(table.export_name).alias("source_table"), "file_name"
        ).agg(
            F.count("line_no").alias("data_lines"),
            F.count("reason").alias("bad_lines"),
            F.expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
            F.expr("count(reason) = 0 AS accepted"),
        )
    )
    rejected_files_df = file_summary_df.filter("NOT accepted").select("file_name")
    accepted_df = join_skewed(
        parsed_df, rejected_files_df, "file_name", "line_id", "left_anti"
    )
    return file_summary_df, accepted_df.select(*table.columns)


def infer_types(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the type inferred from all values, and the null count, for each file and field."""
    summaries = (
        f"struct({field_no} AS field_no, {_inferred_type(field)} AS inferred_type, "
        f"count_if({field.name} IS NULL) AS null_values)"
        for field_no, field in enumerate(table.fields, start=1)
    )
    return (
        _well_formed_records(lines_df, table)
        .groupBy("file_name")
        .agg(F.expr(f"array({', '.join(summaries)}) AS fields"))
        .selectExpr(
            f"'{table.export_name}' AS source_table", "file_name", "inline(fields)"
        )
    )


def audit_headers(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Compare each file's header with the declared columns, which are loaded by position.

    Every declared or found column is reported with both 1-based positions and a ``status``:
    ``missing``, ``unexpected``, ``repeated``, ``moved`` or ``ok``. An absent, empty or malformed
    header is treated as having no columns.
    """
    header_names = f"transform({raw_fields('header')}, field -> ifnull({unquote_field('field')}, ''))"
    status = """
        CASE WHEN found_position IS NULL THEN 'missing'
             WHEN declared_position IS NULL THEN 'unexpected'
             WHEN size(array_remove(found, column_name)) < size(found) - 1 THEN 'repeated'
             WHEN found_position != declared_position THEN 'moved' ELSE 'ok' END"""
    found_columns = (
        f"if(header != '' AND {is_valid_record('header')}, {header_names}, array())"
    )
    header = F.regexp_replace(F.min_by("line_text", "line_id"), r"^\uFEFF", "").alias(
        "header"
    )
    headers_df = lines_df.filter("line_no = 1").groupBy("file_name").agg(header)
    return (
        lines_df.select("file_name")
        .distinct()
        .join(headers_df, "file_name", "left")
        .withColumn("declared", F.lit(list(table.columns)))
        .withColumn("found", F.expr(found_columns))
        .withColumn("column_name", F.explode(F.array_union("declared", "found")))
        .selectExpr(
            f"'{table.export_name}' AS source_table",
            "file_name",
            "column_name",
            "int(nullif(array_position(declared, column_name), 0)) AS declared_position",
            "int(nullif(array_position(found, column_name), 0)) AS found_position",
            f"{status} AS status",
        )
    )


def find_key_violations(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Find duplicate primary keys; missing and unparseable keys are grouped under null.

    Keys are counted first, so only the lines with violating keys are compared, by digest.
    """
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.expr(f"struct({parse_value(table.key, 'bigint')} AS key_value) AS key")
    digest = F.unhex(F.sha1("line_text")).alias("digest")
    keyed_df = materialize(
        _well_formed_records(lines_df, table).select(join_key, "line_id", digest)
    )
    violating_keys_df = (
        keyed_df.groupBy("key").count().filter("key.key_value IS NULL OR count > 1")
    )
    return (
        join_skewed_with_counts(
            keyed_df, materialize(violating_keys_df), "key", ["line_id"]
        )
        .groupBy("key.key_value", "digest")
        .agg(F.count("*").alias("copies"), F.min("line_id").alias("line_id"))
        .groupBy(F.lit(table.export_name).alias("source_table"), "key_value")
        .agg(
            F.sum("copies").alias("occurrences"),
            F.count("*").alias("distinct_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def find_bound_violations(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Count the strings and amounts that would overflow each column, and report the max length."""
    summaries = (
        f"struct('{field.name}' AS column_name, count({field.name}) AS checked, "
        f"count_if({_out_of_bounds(field)}) AS violations, max(length({field.name})) AS max_length)"
        for field in table.fields
        if field.max_length or field.type == AMOUNT
    )
    summaries_df = _well_formed_records(lines_df, table).selectExpr(
        f"array({', '.join(summaries)}) AS summaries"
    )
    return summaries_df.select(F.inline("summaries"))


def find_orphans(
    customers_df: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows and sum any amounts for each unknown customer ID in each child table."""
    orphans_df = union_by_name(
        child_df.filter("customer_id IS NOT NULL")
        .groupBy(F.lit(name).alias("child_table"), "customer_id")
        .agg(
            F.count("*").alias("orphan_rows"),
            money_sum("amount" if "amount" in child_df.columns else "NULL").alias(
                "orphan_amount"
            ),
        )
        .join(customers_df.select("customer_id"), "customer_id", "left_anti")
        for name, child_df in child_tables.items()
    )
    return orphans_df.select(
        "child_table", "customer_id", "orphan_rows", "orphan_amount"
    )


def _well_formed_records(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    return split_lines(lines_df, table).filter("well_formed")


def _inferred_type(field: FieldSpec) -> str:
    name = field.name
    if field.type == "date":
        predicates = {"date": f"{parse_value(name, 'date')} IS NOT NULL"}
    else:
        predicates = {
            "bigint": f"{parse_value(name, 'bigint')} IS NOT NULL",
            "double": matches_type_pattern(name, AMOUNT),
        }
    cases = (
        f"WHEN count_if({predicate}) THEN '{sql_type}'"
        for sql_type, predicate in predicates.items()
    )
    return f"CASE count({name}) WHEN 0 THEN NULL {' '.join(cases)} ELSE 'string' END"


def _out_of_bounds(field: FieldSpec) -> str:
    if field.max_length:
        return f"length({field.name}) > {field.max_length}"
    return f"{matches_type_pattern(field.name, field.type)} AND {parse_value(field.name, field.type)} IS NULL"
