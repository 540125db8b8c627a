"""Parse and validate each CSV line independently of other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.functions.csv_fields import (
    is_valid_record,
    raw_fields,
    parse_value,
    unquote_field,
)
from tillwise.schemas import LINE_COLUMNS, TableSpec


def split_lines(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Drop the headers, and add a ``well_formed`` flag and one string column per field."""
    field_exprs = (
        f"{unquote_field(f'_raw[{index}]')} AS {name}"
        for index, name in enumerate(table.columns)
    )
    return (
        lines_df.filter("line_no != 1")
        .selectExpr(
            *LINE_COLUMNS,
            f"{is_valid_record('line_text', len(table.fields))} AS well_formed",
        )
        .selectExpr("*", f"if(well_formed, {raw_fields('line_text')}, NULL) AS _raw")
        .selectExpr(*LINE_COLUMNS, "well_formed", *field_exprs)
    )


def parse_lines(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Drop the headers, and add the typed columns and a reject ``reason`` (null for valid lines).

    The first applicable reason is used: ``malformed``, ``bad_value``, ``too_long``, ``missing_key``.
    """
    unparseable = (f"{name} IS NOT NULL AND _{name} IS NULL" for name in table.columns)
    too_long = (
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    )
    reason = f"""
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN {" OR ".join(unparseable)} THEN 'bad_value'
             WHEN {" OR ".join(too_long) or "false"} THEN 'too_long'
             WHEN {table.key} IS NULL THEN 'missing_key' END"""
    return (
        split_lines(lines_df, table)
        .selectExpr(
            "*", *(f"{parse_value(f.name, f.type)} AS _{f.name}" for f in table.fields)
        )
        .selectExpr(
            *LINE_COLUMNS,
            *(f"_{c} AS {c}" for c in table.columns),
            f"{reason} AS reason",
        )
    )
