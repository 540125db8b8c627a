"""SQL expressions for strict CSV parsing.

Spark's CSV reader and casts accept stray quotes, ``7.0`` as an integer and partial dates. A load
must report these errors to the sender, so every value is checked against a pattern before casting.
"""

from __future__ import annotations

from tillwise.schemas import AMOUNT

# One RFC 4180 field. The quantifiers never backtrack, so lines of any length match in linear time.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# The accepted text format for each type, excluding surrounding spaces.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    AMOUNT: r"[+-]?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_valid_record(line: str, num_fields: int | None = None) -> str:
    """Return SQL checking that a line is one valid UTF-8 record, of ``num_fields`` fields if set."""
    quantifier = f"{{{num_fields - 1}}}" if num_fields else "*+"
    return rf"(is_valid_utf8({line}) AND {line} RLIKE r'\A{_FIELD}(?:,{_FIELD}){quantifier}\z')"


def raw_fields(record: str) -> str:
    """Return SQL that splits a valid record into an array of fields, preserving quotes."""
    quoted_fields = f"regexp_extract_all({record} || ',', r'({_FIELD}),')"
    return f"""if(contains({record}, '"'), {quoted_fields}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Return SQL that unquotes and unescapes a raw field; null if it is empty, quoted or not."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def matches_type_pattern(text: str, sql_type: str) -> str:
    """Return SQL checking that text matches the type's format, without checking its range."""
    return rf"({text} RLIKE r'\A *+{_TYPE_PATTERNS[sql_type]} *+\z')"


def parse_value(text: str, sql_type: str) -> str:
    """Return SQL that parses text as ``sql_type``; null if it is malformed or out of range.

    Amounts are rounded to cents, ties away from zero.
    """
    if sql_type == "string":
        return text
    return f"if({matches_type_pattern(text, sql_type)}, try_cast({text} AS {sql_type}), NULL)"
