"""Format Python values as Spark SQL literals, for expressions built from fitted parameters."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal


def sql_literal(value: int | float | Decimal | date | Iterable | None) -> str:
    """Return a lossless SQL literal for a finite number, date, None or nested sequence of them."""
    match value:
        case None:
            return "NULL"
        case int():
            return f"({value}L)"
        case float():
            return f"({float(value)!r}D)"
        case Decimal():
            return f"({value:f}BD)"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Iterable() if not isinstance(value, str):
            return f"array({', '.join(map(sql_literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")
