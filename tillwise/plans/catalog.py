"""Registry of the named queries and their reference SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from tillwise.plans import (
    clustering,
    incremental,
    ingest,
    prediction,
    reports,
    rfm,
    streaming,
)

_QUERY_MODULES = (ingest, rfm, reports, clustering, prediction, incremental, streaming)
_SQL_DIR = files("tillwise.plans") / "sql"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL, referencing tables by name, for each query with an exact SQL equivalent."""
    return {
        name: _load_sql(name)
        for name in named_queries()
        if (_SQL_DIR / f"{name}.sql").is_file()
    }


def _load_sql(name: str) -> str:
    """Load a SQL file, expanding each ``$other`` placeholder into a subquery from ``other.sql``."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {ref: f"({_load_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
