"""Date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def days_since(date_col: str, as_of: date | None = None) -> Column:
    """Return the days from ``date_col`` to ``as_of`` (default today); negative for later dates."""
    return F.datediff(F.lit(as_of or date.today()), date_col)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def month_number(date_col: str) -> Column:
    """Return a sequential month index, so that differences count calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
