"""Exact monetary sums and ratios.

Dividing and then rounding causes double rounding, for both doubles and decimals, so a value close
to a tie can round the wrong way. The rounded ratios here use integer division instead. Their
arguments are SQL expressions: a numerator with at most two decimal places and a positive count.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.literals import sql_literal
from tillwise.schemas import MONEY


def money_sum(amount: str) -> Column:
    """Sum an SQL expression exactly; null if all values are null."""
    return F.expr(f"CAST(sum({amount}) AS {MONEY})")


def sum_in_cents(amount: str) -> Column:
    """Sum as 64-bit cents. Faster than ``money_sum`` at scale; the sum must stay below 9e16."""
    return F.expr(
        f"CAST(sum(bigint(CAST({amount} AS decimal(18,2)) * 100)) * 0.01 AS {MONEY})"
    )


def money_total(amount: str) -> Column:
    """Sum an SQL expression exactly; 0 if all values are null."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles; null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(part: str, total: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return safe_divide(f"100 * ({part})", total)


def ratio_half_up(numerator: str, denominator: str, scale: int) -> Column:
    """Round the exact ratio to a decimal, ties away from zero; null if the denominator is 0."""
    return F.expr(
        f"round({_ratio_with_sticky_digit(numerator, denominator, scale)}, {scale})"
    )


def ratio_half_even(numerator: str, denominator: str, scale: int) -> Column:
    """Round the exact ratio to a decimal, ties to even; null if the denominator is 0."""
    return F.expr(
        f"bround({_ratio_with_sticky_digit(numerator, denominator, scale)}, {scale})"
    )


def mean_half_up(column: str, scale: int) -> Column:
    """Compute the exact mean of the non-null values and round it, ties away from zero."""
    return ratio_half_up(f"sum({column})", f"count({column})", scale)


def uniform_hash(values: Sequence[str]) -> str:
    """Return SQL that hashes the values to a deterministic pseudo-random number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {2**53}D)"


def _ratio_with_sticky_digit(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the ratio truncated to ``scale + 1`` places, with a 1 appended if inexact."""
    scaled = f"CAST({numerator} AS decimal(30,2)) * {10 ** (scale + 1)}BD"
    divisor = f"nullif({denominator}, 0)"
    digits = f"({scaled} div {divisor}) * 10BD + int(sign({scaled} % {divisor}))"
    return f"({digits}) * {sql_literal(Decimal(1).scaleb(-scale - 2))}"
