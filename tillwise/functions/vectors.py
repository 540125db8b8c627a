"""Distances and projections over feature columns, as SQL expressions that Spark compiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.literals import sql_literal

# Above this limit, loop over the centres: the unrolled code would be too large to compile well.
MAX_UNROLLED_CENTRES = 12


def dot_product(columns: Sequence[str], vector: Iterable[float]) -> str:
    """Return SQL for the dot product of the columns with a constant vector."""
    terms = zip(columns, map(sql_literal, vector), strict=True)
    return f"({' + '.join(f'{column} * {value}' for column, value in terms)})"


def squared_distance(columns: Sequence[str], point: np.ndarray | str) -> str:
    """Return SQL for the squared distance to a constant point or an array expression."""
    if isinstance(point, str):
        values = [f"{point}[{index}]" for index in range(len(columns))]
    else:
        values = [sql_literal(value) for value in point]
    terms = zip(columns, values, strict=True)
    return f"({' + '.join(f'power({column} - {value}, 2)' for column, value in terms)})"


def squared_distances(columns: Sequence[str], centres: np.ndarray | str) -> str:
    """Return SQL for the array of squared distances to constant centres or an array of arrays."""
    if not isinstance(centres, str):
        if len(centres) <= MAX_UNROLLED_CENTRES:
            distances = ", ".join(
                squared_distance(columns, centre) for centre in centres
            )
            return f"CAST(array({distances}) AS array<double>)"
        centres = sql_literal(centres)
    return f"transform({centres}, centre -> {squared_distance(columns, 'centre')})"


def argmin(values: str) -> str:
    """Return SQL for the zero-based index of an array's first minimum, ignoring nulls."""
    return f"int(array_position({values}, array_min({values})) - 1)"


def with_nearest_centre(
    df: DataFrame, columns: Sequence[str], centres: np.ndarray | str, output_col: str
) -> DataFrame:
    """Add the nearest centre's index (lowest on a tie) as ``output_col``, and its ``distance``."""
    return (
        df.withColumn("_gaps", F.expr(squared_distances(columns, centres)))
        .selectExpr(
            "*", f"{argmin('_gaps')} AS {output_col}", "sqrt(array_min(_gaps)) distance"
        )
        .drop("_gaps")
    )
