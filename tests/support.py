"""Test helpers that compute expected results with plain SQL and brute-force NumPy."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterator, Sequence
from functools import cache
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.made_up import arrow_table
from tillwise.plans.catalog import sql_definitions
from tillwise.schemas import SCHEMAS

SQL = sql_definitions()


def frame(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(arrow_table(name, rows))


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def expected(folder: str, name: str) -> pa.Table:
    """Return the expected result of a named query by running its SQL definition."""
    return run_sql(folder, SQL[name])


def to_pandas_by_customer(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``customer_id``, which must be unique."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return (
        table.to_pandas().set_index("customer_id", verify_integrity=True).sort_index()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, reference = (_sort_rows(data) for data in (actual, reference))
    assert actual.column_names == reference.column_names
    assert actual.num_rows == reference.num_rows
    for name, left, right in zip(
        actual.column_names, actual.columns, reference.columns, strict=True
    ):
        if pa.types.is_timestamp(left.type):
            right = right.cast(left.type)
        assert left.type == right.type, name
        assert left.null_count == right.null_count, name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def inject_write_failure(path_fragment: str):
    """Return a patch that fails any Parquet write whose path contains ``path_fragment``."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if path_fragment in path:
            raise OSError(f"cut short at {path}")
        original_write(writer, path, *args, **kwargs)

    return mock.patch.object(DataFrameWriter, "parquet", write_or_fail)


@contextlib.contextmanager
def plans_of_writes() -> Iterator[list[tuple[str, str]]]:
    """Capture the path and physical plan of every Parquet write, including scratch tables."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_and_write(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.stack(
        [np.linalg.norm(points - other, axis=1) for other in others], axis=1
    )


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reference_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's Euclidean silhouette coefficient by brute force."""
    distances = pairwise_distances(points, points)
    scores = np.zeros(len(points))
    for label in np.unique(labels):
        mask = labels == label
        if mask.sum() > 1:
            within = distances[mask][:, mask].sum(axis=1) / (mask.sum() - 1)
            other_distances = [
                distances[mask][:, labels == other].mean(axis=1)
                for other in set(labels[~mask])
            ]
            between = np.min(other_distances, axis=0)
            scores[mask] = (between - within) / np.maximum(
                np.maximum(within, between), 1e-300
            )
    return scores


def reference_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost of Lloyd's algorithm across ``n_init`` k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centres).argmin(axis=1)
        ):
            centres = cluster_means(points, labels)
        costs.append((pairwise_distances(points, centres).min(axis=1) ** 2).sum())
    return min(costs)


def assert_kmeans_converged(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert K-Means reached a low-cost optimum; return each point's distance to its centroid."""
    assert sorted(set(labels)) == list(range(k))
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )
    distances = pairwise_distances(points, cluster_means(points, labels))
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (assigned_distances**2).sum() <= 1.1 * reference_kmeans_cost(
        points, k
    ) + 1e-9
    return assigned_distances


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
