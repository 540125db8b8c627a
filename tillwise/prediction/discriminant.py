"""Linear discriminant analysis for any number of classes.

The model consists of per-class means, kept in a DataFrame, and a pooled covariance matrix.
Rows are scored against one batch of classes at a time, retaining the highest-scoring class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.clustering.kernels import to_matrix
from tillwise.clustering.scaling import FeatureSpace
from tillwise.sources.scratch import materialize

CLASSES_PER_PASS = 1_000
# Added to the variance of every scaled feature, since its within-class variance may be zero.
RIDGE = 1e-4


def classify(
    df: DataFrame, training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit on ``training_df`` and predict the most likely string label for each row of ``df``.

    ``df`` should be materialized. Its ``feature_cols`` are replaced by a ``predicted`` column,
    which is null only if there are no training rows.
    """
    space = FeatureSpace.fit(training_df, feature_cols)
    columns = space.columns
    mean_exprs = [F.avg(name).alias(name) for name in space.columns]
    class_stats = materialize(
        space.scaled.groupBy(label_col).agg(F.count("*").alias("weight"), *mean_exprs)
    )
    within_scatter = _compute_moment_matrix(
        space.scaled.withColumn("weight", F.lit(1)), columns
    )
    within_scatter -= _compute_moment_matrix(class_stats, columns)
    precision = np.linalg.inv(
        (within_scatter / max(space.size, 1)).round(9) + RIDGE * np.eye(len(columns))
    )

    passthrough_cols = df.drop(*feature_cols).columns
    predictions = space.scaler.transform(df).selectExpr(
        *passthrough_cols,
        *columns,
        "string(NULL) AS predicted",
        "double('-inf') AS evidence",
    )
    for class_batch in batched(
        class_stats.orderBy(label_col).toLocalIterator(), CLASSES_PER_PASS
    ):
        predictions = materialize(
            _update_best_class(predictions, columns, class_batch, precision)
        )
    return predictions.select(*passthrough_cols, "predicted")


def _compute_moment_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Return the sum of the rows' outer products, weighted by the ``weight`` column."""
    num_features = len(columns)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features, num_features))
        for batch in batches:
            vectors = to_matrix(batch, columns)
            total += vectors.T * batch["weight"].to_numpy() @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.select("weight", *columns).mapInArrow(
        sum_outer_products, "cell bigint, value double"
    )
    sums = dict(partial_sums.groupBy("cell").sum("value").collect())
    return np.array(
        [sums.get(cell, 0.0) for cell in range(num_features * num_features)]
    ).reshape(num_features, num_features)


def _update_best_class(
    predictions: DataFrame,
    columns: list[str],
    class_stats: Sequence[Row],
    precision: np.ndarray,
) -> DataFrame:
    """Update each prediction if a class in ``class_stats`` has a higher discriminant score."""
    labels = [row[0] for row in class_stats]
    means = np.array([row[2:] for row in class_stats]).round(9)
    weights = means @ precision
    intercepts = (
        np.log([row.weight for row in class_stats]) - (weights * means).sum(axis=1) / 2
    )

    def update_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = to_matrix(batch, columns) @ weights.T + intercepts
            is_better = scores.max(axis=1) > batch["evidence"].to_numpy()
            best_label = pc.if_else(
                is_better, pc.take(labels, scores.argmax(axis=1)), batch["predicted"]
            )
            best_score = pc.if_else(is_better, scores.max(axis=1), batch["evidence"])
            yield pa.record_batch(
                [*batch.columns[:-2], best_label, best_score], schema=batch.schema
            )

    return predictions.mapInArrow(update_predictions, predictions.schema)
