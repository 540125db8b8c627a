"""Logistic regression on features given as SQL expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import dot_product
from tillwise.rfm.features import CHANNEL_CODES

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
CHANNEL_FLAGS = [
    f"double(channel_enc = {code})" for code in CHANNEL_CODES.values() if code
]


def signed_log(value: str) -> str:
    """Return SQL for a signed log1p transform, which keeps outliers from dominating the fit."""
    return f"(sign({value}) * log1p(abs(double({value}))))"


def fit_logistic_regression(
    df: DataFrame,
    feature_exprs: Sequence[str],
    label_expr: str,
    max_iterations: int = MAX_ITERATIONS,
) -> str:
    """Fit a model to the SQL condition ``label_expr`` and return SQL for its probability.

    Weights are rounded well above the floating-point error caused by summation order, so that
    predictions are reproducible. Logs a warning if the fit reaches ``max_iterations``.
    """
    feature_vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    training_df = df.select(
        feature_vector.alias("features"), F.expr(f"double({label_expr}) AS label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=max_iterations).fit(
        training_df
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the logistic regression had not converged after %d iterations",
            max_iterations,
        )
    weights = np.r_[model.coefficients.toArray(), model.intercept].round(6)
    return f"1 / (1 + exp(-{dot_product([*feature_exprs, '1'], weights)}))"
