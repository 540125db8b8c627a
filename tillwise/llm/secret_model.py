"""Train the character CNN on labelled findings, calibrate it, and select a decision threshold."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwise.llm.char_cnn import BATCH, Candidate, Weights, logits, sigmoid, train
from tillwise.llm.documents import bounded_sample
from tillwise.llm.secret_patterns import is_detectable

EPOCHS, MIN_STEPS = 4, 300
# One in this many distinct values is held out of training for calibration.
HOLDOUT_MODULUS = 4


class SecretModel(NamedTuple):
    """CNN weights, Platt scaling parameters, and the probability threshold for a secret."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * logits(self.weights, candidates) + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_examples: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train on up to ``max_examples`` rows of ``before``, ``value``, ``after``, ``is_secret``.

    Probabilities are calibrated on held-out findings (Platt, 1999). The threshold is 0.5, lowered
    if needed to reach an expected recall of ``min_recall`` on new secrets from the same
    distribution. Secrets that the scan patterns cannot detect count as false negatives. Unlabelled
    findings are dropped, and null strings are treated as empty.
    """
    labelled_df = findings.select(*Candidate._fields, "is_secret").fillna("").dropna()
    rows = sorted(
        bounded_sample(labelled_df, max_examples, *labelled_df.columns).collect()
    )
    is_held_out = np.array(
        [zlib.crc32(row.value.encode()) % HOLDOUT_MODULUS == 0 for row in rows]
    )
    labels = np.array([row.is_secret for row in rows])
    if len(set(zip(is_held_out, labels, strict=True))) < 4:
        raise ValueError(
            "too few secrets or harmless findings to train and calibrate on"
        )
    train_set, holdout_set = (
        [Candidate(*rows[index][:3]) for index in np.flatnonzero(mask)]
        for mask in (~is_held_out, is_held_out)
    )

    steps = max(MIN_STEPS, EPOCHS * len(train_set) // BATCH)
    weights = train(train_set, labels[~is_held_out], steps, seed)
    scores = logits(weights, holdout_set)
    labels = labels[is_held_out]
    slope, intercept = _calibrate(scores, labels)
    detectable_mask = labels & np.array(
        [is_detectable(finding) for finding in holdout_set]
    )
    secret_probs = np.sort(sigmoid(slope * scores[detectable_mask] + intercept))
    # A new secret scores below the k-th lowest of n with probability k / (n + 1). Undetectable
    # secrets take the lowest ranks because they are missed at any threshold.
    n_undetectable = labels.sum() - detectable_mask.sum()
    rank = max(math.floor((1 - min_recall) * (labels.sum() + 1)) - n_undetectable, 1)
    return SecretModel(
        weights, slope, intercept, float(secret_probs[rank - 1 :].min(initial=0.5))
    )


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the Platt scaling slope and intercept with Newton's method and label smoothing."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    while True:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        best_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if not log_loss(best_params) < log_loss(params) - 1e-9:
            return params.tolist()
        params = best_params
