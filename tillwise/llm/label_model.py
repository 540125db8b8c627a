"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene, 1979).

Each row has a latent class, good or bad. Rule votes are conditionally independent given the class,
and each rule has one accuracy per class; abstentions carry no information. The likelihood depends
only on the count of each vote pattern, so a single aggregation covers all rows, and
expectation-maximisation then iterates over at most ``3 ** MAX_RULES`` counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ACCEPT, ABSTAIN, REJECT = 1, 0, -1
MAX_RULES = 12
TOLERANCE = 1e-9
# Pseudo-counts per rule and class, which keep the estimated accuracies away from 0 and 1.
PRIOR_RIGHT, PRIOR_WRONG = 2.0, 0.5


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row, and each rule's accuracy on good and on bad rows."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good row and each rule's accept and reject weights.

        A rule no better than chance has its weights clipped to zero, so votes are never inverted.
        """
        accept_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        reject_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = float(np.log(self.share_good / (1 - self.share_good)))
        return prior, np.maximum(accept_weights, 0), np.minimum(reject_weights, 0)

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior, accept_weights, reject_weights = self.log_odds()
        evidence = (
            F.when(votes[rule] == ACCEPT, accept_weight)
            .when(votes[rule] == REJECT, reject_weight)
            .otherwise(0.0)
            for rule, (accept_weight, reject_weight) in enumerate(
                zip(accept_weights.tolist(), reject_weights.tolist(), strict=True)
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def fit_label_model(
    df: DataFrame, n_rules: int, max_iterations: int = 10_000
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` array column by expectation-maximisation."""
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    patterns = sorted(df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_rules)
    counts = np.array([count for _, count in patterns], float)
    accepts = (votes == ACCEPT).astype(float)
    rejects = (votes == REJECT).astype(float)

    # Break label symmetry: initialise P(good) to 0.5 for one reject vote and 0 for two or more.
    p_good = np.maximum(1 - rejects.sum(axis=1) / 2, 0)
    for _ in range(max_iterations):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            _accuracy(good_counts @ accepts, good_counts @ rejects),
            _accuracy(bad_counts @ rejects, bad_counts @ accepts),
        )
        prior, accept_weights, reject_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + accepts @ accept_weights + rejects @ reject_weights))
        )
        if counts @ np.abs(p_good - prev_p_good) <= TOLERANCE * counts.sum():
            return model
    log.warning(
        "the rules' accuracies had not settled after %d iterations", max_iterations
    )
    return model


def _accuracy(n_correct: np.ndarray, n_incorrect: np.ndarray) -> np.ndarray:
    return (n_correct + PRIOR_RIGHT) / (
        n_correct + n_incorrect + PRIOR_RIGHT + PRIOR_WRONG
    )
