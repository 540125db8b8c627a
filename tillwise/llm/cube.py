"""The cube method of balanced sampling (Deville and Tillé, 2004), for two constraints.

The inclusion probabilities of the units in a stratum form a point in the unit cube. The *flight
phase* is a zero-drift random walk that preserves the expected number of sampled units and their
expected total size, until nearly all probabilities are 0 or 1. The *landing phase* rounds the
remaining few. All randomness comes from each unit's 64-bit seed (``draw``), so the result is
deterministic.
"""

from __future__ import annotations

import numpy as np

from tillwise.functions.hashing import mix64
from tillwise.llm.batches import expand_ranges, run_starts

# The landing phase enumerates all roundings of at most this many units.
LANDING_UNITS = 12
_EPSILON = 1e-9


def flight_phase(
    probs: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, strata: np.ndarray
) -> np.ndarray:
    """Move probabilities to 0 or 1, leaving at most ``LANDING_UNITS`` per run of equal ``strata``.

    Any three units have a direction in the null space of the two constraints, so disjoint triples
    are updated simultaneously, each until one of its probabilities reaches 0 or 1.
    """
    probs = probs.copy()
    while True:
        undecided = np.flatnonzero(probs % 1)
        starts = run_starts(strata[undecided])
        counts = np.diff(starts, append=len(undecided))
        indices, _ = expand_ranges(
            starts, 3 * np.clip(counts - LANDING_UNITS, 0, counts // 3)
        )
        if not len(indices):
            return probs
        triples = undecided[indices].reshape(-1, 3)
        seeds = mix64(seeds)
        probs[triples] = _flight_step(
            probs[triples], sizes[triples], seeds[triples[:, :1]] / 2.0**64
        )


def landing_phase(
    probs: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Round the remaining units by Poisson sampling, reweighted to favour balanced outcomes."""
    outcomes = np.arange(2 ** len(probs))[:, None] >> np.arange(len(probs)) & 1
    errors = outcomes - probs
    imbalance = (errors @ sizes / (1 + probs @ sizes / 1000)) ** 2 + 2 * errors.sum(
        axis=1
    ) ** 2
    noise = np.random.default_rng(seeds).gumbel(size=len(outcomes))
    return outcomes[
        np.argmax(outcomes @ np.log(probs / (1 - probs)) - imbalance + noise)
    ]


def _flight_step(
    probs: np.ndarray, sizes: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    direction = np.cross(np.ones(3), sizes)
    direction[~direction.any(axis=1)] = (1, -1, 0)
    forward = _max_step_size(probs, direction)
    backward = _max_step_size(probs, -direction)
    step_size = np.where(uniform * (forward + backward) < backward, forward, -backward)
    updated = probs + step_size * direction
    return np.where(
        np.abs(updated - updated.round()) < _EPSILON, updated.round(), updated
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    with np.errstate(divide="ignore"):
        steps = np.where(direction > 0, 1 - probs, probs) / np.abs(direction)
    return steps.min(axis=1, keepdims=True)
