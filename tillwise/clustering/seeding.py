"""Initialise centres from all points with k-means++ (Arthur and Vassilvitskii, 2007).

Each new centre is sampled with probability proportional to its squared distance from the nearest
existing centre. This takes one pass over the points per centre, but all starts and groups share
the pass, and the first k centres of a start are reused for every smaller k.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tillwise.clustering import kernels
from tillwise.clustering.points import Points

# Number of candidates sampled per centre; the one that lowers the cost most is selected.
TRIALS = 3


class _SeedingTrial(NamedTuple):
    """The cost of a set of ``centres``, and the candidates sampled for the next centre."""

    cost: np.float32
    centres: np.ndarray
    drawn: np.ndarray


def seed_centres(
    points: Points, group_ks: Iterable[tuple[int, int]], num_starts: int, seed: int
) -> dict[tuple[int, int], list[np.ndarray]]:
    """Return ``num_starts`` sets of initial centres for each (group, k) pair.

    Each pass evaluates the trials for one centre and samples each trial's candidates for the next.
    """
    group_ks = sorted(group_ks)
    max_k = dict(group_ks)
    no_centres = np.empty((0, len(points.columns)))
    trials = {
        (group, start): [no_centres] for group in max_k for start in range(num_starts)
    }
    selected = {}
    while trials:
        results = _sample_trials(points, trials, TRIALS, seed)
        trials = {}
        for (group, start), trial_results in results.items():
            _, centres, sampled = min(trial_results, key=lambda trial: trial.cost)
            selected[group, start] = centres
            if len(centres) < max_k[group]:
                # Rounding can make distinct buyers coincide, leaving no points to sample.
                candidates = sampled if len(sampled) else centres[:1]
                trials[group, start] = [
                    np.vstack([centres, point]) for point in candidates
                ]
    return {
        (g, k): [selected[g, start][:k] for start in range(num_starts)]
        for g, k in group_ks
    }


def oversample_centres(
    points: Points, groups: Iterable[int], samples_per_pass: Sequence[int]
) -> dict[int, np.ndarray]:
    """Sample many centres per group in a few passes by keeping every candidate."""
    selected = {group: np.empty((0, len(points.columns))) for group in groups}
    for num_samples in samples_per_pass:
        results = _sample_trials(
            points,
            {(group, 0): [centres] for group, centres in selected.items()},
            num_samples,
            0,
        )
        selected = {
            group: np.vstack(trial[1:]) for (group, _), (trial,) in results.items()
        }
    return selected


def _sample_trials(
    points: Points,
    trials: Mapping[tuple[int, int], list[np.ndarray]],
    num_samples: int,
    seed: int,
) -> dict[tuple[int, int], list[_SeedingTrial]]:
    """Sample up to ``num_samples`` distinct points per group, start and trial in one pass."""
    sampling_args: dict[int, list] = {}
    for (group, start), centre_sets in trials.items():
        seed_sequence = np.random.SeedSequence(
            [seed % 2**64, start, len(centre_sets[0])]
        )
        (salt,) = seed_sequence.generate_state(1, np.uint64)
        sampling_args.setdefault(group, []).append((centre_sets, salt))

    def sample_block(block: kernels.PointBlock) -> np.ndarray:
        return np.vstack(
            [
                kernels.sample_candidates(block, *args, num_samples)
                for args in sampling_args[block.group]
            ]
        )

    def build_trial(centres: np.ndarray, rows: np.ndarray) -> _SeedingTrial:
        return _SeedingTrial(
            np.float32(rows[:, 0].sum()), centres, rows[np.isfinite(rows[:, 1]), 2:]
        )

    width = len(points.columns) + 2
    shapes = {
        g: (num_samples * sum(len(centre_sets) for centre_sets, _ in args), width)
        for g, args in sampling_args.items()
    }
    results = points.reduce(sample_block, shapes, summed=1)
    rows = {
        group: iter(result.reshape(-1, num_samples, width))
        for group, result in results.items()
    }
    return {
        key: [build_trial(centres, next(rows[key[0]])) for centres in centre_sets]
        for key, centre_sets in trials.items()
    }
