"""The NumPy arithmetic that tasks apply to one block of weighted points at a time."""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillwise.functions.hashing import mix64

# Squared distances that are expanded into dot products are uncertain by less than this share of the
# squared lengths involved.
ROUNDING_TOLERANCE = 2e-14
# Below this share of the squared lengths that uncertainty could matter, so none is expanded.
CLOSE_THRESHOLD = 1e-4
# Few enough for a block's working arrays to stay in the processor's cache.
BLOCK_ROWS = 2_048
# The same for points that are each measured against several hundred cells.
SLICE_ROWS = 32


@dataclass(frozen=True)
class PointBlock:
    """Some points of one group: vectors, the buyers each stands for, given labels, random bits."""

    group: int
    vectors: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @cached_property
    def lifted(self) -> np.ndarray:
        """A column for each point, with its vector between a 1 and its squared length."""
        lifted = np.ones((self.vectors.shape[1] + 2, len(self.vectors)))
        lifted[1:-1] = self.vectors.T
        lifted[-1] = np.square(lifted[1:-1]).sum(axis=0)
        return lifted

    @cached_property
    def weighted(self) -> np.ndarray:
        """The lifted points times their weights: summed, a count, a mean and a spread."""
        return self.lifted * self.weights


def to_matrix(rows: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """The named Arrow columns side by side."""
    return np.column_stack([rows[name].to_numpy() for name in columns])


def group_indices(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each distinct row of an integer matrix with the indexes at which it stands."""
    order = np.lexsort(keys.T)
    for rows in np.split(
        order, np.flatnonzero(np.diff(keys[order], axis=0).any(axis=1)) + 1
    ):
        yield keys[rows[0]], rows


def blocks(
    points: pa.RecordBatch | pa.Table,
    columns: Sequence[str],
    samples: int = 1,
    wanted: Container[int] | None = None,
) -> Iterator[PointBlock]:
    """Cut points into blocks. Each of a group's ``samples`` has its own weights and draws."""
    vectors = to_matrix(points, columns)
    labels = points["label"].to_numpy()
    bits = points["draw"].to_numpy().view(np.uint64)
    for (group,), everyone in group_indices(to_matrix(points, ["group"])):
        for sample in range(samples):
            number = int(group) * samples + sample
            if wanted is not None and number not in wanted:
                continue
            weights = points[f"weight_{sample}"].to_numpy()
            members = everyone.compress(weights[everyone] > 0)
            for start in range(0, len(members), BLOCK_ROWS):
                rows = members[start : start + BLOCK_ROWS]
                draws = mix64(bits[rows] ^ np.uint64(sample))
                yield PointBlock(
                    number,
                    vectors.take(rows, axis=0),
                    weights[rows],
                    labels[rows],
                    draws,
                )


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each vector's nearest centre; a tie goes to the first, despite rounding.

    For a stack of equally large sets of centres, the result has a row for each set.
    """
    scores = (
        np.column_stack([np.ones(len(vectors)), vectors])
        @ _centre_hyperplanes(centres).mT
    )
    return scores.argmin(axis=-1).astype(np.int32)


def cluster_sums(
    block: PointBlock, centres: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """A row for each cluster of each of a stack of sets of ``centres``.

    It has the sum of the cluster's lifted points. A set's first row then tells how many buyers have
    another nearest centre in that set's ``new`` centres than in its ``old`` ones.
    """
    sets, k, _ = centres.shape
    work = np.empty((sets, k, len(block.weights)))
    members = _membership_mask(block, centres, work)
    before, after = (
        (
            members
            if np.array_equal(others, centres)
            else _membership_mask(block, others, work)
        )
        for others in (old, new)
    )
    sums = np.zeros((sets * k, len(block.lifted) + 1))
    work[:] = members.view(np.uint8)
    sums[:, :-1] = (work @ block.weighted.T).reshape(sets * k, -1)
    sums[::k, -1] = (before != after).any(axis=1) @ block.weights
    return sums


def sample_candidates(
    block: PointBlock, trials: Sequence[np.ndarray], salt: np.uint64, lanes: int
) -> np.ndarray:
    """For each trial, draw a point per lane, with odds of its weight times its squared gap.

    The gap is that to the nearest of the trial's centres; trials differ only in their last one.
    Every point runs in one lane for an exponential time at that rate, and the fastest of all blocks
    wins. A lane's row has its points' summed odds, the best time, and the vector that ran it.
    """
    bits = mix64(block.draws ^ salt)
    odds = block.weights[None]
    if len(trials[0]):
        gaps = _squared_distances(
            block, np.vstack([np.array(trials)[:, -1], trials[0][:-1]])
        )
        shared = gaps[len(trials) :].min(axis=0, initial=np.inf)
        odds = odds * np.minimum(shared, gaps[: len(trials)])
    lane = bits - bits // lanes * lanes
    in_lane = (lane == np.arange(lanes, dtype=np.uint64)[:, None]).astype(float)
    speeds = (odds / -np.log(((bits >> 12).view(np.int64) + 0.5) * 2.0**-52))[
        :, None
    ] * in_lane
    with np.errstate(divide="ignore"):
        times = 1 / speeds.max(axis=2)
    rows = np.dstack([odds @ in_lane.T, times, block.vectors[speeds.argmax(axis=2)]])
    return rows.reshape(-1, rows.shape[2])


def merge_partials(left: np.ndarray, right: np.ndarray, summed: int) -> np.ndarray:
    """Add the first ``summed`` columns. Any others come from the row that is less in the next."""
    if summed == left.shape[-1]:
        return left + right
    merged = np.where(left[:, [summed]] <= right[:, [summed]], left, right)
    merged[:, :summed] = left[:, :summed] + right[:, :summed]
    return merged


def cell_moments(
    block: PointBlock, cells: np.ndarray, labels: np.ndarray, shape: tuple
) -> np.ndarray:
    """Sum the upper triangles of the lifted points' outer products by labelling, cluster and cell.

    ``labels`` has a column per labelling. Points that agree in all, and in their cell, are added up
    once for all labellings.
    """
    keys = np.column_stack([cells, labels])
    order = np.lexsort(keys.T.astype(np.min_scalar_type(keys.max())))
    starts = np.flatnonzero(np.diff(keys[order], axis=0, prepend=-1).any(axis=1))
    lifted = block.lifted.take(order, axis=1)
    weighted = block.weighted.take(order, axis=1)
    sums = [
        np.add.reduceat(axis * lifted[i:], starts, axis=1)
        for i, axis in enumerate(weighted)
    ]
    keys = keys[order[starts]]
    sums = np.vstack(sums).T.ravel()
    moments = np.zeros(shape)
    for own, clusters in zip(moments, keys.T[1:], strict=True):
        firsts = np.ravel_multi_index((clusters, keys[:, 0], 0), own.shape)
        np.add.at(own.ravel(), (firsts[:, None] + np.arange(shape[-1])).ravel(), sums)
    return moments


def mean_distances(vectors: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Estimate the mean distance from each vector to the points of each cell.

    ``moments`` holds, per cell, the upper triangle of the mean outer product of its lifted points.
    That gives the mean and the variance of the *squared* distance exactly, and the mean distance is
    then taken from a gamma distribution with the same two moments.
    """
    probe = np.column_stack(
        [np.square(vectors).sum(axis=1), -2 * vectors, np.ones(len(vectors))]
    )
    left, right = np.triu_indices(probe.shape[1])
    # Erring low by the rounding makes coinciding points come out at exactly 0.
    moments = np.column_stack([moments[:, 0] - ROUNDING_TOLERANCE, moments[:, 1:]])
    products = np.ascontiguousarray((moments * np.where(left == right, 1, 2)).T)
    firsts = np.ascontiguousarray(moments[:, left == 0].T)
    distances = np.empty((len(vectors), len(moments)), np.float32)
    for start in range(0, len(vectors), SLICE_ROWS):
        some = probe[start : start + SLICE_ROWS]
        mean = distances[start : start + SLICE_ROWS]
        mean[:] = some @ firsts
        least = np.square(mean.clip(0, np.inf, out=mean))
        least.clip(np.finfo(np.float32).tiny, np.inf, out=least)
        spread = ((some[:, left] * some[:, right]) @ products).astype(np.float32)
        np.minimum(np.maximum(spread, least, out=spread), 1e6 * least, out=spread)
        spread /= least
        spread -= 1
        stretch = np.multiply(spread, 0.125, out=least)
        stretch += 0.5
        stretch *= spread
        stretch += 1
        mean /= np.sqrt(stretch, out=stretch)
        np.sqrt(mean, out=mean)
    return distances


def silhouette_scores(
    totals: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Score points from their total distance to each cluster; a lone member scores 0."""
    own = labels[:, None] == np.arange(len(sizes))
    within = totals[own] / np.maximum(sizes[labels] - 1, 1)
    between = np.where(own | (sizes == 0), np.inf, totals / np.maximum(sizes, 1)).min(
        axis=1
    )
    scale = np.maximum(within, between)
    defined = (sizes[labels] > 1) & np.isfinite(scale) & (scale > 0)
    return np.divide(between - within, scale, out=np.zeros(len(labels)), where=defined)


def _centre_hyperplanes(centres: np.ndarray) -> np.ndarray:
    """Rows whose products with a 1 and a vector rank the centres by distance, ties in order."""
    lengths = np.square(centres).sum(axis=-1) * (
        1 + ROUNDING_TOLERANCE * np.arange(centres.shape[-2])
    )
    return np.concatenate([lengths[..., None], -2 * centres], axis=-1)


def _membership_mask(
    block: PointBlock, centres: np.ndarray, work: np.ndarray
) -> np.ndarray:
    """By set, centre and point, whether that is the point's ``nearest`` centre of the set."""
    scores = np.matmul(_centre_hyperplanes(centres), block.lifted[:-1], out=work)
    least = scores.min(axis=1, keepdims=True)
    members = scores == least
    if np.count_nonzero(members) == least.size:
        return members
    return scores.argmin(axis=1, keepdims=True) == np.arange(centres.shape[1])[:, None]


def _squared_distances(block: PointBlock, centres: np.ndarray) -> np.ndarray:
    """The squared distance of each centre from each point; exactly 0 where they coincide."""
    probes = np.column_stack(
        [np.square(centres).sum(axis=1), -2 * centres, np.ones(len(centres))]
    )
    gaps = probes @ block.lifted
    close = np.flatnonzero(gaps.min(axis=0) <= CLOSE_THRESHOLD * block.lifted[-1])
    if len(close):
        gaps[:, close] = np.square(block.vectors[close] - centres[:, None]).sum(axis=2)
    return gaps
