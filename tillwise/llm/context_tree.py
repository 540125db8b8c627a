"""A byte-level context-tree weighting language model (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a tree whose
nodes are the contexts of 0 to ``depth`` preceding bytes. A node predicts the bit using a mixture of
its own Krichevsky-Trofimov (KT) estimate and its child's prediction, weighted by their likelihoods
on the training bits. This is the exact Bayesian average over all prunings of the tree.

A node ID packs the decision, followed by the context bytes from most recent to oldest, into one
integer. Shifting it right by one byte therefore gives the parent's ID.

The full trees are never collected on one machine. The deepest levels are weighted in tasks, one
subtree of at most 256**3 n-grams at a time. Only the top levels (contexts of up to two bytes) are
broadcast; their size is bounded by the alphabet, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_groups, run_starts
from tillwise.llm.features import FeatureExtractor, ValueTable, count_features
from tillwise.llm.words import LOWER_CASE, iter_byte_ngrams, split_words
from tillwise.sources.scratch import materialize

SUBTREE_LEVELS = 3
MAX_DEPTH = 5

# Log-gamma lookup table for 0.5, 1, 1.5 and so on.
_LOG_GAMMA = np.array([math.lgamma(i / 2) for i in range(1, 4096)])


class _Level(NamedTuple):
    """The sorted nodes at one depth, with their counts of zeros and ones.

    ``log_children`` is the joint log probability that a node's children assign to its bits.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray


def fit_context_tree(texts: DataFrame, depth: int = MAX_DEPTH) -> ValueTable:
    """Fit the model on the ``training`` texts and score every byte n-gram found in any text.

    ``score`` is the log10 probability of the n-gram's last byte given the preceding bytes.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 1 and {MAX_DEPTH}")
    subtree_levels = min(SUBTREE_LEVELS, depth)

    def extract_ngrams(text_batch: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for ngrams, offsets in iter_byte_ngrams(
            split_words(text_batch, LOWER_CASE), depth + 1
        ):
            yield pa.array(ngrams), offsets

    extractor = FeatureExtractor("bigint", extract_ngrams)
    subtree = F.shiftright(F.col("feature") % 256**depth, 8 * (subtree_levels - 1))
    ngram_counts = materialize(count_features(texts, extractor)).withColumn(
        "subtree", subtree
    )
    top_levels = texts.sparkSession.sparkContext.broadcast(
        _weight_top_levels(ngram_counts, depth, subtree_levels)
    )

    def score_ngrams(batch: pa.RecordBatch) -> list:
        leaves, leaf_indices, bits = _build_leaves(batch, depth)
        partial_prediction, child_weight, _ = _weight_levels(leaves, subtree_levels)
        subtree_prediction = partial_prediction + child_weight * _kt_prediction(
            leaves.counts
        )
        nodes, partial_prediction, child_weight = top_levels.value
        ancestors = np.searchsorted(nodes, leaves.nodes >> 8 * subtree_levels)
        prediction = (
            partial_prediction[ancestors] + child_weight[ancestors] * subtree_prediction
        )
        return [
            batch["feature"],
            batch["occurrences"],
            np.log10(prediction[leaf_indices, bits]).sum(1),
        ]

    scores = map_groups(
        ngram_counts,
        "subtree",
        score_ngrams,
        "feature bigint, occurrences bigint, score double",
    )
    return ValueTable(extractor, materialize(scores), ["score"])


def _weight_top_levels(
    ngram_counts: DataFrame, depth: int, subtree_levels: int
) -> tuple[np.ndarray, ...]:
    """Return the nodes just above the subtrees and their mixture terms from ``_weight_levels``."""

    def summarize_subtrees(batch: pa.RecordBatch) -> list:
        *_, parents = _weight_levels(_build_leaves(batch, depth)[0], subtree_levels)
        return [parents.nodes, *parents.counts.T, parents.log_children]

    ddl = "node bigint, zeros double, ones double, log_children double"
    by_node = map_groups(ngram_counts, "subtree", summarize_subtrees, ddl).groupBy(
        "node"
    )
    table = by_node.sum("zeros", "ones", "log_children").toArrow().sort_by("node")
    nodes, zeros, ones, log_children = (column.to_numpy() for column in table.columns)
    boundary_level = _Level(nodes, np.column_stack([zeros, ones]), log_children)
    return nodes, *_weight_levels(boundary_level, depth + 1 - subtree_levels)[:2]


def _build_leaves(
    batch: pa.RecordBatch, depth: int
) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the leaf level, plus the leaf indices and bits of each n-gram's eight decisions."""
    ngrams = batch["feature"].to_numpy()[:, None]
    # A leading sentinel bit distinguishes prefixes of different lengths.
    marked_bytes = 256 | ngrams >> 8 * depth
    contexts = ngrams % 256**depth
    shifts = np.arange(8, 0, -1)
    bits = marked_bytes >> shifts - 1 & 1
    nodes, leaf_indices = np.unique(
        marked_bytes >> shifts << 8 * depth | contexts, return_inverse=True
    )
    weights = np.repeat(batch["count"].to_numpy(), 8)
    counts = np.bincount(
        (2 * leaf_indices + bits).ravel(), weights, 2 * len(nodes)
    ).reshape(-1, 2)
    return _Level(nodes, counts, _log_kt(counts)), leaf_indices, bits


def _weight_levels(
    level: _Level, num_levels: int
) -> tuple[np.ndarray, np.ndarray, _Level]:
    """Mix the estimates of the given nodes and their ancestors over ``num_levels`` levels.

    Returns ``partial_prediction``, ``child_weight`` and the level above the last one mixed. For
    each node, the prediction at the top of its path is ``partial_prediction + child_weight * p``,
    where ``p`` is the prediction of the node's child.
    """
    ancestors = np.arange(len(level.nodes))
    partial_prediction = np.zeros((len(ancestors), 2))
    child_weight = np.ones((len(ancestors), 1))
    for _ in range(num_levels):
        log_kt_prob = _log_kt(level.counts)
        log_total = np.logaddexp(log_kt_prob, level.log_children)
        weighted_kt = np.exp(log_kt_prob - log_total)[:, None] * _kt_prediction(
            level.counts
        )
        split_weight = np.exp(level.log_children - log_total)[ancestors, None]
        partial_prediction = weighted_kt[ancestors] + split_weight * partial_prediction
        child_weight = split_weight * child_weight

        starts = run_starts(level.nodes >> 8)
        ancestors = np.searchsorted(starts, ancestors, "right") - 1
        log_children = np.add.reduceat(log_total - math.log(2), starts)
        level = _Level(
            level.nodes[starts] >> 8,
            np.add.reduceat(level.counts, starts),
            log_children,
        )
    return partial_prediction, child_weight, level


def _kt_prediction(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts.T
    log_beta = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    indices = (2 * values).astype(np.int64) - 1
    result = _LOG_GAMMA.take(indices, mode="clip")
    out_of_range = np.flatnonzero(indices >= len(_LOG_GAMMA))
    result[out_of_range] = list(map(math.lgamma, values[out_of_range].tolist()))
    return result
