"""A small character-level CNN that classifies a string together with its surrounding context.

Characters are embedded and convolved, then max- and mean-pooled separately over the left context,
the string itself and the right context. One hidden layer maps the pooled features to a logit.
A string longer than one fixed-width *frame* is split into several and gets their maximum logit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 28, 44, 8
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 32
BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.02

# Pooling regions: the convolution outputs centred on each part of a frame.
_START = BEFORE_CHARS - KERNEL // 2
_STOP = BEFORE_CHARS + VALUE_CHARS - KERNEL // 2
_REGIONS = slice(0, _START), slice(_START, _STOP), slice(_STOP, None)
# ASCII codes (0 doubles as padding), plus one out-of-vocabulary code for all other characters.
_VOCAB_SIZE = 129

Weights = dict[str, np.ndarray]


class Candidate(NamedTuple):
    """A string to classify, with its left and right context."""

    before: str
    value: str
    after: str


def logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return each candidate's maximum logit across its frames."""
    codes, candidate_ids = _encode_frames(candidates)
    result = np.full(len(candidates), -np.inf)
    for start in range(0, len(codes), BATCH):
        batch = slice(start, start + BATCH)
        np.maximum.at(result, candidate_ids[batch], _forward(weights, codes[batch])[0])
    return result


def train(
    candidates: Sequence[Candidate], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Minimise cross-entropy loss using Adam with linear learning rate decay."""
    rng, (codes, candidate_ids) = np.random.default_rng(seed), _encode_frames(
        candidates
    )
    weights = _initial_weights(rng)
    targets = labels[candidate_ids].astype(np.float32)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(codes), size=BATCH)
        outputs, backward = _forward(weights, codes[batch])
        lr = LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in backward(
            (sigmoid(outputs) - targets[batch]) / BATCH
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            scale = (1 - 0.9**step) * (
                np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
            )
            weights[name] -= lr * (exp_avg[name] / scale + WEIGHT_DECAY * weights[name])
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _encode_frames(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes and the candidate index of each frame."""
    frames, candidate_ids = [], []
    for candidate_id, (before, value, after) in enumerate(candidates):
        left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in [*range(0, last_start, VALUE_CHARS), last_start]:
            middle = value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
            frames.append(left + middle + right)
            candidate_ids.append(candidate_id)
    codes = np.minimum(
        np.frombuffer("".join(frames).encode("utf-32-le"), "<u4"), _VOCAB_SIZE - 1
    )
    return codes.reshape(-1, BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS), np.array(
        candidate_ids, int
    )


def _initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise weights, with similar embeddings per character class to help rare characters."""
    predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        str.isprintable,
        str.isascii,
        bool,
    )
    char_classes = [
        [predicate(chr(code)) for predicate in predicates].index(True)
        for code in range(_VOCAB_SIZE)
    ]
    class_embeddings = rng.normal(size=(len(predicates), EMBEDDING))[char_classes]
    shapes = {
        "filters": (EMBEDDING * KERNEL, FILTERS),
        "hidden": (2 * len(_REGIONS) * FILTERS, HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {
        "embedding": 0.6 * class_embeddings
        + 0.4 * rng.normal(size=class_embeddings.shape)
    }
    for name, (fan_in, fan_out) in shapes.items():
        weights[name] = rng.normal(scale=fan_in**-0.5, size=(fan_in, fan_out))
        weights[f"{name}_bias"] = np.zeros(fan_out)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _forward(
    weights: Weights, codes: np.ndarray
) -> tuple[np.ndarray, Callable[..., Weights]]:
    """Return the frame logits and a function that backpropagates their gradient to the weights."""
    embedded = weights["embedding"][codes]
    patches = sliding_window_view(embedded, (KERNEL, EMBEDDING), axis=(1, 2))
    patches = np.ascontiguousarray(patches).reshape(len(codes), -1, KERNEL * EMBEDDING)
    features = np.maximum(patches @ weights["filters"] + weights["filters_bias"], 0)
    pools = [
        (features[:, region].max(axis=1), features[:, region].mean(axis=1))
        for region in _REGIONS
    ]
    pooled = np.hstack([pool for pair in pools for pool in pair])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(d_logits: np.ndarray) -> Weights:
        d_output = d_logits[:, None]
        d_hidden = d_output @ weights["output"].T * (hidden > 0)
        d_pools = (d_hidden @ weights["hidden"].T).reshape(
            len(codes), len(_REGIONS), 2, 1, FILTERS
        )
        d_features = np.empty_like(features)
        for index, (region, (max_pooled, _)) in enumerate(
            zip(_REGIONS, pools, strict=True)
        ):
            max_mask = (features[:, region] == max_pooled[:, None]).astype(
                features.dtype
            )
            d_max = d_pools[:, index, 0] / max_mask.sum(axis=1, keepdims=True)
            d_features[:, region] = (
                max_mask * d_max + d_pools[:, index, 1] / max_mask.shape[1]
            )
        d_features *= features > 0
        d_embedded = np.zeros_like(embedded)
        for shift, taps in enumerate(np.split(weights["filters"], KERNEL)):
            d_embedded[:, shift : shift + features.shape[1]] += d_features @ taps.T
        flat_indices = (codes[..., None] * EMBEDDING + np.arange(EMBEDDING)).ravel()
        d_embedding = np.bincount(
            flat_indices, d_embedded.ravel(), _VOCAB_SIZE * EMBEDDING
        )
        return {
            "embedding": d_embedding.reshape(_VOCAB_SIZE, EMBEDDING),
            "filters": (patches.transpose(0, 2, 1) @ d_features).sum(axis=0),
            "filters_bias": d_features.sum(axis=(0, 1)),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_output,
            "output_bias": d_output.sum(axis=0),
        }

    return (hidden @ weights["output"] + weights["output_bias"]).ravel(), backward
