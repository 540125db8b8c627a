"""A bounded-size Bloom filter over 64-bit hashes, built by aggregation and probed in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. Overfilling the filter raises the false positive rate but never causes false negatives.
MAX_SLOTS = 1 << 22
# Offsets of the six-bit hash fields; each field selects one bit to set in the hash's 64-bit slot.
_HASH_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(hashes: DataFrame, expected_items: int) -> np.ndarray:
    """Build the filter's slot array from the ``hash`` column, sized for ``expected_items``."""
    slots = np.zeros(min(1 << expected_items.bit_length(), MAX_SLOTS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in _HASH_SHIFTS
    )
    slot_masks = hashes.groupBy(F.col("hash").bitwiseAND(len(slots) - 1)).agg(
        F.bit_or(F.expr(mask_sql))
    )
    indices, values = (column.to_numpy() for column in slot_masks.toArrow().columns)
    slots[indices] = values
    return slots


def may_contain(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed ``hashes`` that may be in the filter."""
    slot_values = slots[hashes & len(slots) - 1]
    candidates = np.flatnonzero(slot_values >> (hashes >> _HASH_SHIFTS[0] & 63) & 1)
    for shift in _HASH_SHIFTS[1:]:
        candidates = candidates[
            slot_values[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
