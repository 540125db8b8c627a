"""Random-looking numbers that depend only on the data, for use inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one."""
    values = values + np.uint64(GOLDEN)
    values ^= values >> 30
    values *= np.uint64(_MIX_A)
    values ^= values >> 27
    values *= np.uint64(_MIX_B)
    values ^= values >> 31
    return values
