"""64-bit hashes of any substrings of a text, from one pass over its bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEGMENT = 1 << 22
BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, and the powers of BASE and of its inverse modulo 2**64."""
    values = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    steps = np.empty((2, SEGMENT + 1024), dtype=np.uint64)
    steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, BASE, pow(BASE, -1, 1 << 64)
    return values, *np.cumprod(steps, axis=1, dtype=np.uint64)


class RollingHash:
    """64-bit hashes of any substrings of one segment, from prefix sums."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start, stop) -> np.ndarray:
        code = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        code ^= code >> np.uint64(29)
        return code
