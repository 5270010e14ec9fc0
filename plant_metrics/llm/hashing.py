"""64-bit hashes of arbitrary stretches of a byte buffer, all computed with array operations."""

from __future__ import annotations

import functools

import numpy as np

from plant_metrics.llm.workers import kept

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    tables = kept("powers")
    if (base, n) not in tables:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        tables[base, n] = np.cumprod(powers, dtype=np.uint64)
    return tables[base, n]


@functools.lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class StretchHashes:
    """Polynomial hashes of ``data[start:end]``, from one pass of prefix sums.

    Equal stretches have equal hashes wherever they stand.
    """

    def __init__(self, data: np.ndarray, seed: int = 1) -> None:
        size = 1 << max(16, len(data).bit_length())  # few sizes, so most texts share their tables
        self._back = _powers(_BACK, size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(seed)[data] * _powers(_STEP, size)[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def all_of_length(self, k: int) -> np.ndarray:
        """The hash of every stretch of ``k`` bytes, by its start."""
        n = len(self._sums) - k
        return mix((self._sums[k:] - self._sums[:n]) * self._back[:n])
