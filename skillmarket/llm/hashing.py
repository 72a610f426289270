"""Word hashes and rolling k-gram hashes. All arithmetic wraps around at 64 bits."""

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``numpy.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class RollingHash:
    """Polynomial rolling hash over all k-grams, each computed as the difference of two prefix sums.

    Input shorter than ``k`` produces a single hash, and empty input produces none.
    """

    def __init__(self, k: int):
        self.k = k
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        n = len(symbols)
        k = max(1, min(self.k, n))
        if n > len(self._powers):
            self._powers = np.cumprod(np.full(n, _BASE, np.uint64))
            self._inverse_powers = np.cumprod(np.full(n, _INVERSE_BASE, np.uint64))
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            (symbols + np.uint64(1)) * self._inverse_powers[:n], out=prefix_sums[1:]
        )
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * self._powers[k - 1 : n]
        return (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER
