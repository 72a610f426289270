"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets share the same minimum equals their Jaccard similarity,
and the same holds for the maximum. Keeping both yields two unbiased estimates per permutation. They are sampled
without replacement, so their mean also has lower variance than that of two minima.
"""

import numpy as np

from skillmarket.llm.hashing import RollingHash, sorted_distinct, word_hashes

_SHINGLE_BATCH_SIZE = 1024


class MinMaxHasher:
    """Converts texts to sets of 64-bit shingle hashes, and each set to ``bands`` LSH bucket keys.

    Two sets with Jaccard similarity s share no bucket with probability (1 - s^rows)^bands. With the defaults, this
    false negative rate is 2 in a million at s = 0.75 and 5 in a billion at s = 0.8.
    """

    def __init__(
        self, shingle_words: int = 5, bands: int = 48, rows: int = 5, seed: int = 0
    ):
        if bands % 2:
            raise ValueError(
                "Half of the bands hold minima and half maxima, so their number must be even."
            )
        rng = np.random.default_rng(seed)
        self._shingles = RollingHash(shingle_words)
        # Multiplying by an odd number permutes the 32-bit integers.
        self._permutations = rng.integers(
            2**32, size=(bands * rows // 2, 1), dtype=np.uint32
        ) | np.uint32(1)
        self._band_weights = rng.integers(2**64, size=(bands, rows), dtype=np.uint64)

    def shingle_set(self, text: str) -> np.ndarray:
        """Return the distinct word shingle hashes of ``text`` after ASCII lowercasing.

        A text shorter than the shingle size yields one shingle, and a text with no words yields none.
        """
        return sorted_distinct(
            self._shingles(word_hashes(text.encode().lower().split()))
        ).view(np.int64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of a non-empty set under each permutation, followed by the maxima."""
        values = (shingles >> 32).astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band, or no keys for an empty set.

        No band contains both the minimum and the maximum of the same permutation.
        """
        if not len(shingles):
            return shingles
        banded_signature = self.signature(shingles).reshape(self._band_weights.shape)
        return (banded_signature * self._band_weights).sum(axis=1).view(np.int64)
