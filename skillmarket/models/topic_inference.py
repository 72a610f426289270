"""Vectorized inference of topic mixtures for a batch of documents. This is the part of LDA that runs on executors."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Approximate number of elements per block (documents x words x topics), chosen to fit in a core's cache.
BLOCK_CELLS = 80_000

# A document's mixture has converged once the mean absolute change of its entries is at most this value.
TOLERANCE = 1e-3

# Stop iterating on a block once this fraction of its documents has converged.
_CONVERGED_SHARE = 0.3

_EPSILON = 1e-100


def dirichlet_expectation(concentrations: np.ndarray, axis: int = -1) -> np.ndarray:
    """Return E[log X] for Dirichlet distributions whose parameters lie along ``axis``."""
    return _digamma(concentrations) - _digamma(concentrations.sum(axis, keepdims=True))


class BagOfWordsBatch:
    """A batch of documents as word indices and counts. ``filled`` indexes the non-empty ones, longest first.

    The ``word_weights`` matrix passed to its methods has one row per word and one column per topic.
    """

    def __init__(self, words: pa.ListArray, counts: pa.ListArray):
        self.lengths = words.value_lengths().to_numpy().astype(np.intp)
        self.offsets = self.lengths.cumsum() - self.lengths
        self.words = words.flatten().to_numpy().astype(np.intp)
        self.counts = counts.flatten().to_numpy().astype(float)
        self.filled = np.argsort(-self.lengths, kind="stable")[
            : np.count_nonzero(self.lengths)
        ]

    def mixtures(
        self, word_weights: np.ndarray, prior: np.ndarray, initial_gamma: np.ndarray
    ) -> np.ndarray:
        """Infer each document's Dirichlet parameters over topics, iterating from ``initial_gamma`` to convergence.

        A few documents need many times more iterations than the rest, so each block stops once some of its documents
        have converged. The remainder are regrouped with those of other blocks for the next pass.
        """
        gamma = np.tile(initial_gamma, (len(self.lengths), 1))
        pending = self.filled
        while len(pending):
            unconverged = []
            for docs, words, counts in self._blocks(pending, len(prior)):
                gamma[docs], active = _update_block_mixtures(
                    gamma[docs], word_weights.take(words, axis=0), counts, prior
                )
                unconverged.append(docs[active])
            pending = np.concatenate(unconverged)
        return gamma

    def expected_counts(
        self, word_weights: np.ndarray, doc_topics: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        """Return expected word-topic counts given ``doc_topics`` weights, counting each document ``repeats`` times."""
        sums = np.zeros_like(word_weights, order="F")
        for docs, words, counts in self._blocks(self.filled, doc_topics.shape[1]):
            ratios = (
                _word_ratios(word_weights.take(words, axis=0), counts, doc_topics[docs])
                * repeats[docs, None]
            )
            for topic, topic_weights in enumerate(doc_topics[docs].T):
                np.add.at(
                    sums[:, topic],
                    words.ravel(),
                    (ratios * topic_weights[:, None]).ravel(),
                )
        return sums * word_weights

    def _blocks(
        self, pending: np.ndarray, num_topics: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of ``pending`` documents with one row of words and counts each. Padding has a count of 0."""
        while len(pending):
            positions = np.arange(self.lengths[pending[0]])
            docs, pending = np.split(
                pending, [max(BLOCK_CELLS // (len(positions) * num_topics), 1)]
            )
            mask = positions < self.lengths[docs, None]
            flat_indices = (self.offsets[docs, None] + positions) * mask
            yield docs, self.words[flat_indices], self.counts[flat_indices] * mask


def _update_block_mixtures(
    gamma: np.ndarray, word_weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's updated mixtures, each frozen at convergence, and a mask of the unconverged documents."""
    final_gamma = np.empty_like(gamma)
    active = np.ones(len(gamma), bool)
    remaining = _CONVERGED_SHARE * len(gamma)
    while remaining > 0:
        doc_topics = np.exp(_digamma(gamma))
        new_gamma = (
            _word_ratios(word_weights, counts, doc_topics)[:, None, :] @ word_weights
        )[:, 0]
        new_gamma *= doc_topics
        new_gamma += prior
        change = np.einsum("tk->t", np.abs(new_gamma - gamma))
        (converged,), gamma = (
            active & ~(change > TOLERANCE * len(prior))
        ).nonzero(), new_gamma
        if len(converged):
            final_gamma[converged], active[converged] = new_gamma[converged], False
            remaining -= len(converged)
    return np.where(active[:, None], gamma, final_gamma), active


def _word_ratios(
    word_weights: np.ndarray, counts: np.ndarray, doc_topics: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its likelihood under the document's topic weights."""
    likelihoods = (word_weights @ doc_topics[:, :, None])[:, :, 0]
    likelihoods += _EPSILON
    return np.divide(counts, likelihoods, out=likelihoods)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma as its series at ``x + 6`` minus the reciprocals of ``x`` to ``x + 5`` as one fraction."""
    x_plus_5, shifted = x + 5, x + 5.5
    product = x * x_plus_5
    reciprocals = _polynomial(product, 3, 20)
    reciprocals += 24
    reciprocals *= x + x_plus_5
    reciprocals /= _polynomial(product, 1, 10, 24)
    series = _polynomial(
        1 / (shifted * shifted), -127 / 30720, 31 / 8064, -7 / 960, 1 / 24
    )
    series += np.log(shifted)
    series -= reciprocals
    return series


def _polynomial(
    x: np.ndarray, leading_coefficient: float, *coefficients: float
) -> np.ndarray:
    """Evaluate a polynomial with no constant term by Horner's method, allocating a single array."""
    value = leading_coefficient * x
    for coefficient in coefficients:
        value += coefficient
        value *= x
    return value


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
