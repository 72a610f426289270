"""Latent Dirichlet allocation for large collections of short documents.

MLlib runs inference one document at a time, so overhead dominates the runtime on short documents. Here each task
runs inference on whole Arrow batches, and Spark sums the sufficient statistics. Updates and random draws match
MLlib's online optimizer, so both produce the same topics for a given seed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from skillmarket.models.topic_inference import BagOfWordsBatch, dirichlet_expectation

# Shape of the gamma distribution (mean 1) used to initialize topic mixtures.
_START_SHAPE = 100.0

# The seed that a fitted MLlib model uses to initialize every document's topic mixture.
_ASSIGNMENT_SEED = 1_421_925_485


class TopicModel(NamedTuple):
    """A fitted LDA model: word-by-topic ``weights``, the document-topic ``prior`` and the initial mixture ``start``."""

    weights: np.ndarray
    prior: np.ndarray
    start: np.ndarray

    def top_words(self, n: int) -> list[list[int]]:
        """Return the indices of each topic's ``n`` highest-weighted words."""
        return np.argsort(-self.weights, axis=0, kind="stable")[:n].T.tolist()

    def strongest_topic(self, features_col: str) -> Column:
        """Return the dominant topic of a sparse word-count vector, or null if the vector is empty."""
        affinities = _topic_word_affinities(self.weights)
        prior = self.prior
        initial_mixture = self.start

        @arrow_udf("int")
        def predict_topic(words: pa.Array, counts: pa.Array) -> pa.Array:
            bags = BagOfWordsBatch(words, counts)
            return pa.array(
                bags.mixtures(affinities, prior, initial_mixture).argmax(1),
                pa.int32(),
                mask=bags.lengths == 0,
            )

        return predict_topic(*_words_and_counts(features_col))


class BatchedLDA(LDA):
    """``LDA`` using online variational Bayes on sparse word-count vectors. ``fit`` returns a ``TopicModel``."""

    def _fit(self, dataset: DataFrame) -> TopicModel:
        spark = dataset.sparkSession
        num_topics = self.getK()
        sample_rate = self.getSubsamplingRate()
        # With maxIter=0, MLlib only validates parameters and initializes topics; one row gives it the vocabulary size.
        initial_model = LDA._fit(self.copy({self.maxIter: 0}), dataset.limit(1))
        weights = initial_model.topicsMatrix().toArray()
        prior = initial_model.estimatedDocConcentration().toArray()
        smoothing = (
            self.getTopicConcentration()
            if self.isSet(self.topicConcentration)
            else 1 / num_topics
        )
        rng = spark._jvm.java.util.Random(self.getSeed())
        rng.nextLong()

        id_cols = monotonically_increasing_id().alias(
            "text"
        ), spark_partition_id().alias("part")
        docs = dataset.select(
            *id_cols, *_words_and_counts(self.getFeaturesCol())
        ).persist()
        try:
            doc_count, max_partition_id = docs.agg(count("*"), F.max("part")).first()
            scale = doc_count / np.ceil(sample_rate * doc_count)
            for iteration in range(1, self.getMaxIter() + 1):
                minibatch, seed = (
                    docs.sample(True, sample_rate, rng.nextLong()),
                    rng.nextLong(),
                )
                initial_mixtures = np.array(
                    [
                        _random_mixture(spark, num_topics, seed + i)
                        for i in range(max_partition_id + 1)
                    ]
                )
                word_counts, log_shares, nonempty_count = _compute_sufficient_stats(
                    minibatch, weights, prior, initial_mixtures
                )
                if not nonempty_count:
                    continue
                learning_rate = (
                    self.getLearningOffset() + iteration
                ) ** -self.getLearningDecay()
                weights = (1 - learning_rate) * weights + learning_rate * (
                    scale * word_counts + smoothing
                )
                if self.getOptimizeDocConcentration():
                    prior = _update_prior(
                        prior, log_shares / nonempty_count, learning_rate
                    )
        finally:
            docs.unpersist()
        return TopicModel(
            weights, prior, _random_mixture(spark, num_topics, _ASSIGNMENT_SEED)
        )


def _topic_word_affinities(weights: np.ndarray) -> np.ndarray:
    return np.exp(dirichlet_expectation(weights, 0), order="C")


def _words_and_counts(features_col: str) -> tuple[Column, Column]:
    vector = unwrap_udt(col(features_col))
    return vector["indices"].alias("words"), vector["values"].cast(
        "array<float>"
    ).alias("counts")


def _random_mixture(spark: SparkSession, num_topics: int, seed: int) -> np.ndarray:
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.array([seed % 2**64], ">u8").view(">i4").tolist()
    distributions = spark._jvm.breeze.stats.distributions
    rand_basis = distributions.RandBasis(
        spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed_ints)
    )
    gamma = distributions.Gamma(_START_SHAPE, 1 / _START_SHAPE, rand_basis)
    return np.array(gamma.sample(num_topics).mkString(" ").split(), float)


def _compute_sufficient_stats(
    docs: DataFrame,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_mixtures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the expected word-topic counts, log topic shares and document count, summed over non-empty documents."""
    affinities = _topic_word_affinities(weights)
    shape = (len(weights) + 2, len(prior))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            # Sampling is with replacement, so deduplicate to run inference once per document.
            _, first_indices, sample_counts = np.unique(
                batch["text"].to_numpy(), return_index=True, return_counts=True
            )
            bags = BagOfWordsBatch(
                batch["words"].take(first_indices), batch["counts"].take(first_indices)
            )
            sample_counts[bags.lengths == 0] = 0
            log_shares = dirichlet_expectation(
                bags.mixtures(
                    affinities, prior, initial_mixtures[batch["part"][0].as_py()]
                )
            )
            sums[:-2] += bags.expected_counts(
                affinities, np.exp(log_shares), sample_counts
            )
            sums[-2] += (log_shares * sample_counts[:, None]).sum(0)
            sums[-1] += sample_counts.sum()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": sums.flat[nonzero_indices]}
        )

    cell_sums = (
        docs.mapInArrow(aggregate_partition, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return totals[:-2], totals[-2], totals[-1, 0]


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, provided all components stay positive."""
    gradient = mean_log_shares - dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _trigamma(x: np.ndarray) -> np.ndarray:
    series = np.polyval(
        [-1 / 30, 0, 1 / 42, 0, -1 / 30, 0, 1 / 6, 1 / 2, 1, 0], 1 / (x + 12)
    )
    return series + sum(1 / (x + shift) ** 2 for shift in range(12))
