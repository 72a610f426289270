"""Tests comparing batched LDA inference with MLlib's per-document inference."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel

from skillmarket.models.lda import BatchedLDA
from skillmarket.models.topics import description_topics
from skillmarket.session import session_settings
from tests.support import postings

WORDS = [f"wort{number}" for number in range(60)]


def generate_tokenized_texts(count: int) -> list[list[str]]:
    """Generate tokenized documents of widely varying length, some empty, from four overlapping topics."""
    rng = random.Random(0)
    return [
        rng.choices(WORDS[n % 4 * 12 :][:20], k=rng.choice([0, 1, 5, 20, 300]))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("seed", "rate", "batch_rows"), [(0, 1.0, 10_000), (7, 0.5, 17)]
)
def test_batched_lda_matches_mllib(spark, seed, rate, batch_rows):
    rows = spark.sparkContext.parallelize(
        [(text,) for text in generate_tokenized_texts(600)], 3
    )
    documents = spark.createDataFrame(rows, "words array<string>")
    vectors = CountVectorizerModel.from_vocabulary(
        WORDS, "words", "features"
    ).transform(documents)
    params = {
        "k": 4,
        "maxIter": 4,
        "subsamplingRate": rate,
        "learningOffset": 1.0,
        "seed": seed,
    }
    expected = LDA(**params).fit(vectors)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        model = BatchedLDA(**params).fit(vectors)
        predictions = (
            expected.transform(vectors)
            .select("topicDistribution", model.strongest_topic("features"))
            .collect()
        )
    assert model.weights == pytest.approx(expected.topicsMatrix().toArray(), rel=1e-5)
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-5
    )
    assert model.top_words(5) == [
        row.termIndices for row in expected.describeTopics(5).collect()
    ]
    assert all(
        topic == (np.argmax(probs.values) if probs.numNonzeros() else None)
        for probs, topic in predictions
    )


def test_description_topics_avoids_per_document_inference(spark, monkeypatch):
    max_iters, original_fit = [], LDA._fit

    def fit_spy(estimator, dataset):
        max_iters.append(estimator.getMaxIter())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(LDA, "_fit", fit_spy)
    descriptions = sorted({" ".join(text) for text in generate_tokenized_texts(200)})
    raw = postings(spark, *[{"description": text} for text in descriptions])
    topics = description_topics(
        raw, topics=4, passes=2, text_share_range=(0, 1)
    ).collect()
    assert (
        sum(row.texts for row in topics if row.topic is not None)
        == len(descriptions) - 1
    )
    assert not any(max_iters)
