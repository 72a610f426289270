"""Tests for language identification, including GRU gradient checks and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from skillmarket.llm import gru, queries
from skillmarket.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
    detect_language_spans,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

# Synthetic languages: two share an alphabet and differ only in letter order, and the third uses another script.
SYLLABLES = {
    "ab": ["abc", "bca", "cab"],
    "ba": ["cba", "bac", "acb"],
    "el": ["αβ", "γδ"],
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(1, 30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("123", "xx"), ("abc", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.initial_weights(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 5), dtype=np.uint8)
    labels = rng.integers(2, size=5)
    windows[4:, 0] = gru.PADDING

    def loss(perturbed: gru.Weights) -> float:
        return -np.log(
            gru.predict_probabilities(perturbed, windows)[:, labels, range(5)][
                windows != gru.PADDING
            ]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        param, step = getattr(weights, name), 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = loss(weights._replace(**{name: param + step})) - loss(
            weights._replace(**{name: param - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    true_labels = dict(
        zip(documents["doc_id"].to_pylist(), documents["lang"].to_pylist())
    )
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.96
    )


def test_classifies_full_text_and_returns_und_for_text_without_letters(spark, model):
    long_text = f"{generate_language_text('ab', 20_000)} {generate_language_text('ba', 200_000)}"
    texts = [
        generate_language_text("ab", 9),
        generate_language_text("ba", 9).upper(),
        generate_language_text("el", 9),
        long_text,
        None,
        "",
        "12 + 3 🚀",
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 5, 6, 5]),
        "lang_pred",
        "SCORE",
    )
    rows = sorted(
        identify_language(docs, model).collect(), key=lambda row: row.doc_id or 0
    )
    assert [row.lang_pred for row in rows] == ["ab", "ba", "el", "ba", *["und"] * 4]
    assert [row.score for row in rows[4:]] == [0] * 4
    assert_columns_preserved(rows)
    filtered_docs = filter_by_language(docs, model, ["ba"])
    assert filtered_docs.columns == docs.columns and sorted(
        row.doc_id for row in filtered_docs.collect()
    ) == [1, 3]


def test_language_spans_cover_every_character(spark, model):
    first = generate_language_text("el", 50)
    second = generate_language_text("ab", 50)
    rows = detect_language_spans(
        make_documents_df(spark, [None, first + second]), model
    ).collect()
    null_text_spans, mixed_text_spans = (row.lang_spans for row in sorted(rows))
    labels = [
        span.lang for span in mixed_text_spans for _ in range(span.start, span.end)
    ]
    assert null_text_spans == []
    assert (
        np.mean(np.array(labels) == ["el"] * len(first) + ["ab"] * len(second)) > 0.95
    )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(5), steps=80)
    assert retrained_model.languages == model.languages == list(SYLLABLES)
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", ("und", 0)), ("lang = 'el'", ("el", 1))]
)
def test_handles_zero_or_one_training_language(spark, labelled, condition, expected):
    trivial_model = fit_language_model(labelled.filter(condition))
    assert (
        identify_language(make_documents_df(spark, ["abc"]), trivial_model).first()[2:]
        == expected
    )
    assert (
        identify_language(make_documents_df(spark, []), trivial_model).collect() == []
    )
