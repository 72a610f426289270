"""Language identification with a byte-level bidirectional GRU, averaging per-byte probabilities over each text.

Texts are split into consecutive windows of ``WINDOW`` bytes, so thousands of windows can be batched together
regardless of text length. Inference is a single pass over the documents with no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from skillmarket.llm import gru
from skillmarket.llm.batches import (
    lengths_to_offsets,
    make_per_text_udf,
    make_batch_text_udf,
    sanitize_text,
    with_struct_fields,
)
from skillmarket.schemas import DOUBLE, INT, STRING, record

UNDETERMINED = "und"
WINDOW = 64

PREDICTION = record(lang_pred=STRING, score=DOUBLE)
LANGUAGE_SPANS = record(lang_spans=ArrayType(record(lang=STRING, start=INT, end=INT)))

# Windows per batch, chosen so the arrays for one time step fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 768
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.05


class LanguageModel(NamedTuple):
    """Trained GRU weights and the language label of each output class."""

    languages: list[str]
    weights: gru.Weights


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased bytes as a padded (position, window) array, and the window count per text."""
    encoded = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    counts = [max(1, -(-len(text) // WINDOW)) for text in encoded]
    padded = b"".join(
        text.ljust(count * WINDOW, bytes([gru.PADDING]))
        for text, count in zip(encoded, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T, np.array(counts)


def _blocks(windows: np.ndarray) -> list[np.ndarray]:
    return [
        windows[:, i : i + _INFERENCE_BATCH_SIZE]
        for i in range(0, windows.shape[1], _INFERENCE_BATCH_SIZE)
    ]


def _sample_excerpts(
    labelled_df: DataFrame, max_per_language: int, max_texts: int, excerpt_chars: int
) -> pa.Table:
    """Sample excerpts of labelled texts. Texts and excerpt offsets are chosen by hash, so the sample is deterministic.

    Each language is hashed into ``max_per_language`` buckets with one text kept per bucket, which spreads even the
    most common language across all tasks.
    """
    texts_df = labelled_df.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    hashed_df = texts_df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    start = 1 + pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1)))
    excerpts_df = hashed_df.withColumn(
        "text", substring("text", start.cast("int"), excerpt_chars)
    )
    buckets = excerpts_df.groupBy(
        "lang", pmod(F.hash("draw"), lit(max_per_language)).alias("slot")
    )
    sampled_df = buckets.agg(min_by("text", "draw").alias("text"))
    return (
        sampled_df.orderBy("slot", "lang")
        .limit(max_texts)
        .select("lang", "text")
        .toArrow()
    )


def fit_language_model(
    labelled_df: DataFrame,
    max_per_language: int = 1000,
    max_texts: int = 20_000,
    excerpt_chars: int = 1024,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a bounded sample of ``text`` and ``lang``, weighting all languages equally.

    The sample has at most ``max_per_language`` texts per language and ``max_texts`` in total, each cut to
    ``excerpt_chars`` characters from an arbitrary offset. Rows with a null language or no letters are ignored. If no
    rows remain, the model has no languages. By default, ``units`` (hidden units per direction, which drives inference
    cost) and the number of training ``steps`` scale with the number of languages.
    """
    sample = _sample_excerpts(labelled_df, max_per_language, max_texts, excerpt_chars)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    units = units or 4 * math.ceil(math.sqrt(max(len(languages), 4)))
    model = LanguageModel(
        languages.tolist(), gru.initial_weights(units, len(languages), rng)
    )
    if len(languages) < 2:
        return model

    order = np.argsort(labels, kind="stable")
    windows, counts = _to_byte_windows(sample["text"].combine_chunks().take(order))
    class_offsets = lengths_to_offsets(np.bincount(np.repeat(labels[order], counts)))

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        classes = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        return (
            windows[
                :, rng.integers(class_offsets[classes], class_offsets[classes + 1])
            ],
            classes,
        )

    gru.train(
        model.weights, next_batch, steps or 60 * max(len(languages), 4), _LEARNING_RATE
    )
    return model


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    windows, counts = _to_byte_windows(texts)
    window_scores = np.hstack(
        [
            gru.predict_probabilities(model.weights, batch).sum(axis=0)
            for batch in _blocks(windows)
        ]
    )
    text_scores = np.add.reduceat(
        window_scores.astype(np.float64), lengths_to_offsets(counts)[:-1], axis=1
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    score = np.divide(
        text_scores.max(axis=0),
        text_scores.sum(axis=0),
        out=np.zeros(len(texts)),
        where=has_letter,
    )
    return (
        np.where(
            has_letter,
            np.array(model.languages, object)[text_scores.argmax(axis=0)],
            UNDETERMINED,
        ),
        score,
    )


def _prediction_column(model: LanguageModel):
    return make_batch_text_udf(lambda texts: _predict(model, texts), PREDICTION)("text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and ``score``, its mean probability.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Only ``text`` is read, so null ids and duplicate rows
    pass through, and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _prediction_column(model), PREDICTION)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows that ``identify_language`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages, which drops only texts with
    no letters or a low-confidence prediction.
    """
    allowed_langs = model.languages if languages is None else languages
    scored_df = docs.select(
        struct("*").alias("row"), _prediction_column(model).alias("found")
    )
    return scored_df.filter(
        col("found.lang_pred").isin(allowed_langs) & (col("found.score") >= min_score)
    ).select("row.*")


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, which segments mixed-language text into character spans with the same predicted language.

    Offsets are in code points, and ``end`` is exclusive. A null or empty text has no spans.
    """

    def detect_spans(text: str) -> tuple[list[tuple[str, int, int]]]:
        if not text or not model.languages:
            return ([],)
        windows, _ = _to_byte_windows(pa.array([text]))
        byte_labels = np.hstack(
            [
                gru.predict_probabilities(model.weights, batch).argmax(axis=1)
                for batch in _blocks(windows)
            ]
        )
        is_char_start = (windows != gru.PADDING) & (windows & 0xC0 != 0x80)
        labels = byte_labels.T[is_char_start.T]
        boundaries = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        return (
            [
                (model.languages[labels[start]], start, end)
                for start, end in zip(boundaries, boundaries[1:])
            ],
        )

    return with_struct_fields(
        docs, make_per_text_udf(detect_spans, LANGUAGE_SPANS)("text"), LANGUAGE_SPANS
    )
