"""Main content extraction from HTML using maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability p that a token with given features belongs to the article. A word
scores p and a tag scores ``-TAG_COST * (1 - p)``, so prose is rewarded and markup is penalized more the less it
resembles article markup. A single linear scan finds the contiguous token span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, length, split
from pyspark.sql.pandas.types import to_arrow_schema

from skillmarket.llm.batches import (
    slice_by_bytes,
    make_per_text_udf,
    sanitize_text,
    with_struct_fields,
)
from skillmarket.llm.html_layout import INSIDE, OUTSIDE, UNMARKED, parse_page
from skillmarket.llm.html_tokens import INLINE, Token
from skillmarket.schemas import BIGINT, BOOLEAN, STRING, record

TAG_COST = 3.25

EXTRACTED = record(text=STRING)

# Block elements used in article bodies. All other blocks share the feature value "layout".
_PROSE_BLOCKS = frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)
# Smoothing pseudocount: the weight of the prior, in labelled tokens.
_PRIOR_TOKENS = 20
_COUNTS = record(
    is_word=BOOLEAN,
    element=STRING,
    zone=STRING,
    furniture=BOOLEAN,
    content=BIGINT,
    total=BIGINT,
)


class Feature(NamedTuple):
    """Categorical features of a token. There are a few hundred possible combinations."""

    is_word: bool
    element: str
    zone: str
    furniture: bool

    def prior(self) -> float:
        """Return the prior probability that the token belongs to the article."""
        if self.zone == INSIDE:
            return 0.99
        if self.zone == OUTSIDE:
            return 0.01
        return (
            0.3
            if self.furniture
            or self.element == "a"
            or (self.element == "layout" and not self.is_word)
            else 0.9
        )


def _extract_features(tokens: list[Token], zones: Iterable[str]) -> Iterator[Feature]:
    for token, zone in zip(tokens, zones):
        name = token.tag or ("a" if token.context.link else token.context.block)
        element = (
            name
            if name in _PROSE_BLOCKS or name == "a"
            else "inline" if name in INLINE else "layout"
        )
        yield Feature(not token.tag, element, zone, token.context.furniture)


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the earliest, shortest slice with the maximum sum, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages with exactly one ``<article>``, labelled with its ``start`` and ``end`` offsets in ``html``."""
    split_df = pages.select(sanitize_text("html").alias("html")).withColumn(
        "parts", split("html", r"(?i)<(?=/?article\b)")
    )
    start = length(get("parts", 0)) + 1
    end = start + length(get("parts", 1))
    return split_df.where(F.size("parts") == 3).select(
        "html", start.alias("start"), end.alias("end")
    )


def fit_content_model(labelled_df: DataFrame) -> dict[tuple, float]:
    """Estimate, for each ``Feature``, the probability that a token lies between ``start`` and ``end``.

    Each page is also counted as ``UNMARKED``, so the model generalizes to pages without a content marker.
    Rows containing nulls are skipped. With empty input, scoring falls back to the priors.
    """
    schema = to_arrow_schema(_COUNTS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_counts = Counter()
        content = Counter()
        total = Counter()
        for page in (
            page
            for b in batches
            for rows in slice_by_bytes(b["html"])
            for page in b[rows].to_pylist()
        ):
            tokens, sizes, zones = parse_page(page["html"])
            for token, size, feature in zip(
                tokens, sizes, _extract_features(tokens, zones)
            ):
                label_counts[
                    feature, page["start"] <= token.offset < page["end"]
                ] += size
        for (feature, in_article), n in label_counts.items():
            for variant in (feature, feature._replace(zone=UNMARKED)):
                total[variant] += n
                content[variant] += n * in_article
        rows = [
            feature._asdict() | {"content": content[feature], "total": n}
            for feature, n in total.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    counts_df = (
        labelled_df.select("html", "start", "end")
        .dropna()
        .mapInArrow(count_features, _COUNTS)
    )
    return {
        tuple(feature): (content + _PRIOR_TOKENS * Feature(*feature).prior())
        / (total + _PRIOR_TOKENS)
        for *feature, content, total in counts_df.groupBy(*Feature._fields)
        .sum("content", "total")
        .collect()
    }


def _extract_page_text(html: str, model: dict[tuple, float]) -> tuple[str]:
    tokens, sizes, zones = parse_page(html)

    def score_token(feature: Feature, size: int) -> float:
        probability = model.get(feature) or feature.prior()
        return size * (probability if feature.is_word else TAG_COST * (probability - 1))

    article = tokens[
        max_sum_subarray(map(score_token, _extract_features(tokens, zones), sizes))
    ]
    fragments = (
        " " if t.tag and t.tag not in INLINE else "" if t.context.furniture else t.text
        for t in article
    )
    return (" ".join("".join(fragments).split()),)


def extract_main_text(pages: DataFrame, model: dict[tuple, float]) -> DataFrame:
    """Add ``text``, the highest-scoring span of each page's ``html``, with single spaces between words and blocks.

    Words marked up as boilerplate, such as an advert or a form in the middle of the article, score zero and are
    omitted. Ties go to the first span. Null, empty and boilerplate-only pages produce an empty string, and the HTML
    may be malformed and of any length. Only ``html`` is read, so null ids and duplicate rows pass through, and
    empty input gives empty output. An existing ``text`` column is overwritten.
    """
    return with_struct_fields(
        pages,
        make_per_text_udf(lambda html: _extract_page_text(html, model), EXTRACTED)(
            "html"
        ),
        EXTRACTED,
    )
