"""Passage deduplication by hashing lines and paragraphs, recording the offsets of removed spans.

Each text is split into units, which are normalized and hashed. The digests are grouped across the corpus, and only
the earliest occurrence of each is kept. A unit has at least ``min_words`` words and is one of:

- a line that is long enough or, for a shorter line, the block of whole lines starting at it and the one ending at it;
- a window of exactly ``min_words`` words starting at an anchor, a content-defined position selected by winnowing.

Anchors are needed because a passage pasted into the middle of a line changes that line's digest. They are dense
enough that every duplicate of ``passage_words`` words contains a whole unit, regardless of line breaks.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
)
from pyspark.sql.types import ArrayType

from skillmarket.llm.batches import make_per_text_udf, with_struct_fields
from skillmarket.llm.hashing import (
    RollingHash,
    code_points,
    sorted_distinct,
    word_hashes,
)
from skillmarket.llm.joins import (
    TEXT_KEY,
    join_on_text_key,
    select_keyed_texts,
    with_group_aggregates,
)
from skillmarket.llm.text import merge_spans
from skillmarket.llm.winnowing import winnow
from skillmarket.schemas import BIGINT, BOOLEAN, INT, STRING, record
from skillmarket.sources.scratch import drop_materialized, materialize

# Digests are 96 bits, so the probability of any collision among a trillion units is below 1 in 100,000.
_DIGEST = np.dtype([("digest", "<i8"), ("digest_tail", "<i4"), ("unused", "<i4")])
_UNIT = record(
    digest=BIGINT, digest_tail=INT, start=INT, end=INT, first_in_text=BOOLEAN
)
_UNITS = record(**{field.name: ArrayType(field.dataType) for field in _UNIT})
_KEPT = record(kept_text=STRING)


def _unit_word_bounds(
    line_bounds: np.ndarray, anchors: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word index of each unit, sorted by position."""
    n_words = line_bounds[-1]
    line_starts = line_bounds[line_bounds <= n_words - min_words]
    line_ends = line_bounds[line_bounds >= min_words]
    starts = [
        line_starts,
        line_bounds[np.searchsorted(line_bounds, line_ends - min_words, "right") - 1],
        anchors,
    ]
    ends = [
        line_bounds[np.searchsorted(line_bounds, line_starts + min_words)],
        line_ends,
        anchors + min_words,
    ]
    return np.divmod(
        sorted_distinct(np.concatenate(starts) * (n_words + 1) + np.concatenate(ends)),
        n_words + 1,
    )


def _split_into_units(text: str, hasher: RollingHash, passage_words: int) -> tuple:
    """Return the ``_UNITS`` fields for one text. Each unit includes the whitespace after its last word."""
    hashes = word_hashes(text.lower().encode().split())
    if len(hashes) < hasher.k:
        return ([],) * len(_UNITS)
    characters = code_points(text)
    in_word = (characters != 32) & ((characters < 9) | (characters > 13))
    word_starts = np.append(
        np.flatnonzero(in_word & np.append(True, ~in_word[:-1])), len(text)
    ).astype(np.int32)
    line_bounds = np.searchsorted(
        word_starts,
        np.concatenate([[0], np.flatnonzero(characters == 10), [len(text)]]),
    )
    starts, ends = _unit_word_bounds(
        line_bounds, winnow(hasher(hashes), passage_words - hasher.k + 1), hasher.k
    )

    hash_view = memoryview(hashes)
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(hash_view[i:j])
            for i, j in zip(starts.tolist(), ends.tolist())
        ]
    )
    first_in_text = np.zeros(len(starts), bool)
    first_in_text[np.unique(np.frombuffer(digests, "S16"), return_index=True)[1]] = True
    fields = np.frombuffer(digests, _DIGEST)
    return (
        fields["digest"].copy(),
        fields["digest_tail"].copy(),
        word_starts[starts],
        word_starts[ends],
        first_in_text,
    )


def find_duplicate_passages(
    docs: DataFrame, min_words: int = 32, passage_words: int = 50
) -> DataFrame:
    """Return a materialized table of ``TEXT_KEY`` and ``removed_spans`` for each text with passages to remove."""
    if not 1 <= min_words <= passage_words:
        raise ValueError("min_words must lie between 1 and passage_words.")
    hasher = RollingHash(min_words)
    split_udf = make_per_text_udf(
        lambda text: _split_into_units(text, hasher, passage_words), _UNITS
    )
    unit_arrays = with_struct_fields(
        select_keyed_texts(docs).filter(col("doc_id").isNotNull()),
        split_udf("text"),
        _UNITS,
    )
    unit_arrays = materialize(unit_arrays.drop("text"), "units")
    units = unit_arrays.select(*TEXT_KEY, inline(arrays_zip(*_UNITS.names)))

    shared_units = with_group_aggregates(
        units.filter("first_in_text"),
        ["digest", "digest_tail"],
        col("group_rows") > 1,
        keeper=F.min("doc_id"),
    )
    duplicates = (
        shared_units.filter(col("doc_id") > col("keeper"))
        .drop("keeper")
        .unionByName(units.filter("NOT first_in_text"))
    )
    bounds = duplicates.groupBy(*TEXT_KEY).agg(
        *[sort_array(collect_list(c)).alias(c) for c in ("start", "end")]
    )
    spans = merge_spans(col("start"), col("end")).alias("removed_spans")
    removed_spans = materialize(bounds.select(*TEXT_KEY, spans), "removed-spans")
    drop_materialized(unit_arrays)
    return removed_spans


def _remove_spans(text: str, spans: list[dict]) -> tuple[str]:
    kept_spans = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
    )
    return ("".join(text[start:end] for start, end in kept_spans),)


def dedup_passages(
    docs: DataFrame, min_words: int = 32, passage_words: int = 50
) -> DataFrame:
    """Add the deduplicated ``kept_text`` and the ``removed_spans``, as half-open code point ranges in the original.

    Unit comparison ignores case and whitespace. The earliest occurrence, by ``doc_id`` and then position, is kept.
    For a later duplicate of at least ``passage_words`` words, at most ``passage_words - min_words`` words remain at
    each end, and none at an end that falls on a line boundary. Duplicates shorter than ``min_words`` words are kept.

    Null texts are treated as empty, and texts may have any length. Rows that share an id are not deduplicated against
    each other, and duplicate rows get identical results. Rows with a null id cannot be ordered, so they neither have
    passages removed nor cause removals in other rows. Empty input yields empty output. Other columns are preserved,
    except that the output columns overwrite any with the same names.
    """
    with_spans = join_on_text_key(
        docs, find_duplicate_passages(docs, min_words, passage_words)
    )
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_struct_fields(
        with_spans,
        make_per_text_udf(_remove_spans, _KEPT)("text", "removed_spans"),
        _KEPT,
    )
