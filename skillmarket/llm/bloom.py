"""Duplicate candidate detection using two Bloom filters, for hashes seen at least once and at least twice.

Both are blocked Bloom filters: each hash sets four bits in one 64-bit word. An insertion sets a bit in the
twice-seen filter if it is already set in the once-seen filter. Filter pairs can be merged in any order with

    once = once_a | once_b        twice = twice_a | twice_b | (once_a & once_b)

so each task builds its own pair. The filters grow with the corpus, so they are stored as tables of segments rather
than as single in-memory arrays. Partial filters are partitioned by segment and merged within each partition.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from skillmarket.llm.joins import is_broadcastable
from skillmarket.operators.relational import salted_join
from skillmarket.sources.scratch import materialize

# Small enough that a segment only becomes a hot join key if it contains a frequent value.
SEGMENT_WORDS = 1024

_BITS_PER_HASH = 4
_WORD = np.dtype([("slot", "<u2"), ("once", "<i8"), ("twice", "<i8")])


def bit_mask(hash_col: Column) -> Column:
    """Return the mask of bits that a hash sets in its 64-bit filter word."""
    hash_bits, mask = F.hash(hash_col), lit(0)
    for i in range(_BITS_PER_HASH):
        bit_position = shiftright(hash_bits, 6 * i).bitwiseAND(63)
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_position)
        )
    return mask


def _insert_all(
    words: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Insert ``masks`` and return the distinct word indices with their once-seen and twice-seen bits."""
    order = np.argsort(words)
    words, once, twice = words[order], masks[order], np.zeros_like(masks)
    while (duplicate_idx := np.flatnonzero(words[1:] == words[:-1]) + 1).size:
        right_idx = duplicate_idx[
            (duplicate_idx - np.searchsorted(words, words[duplicate_idx])) % 2 == 1
        ]
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        words, once, twice = (
            np.delete(values, right_idx) for values in (words, once, twice)
        )
    return words, once, twice


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build both filters for one partition and yield the packed non-zero words of each segment."""
    input_batches = list(batches)
    if not input_batches:
        return
    words, once, twice = _insert_all(
        *(column.to_numpy() for column in pa.concat_batches(input_batches).columns)
    )
    packed = np.rec.fromarrays([words % SEGMENT_WORDS, once, twice], dtype=_WORD)
    segments, starts = np.unique(words // SEGMENT_WORDS, return_index=True)
    yield pa.record_batch(
        {
            "segment": segments,
            "words": [part.tobytes() for part in np.split(packed, starts[1:])],
        }
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial filters and yield each segment's twice-seen words. The input must be sorted by segment."""
    partials = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for segment, parts in groupby(partials, lambda row: row[0]):
        once, twice = np.zeros((2, SEGMENT_WORDS), np.int64)
        for _, packed in parts:
            part = np.frombuffer(packed, _WORD)
            twice[part["slot"]] |= part["twice"] | (once[part["slot"]] & part["once"])
            once[part["slot"]] |= part["once"]
        yield pa.record_batch({"segment": [segment], "twice": [twice]})


def find_duplicate_candidates(
    df: DataFrame, hash_col: Column, bits_per_row: int = 16
) -> DataFrame:
    """Return the rows of the materialized ``df`` whose 64-bit ``hash_col`` value is in the twice-seen filter.

    There are no false negatives, and the false positive rate is about 1% at 16 bits per row. The filter is broadcast
    and probed during the scan if it is small enough. Otherwise it is shuffle-joined on segment, salted by ``doc_id``.
    """
    n_words = max(1, df.count() * bits_per_row // 64)
    probes_df = df.withColumns(
        {"word": pmod(hash_col, lit(n_words)), "mask": bit_mask(hash_col)}
    )
    partials_df = probes_df.select("word", "mask").mapInArrow(
        _build_partial_filters, "segment bigint, words binary"
    )
    sorted_df = partials_df.repartition("segment").sortWithinPartitions("segment")
    twice_seen_df = materialize(
        sorted_df.mapInArrow(_merge_segments, "segment bigint, twice array<bigint>"),
        "twice-seen",
    )

    keyed_probes_df = probes_df.withColumn("segment", expr(f"word div {SEGMENT_WORDS}"))
    seen_bits = col("twice")[(col("word") % SEGMENT_WORDS).cast("int")].bitwiseAND(
        col("mask")
    )
    if is_broadcastable(twice_seen_df):
        joined_df = keyed_probes_df.join(broadcast(twice_seen_df), "segment")
    else:
        joined_df = salted_join(
            keyed_probes_df, twice_seen_df.hint("shuffle_hash"), "segment", "doc_id"
        )
    return joined_df.filter(seen_bits == col("mask")).select(*df.columns)
