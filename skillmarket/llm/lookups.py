"""Join a very large DataFrame with few matches to a lookup table of any size, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, lit, pmod, struct, xxhash64

from skillmarket.llm.bloom import bit_mask
from skillmarket.llm.joins import is_broadcastable
from skillmarket.operators.relational import salted_join
from skillmarket.sources.scratch import materialize

# The Bloom filter is broadcast, so cap its size in 64-bit words. The cap adds false positives, never false negatives.
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 2


def _probe_bloom_filter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add ``found``: whether a blocked Bloom filter of the keys in ``lookup_df`` might contain the row's key."""
    key_hash = xxhash64(key)
    word_index = pmod(
        key_hash, lit(min(1 + lookup_df.count() // _KEYS_PER_WORD, MAX_FILTER_WORDS))
    ).alias("word")
    bloom_df = lookup_df.groupBy(word_index).agg(
        bit_or(bit_mask(key_hash)).alias("bits")
    )
    might_contain = col("bits").bitwiseAND(bit_mask(key_hash)) == bit_mask(key_hash)
    return (
        rows.select("*", word_index)
        .join(broadcast(bloom_df), "word", "left")
        .withColumn("found", might_contain)
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *columns: Column | str,
    always: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to the materialized ``lookup_df`` on ``key``, returning ``columns`` and the matched lookup values.

    Unmatched rows are kept, with null values, only where ``always`` is true. ``columns`` must include ``doc_id``.

    A small lookup table is broadcast. For a larger one, a size-capped Bloom filter is broadcast instead, and only rows
    that pass it are shuffled, with hot keys salted. In both cases ``columns`` are evaluated after filtering.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    flagged_df = rows.withColumn("always", lit(False) if always is None else always)
    entries_df = lookup_df.withColumn("found", lit(True))
    if is_broadcastable(lookup_df):
        return (
            flagged_df.join(broadcast(entries_df), key, "left")
            .filter("found OR always")
            .select(*columns, *value_cols)
        )

    key_hash = xxhash64(key).alias("key_hash")
    filtered_df = _probe_bloom_filter(flagged_df, lookup_df, key).filter(
        "found OR always"
    )
    candidates_df = materialize(
        filtered_df.select(key_hash, key, "always", struct(*columns).alias("row")),
        "hopeful",
    )
    hashed_entries_df = entries_df.select("*", key_hash).hint("shuffle_hash")
    joined_df = salted_join(
        candidates_df, hashed_entries_df, ["key_hash", key], "row.doc_id", "left"
    )
    return joined_df.filter("found OR always").select("row.*", *value_cols)
