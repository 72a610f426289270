"""Near-duplicate detection for descriptions, using the Jaccard similarity of three-word shingles.

MinHash LSH banding generates candidate pairs, which are then verified exactly. Buckets that are oversized
due to shared boilerplate skip all-pairs expansion. Their texts go through a prefix filter instead (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), which has no false negatives.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from skillmarket.functions.text import words
from skillmarket.operators.relational import (
    salted_join,
    get_shuffle_partitions,
    get_top_n_per_group,
)
from skillmarket.operators.tagging import deduplicate_descriptions
from skillmarket.sources.scratch import materialize

SHINGLE_WORDS = 3

# Probability that a pair exactly at the threshold shares no bucket. It falls steeply above the threshold.
MISS_RATE = 0.005

# Probability that such a pair collides in a given band. Lower values mean fewer false positives but more hashing.
BAND_HIT_RATE = 0.17

MAX_PAIRED_BUCKET = 16

_TEXTS_PER_BLOCK = 1000
_EPSILON = 1e-9


def find_near_duplicate_descriptions(
    postings: DataFrame,
    threshold: float = 0.8,
    max_bucket_size: int = MAX_PAIRED_BUCKET,
) -> DataFrame:
    """Return pairs of distinct descriptions whose exact Jaccard ``similarity`` is at least ``threshold``.

    ``seq_a`` and ``seq_b`` are the lowest ``ingest_seq`` of each text, with ``seq_a < seq_b``.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    texts = (
        deduplicate_descriptions(postings)
        .select(col("ingest_seq").alias("seq"), words("description").alias("words"))
        .select("seq", _shingles("words").alias("shingles"))
    )
    texts = materialize(
        texts.withColumn("buckets", _compute_band_keys(col("shingles"), threshold)),
        "shingles",
    )
    bucket_members = texts.select("seq", explode("buckets").alias("bucket"))

    # Keeping one member beyond the limit is enough to detect an oversized bucket.
    buckets = (
        get_top_n_per_group(bucket_members, ["bucket"], max_bucket_size + 1, "seq")
        .groupBy("bucket")
        .agg(collect_list("seq").alias("seqs"))
        .filter(size("seqs") > 1)
    )
    buckets = materialize(buckets, "buckets")
    oversized_buckets = buckets.filter(size("seqs") > max_bucket_size).select("bucket")
    candidates = (
        buckets.filter(size("seqs") <= max_bucket_size)
        .select(explode("seqs").alias("seq_a"), "seqs")
        .select("seq_a", explode("seqs").alias("seq_b"))
        .filter(col("seq_a") < col("seq_b"))
    )
    if not oversized_buckets.isEmpty():
        fallback_seqs = salted_join(
            bucket_members, oversized_buckets, "bucket", "seq"
        ).select("seq")
        candidates = candidates.union(
            _find_prefix_candidates(
                texts.join(fallback_seqs, "seq", "left_semi"), threshold
            )
        )
    return _with_similarity(candidates.distinct(), texts).filter(
        col("similarity") >= threshold
    )


def _shingles(tokens: str) -> Column:
    """Return the distinct 64-bit hashes of all ``SHINGLE_WORDS``-word shingles. Shorter texts have none."""
    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (SHINGLE_WORDS - 1), lit(0))
    )
    return array_distinct(
        transform(
            start_tokens,
            lambda _, pos: xxhash64(
                *[get(tokens, pos + i) for i in range(SHINGLE_WORDS)]
            ),
        )
    )


def _compute_band_keys(shingles: Column, threshold: float) -> Column:
    """Return one LSH bucket key per MinHash band, or an empty array for an empty shingle set."""
    rows_per_band = max(1, min(32, int(math.log(BAND_HIT_RATE, threshold) + 0.5)))
    num_bands = math.ceil(math.log(MISS_RATE, 1 - threshold**rows_per_band))
    permutations, weights = np.random.default_rng(0).integers(
        0, 2**64, (2, num_bands, rows_per_band), np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def band_keys(shingle_sets: pa.Array) -> pa.Array:
        sizes = shingle_sets.value_lengths().fill_null(0).to_numpy()
        hashes = shingle_sets.flatten().to_numpy().view(np.uint64)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        keys = np.zeros((len(starts), num_bands), np.uint64)
        for band, row in np.ndindex(num_bands, rows_per_band):
            keys[:, band] += (
                np.minimum.reduceat(hashes * permutations[band, row], starts)
                * weights[band, row]
            )
        offsets = np.append(0, np.cumsum(sizes > 0) * num_bands)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), keys.ravel().view(np.int64)
        )

    return band_keys(shingles)


def _find_prefix_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of ``texts`` that share one of their rarest shingles, a superset of all similar pairs.

    Boilerplate shingles are the most frequent, so they only produce candidates for texts that are mostly boilerplate.
    """
    shingles = texts.select(
        "seq", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shingles = materialize(shingles, "crowd-shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("seq").orderBy(
        desc("holders"), desc("shingle")
    )
    num_partitions = get_shuffle_partitions(texts)
    # ``reach`` is an upper bound on the overlap with another text when this is the rarest shingle they share.
    prefixes = (
        salted_join(shingles, shared_shingles, "shingle", "seq")
        .withColumn("reach", row_number().over(frequency_window))
        .filter(col("reach") >= threshold * col("size") - _EPSILON)
        .withColumn(
            "blocks",
            least(ceil(col("holders") / _TEXTS_PER_BLOCK), lit(num_partitions)).cast(
                "int"
            ),
        )
    )
    prefixes = materialize(prefixes, "crowd-prefixes")

    overlap_ratio = threshold / (1 + threshold)
    text_info = struct("size", "seq", "reach")
    larger = prefixes.select(
        "shingle",
        pmod(F.hash("seq"), "blocks").alias("block"),
        text_info.alias("larger"),
    )
    smaller = prefixes.filter(
        col("reach") >= 2 * overlap_ratio * col("size") - _EPSILON
    ).select(
        "shingle",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        text_info.alias("smaller"),
    )
    min_overlap = overlap_ratio * (col("larger.size") + col("smaller.size")) - _EPSILON
    return (
        larger.repartition(num_partitions, "shingle", "block")
        .join(
            smaller.repartition(num_partitions, "shingle", "block"),
            ["shingle", "block"],
        )
        .filter(
            (col("smaller") < col("larger"))
            & (least("smaller.reach", "larger.reach") >= min_overlap)
        )
        .select(
            least("smaller.seq", "larger.seq"), greatest("smaller.seq", "larger.seq")
        )
    )


def _with_similarity(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    shingle_sets = texts.select("seq", "shingles")
    overlap = size(array_intersect("a", "b"))
    return (
        pairs.join(shingle_sets.toDF("seq_a", "a"), "seq_a")
        .join(shingle_sets.toDF("seq_b", "b"), "seq_b")
        .select(
            "seq_a",
            "seq_b",
            (overlap / (size("a") + size("b") - overlap)).alias("similarity"),
        )
    )
