"""Near-duplicate document clustering with min-max hashing. Every edge is verified on the full shingle sets.

1. Sketch every text in a single pass. Texts with identical shingle sets are then represented by their lowest id.
2. Assign representatives to LSH buckets and compare each with one candidate: the lowest id it shares a bucket with.
   A cluster of any size therefore costs one comparison per member.
3. A bucket is resolved if all its members are now in one component. Members of the remaining buckets are matched
   exactly on their rarest shingles (``links.merge_similar_components``). Buckets are never capped or expanded into
   all pairs.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by, struct, to_json
from pyspark.sql.types import ArrayType

from skillmarket.llm.batches import make_per_text_udf, with_struct_fields
from skillmarket.llm.joins import (
    TEXT_KEY,
    join_on_text_key,
    select_keyed_texts,
    with_join_hint,
    with_group_aggregates,
)
from skillmarket.llm.links import (
    merge_similar_components,
    verify_candidate_pairs,
    build_components,
    filter_cross_component_keys,
    with_component,
)
from skillmarket.llm.minmax_hash import MinMaxHasher
from skillmarket.schemas import BIGINT, record
from skillmarket.sources.scratch import materialize, working_tables

_SKETCH = record(
    n_shingles=BIGINT, set_hash=BIGINT, set_hash_tail=BIGINT, buckets=ArrayType(BIGINT)
)
_SET = record(shingles=ArrayType(BIGINT))


def _compute_sketches(docs: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return one row per id, with its row count and the sketch of its lowest-hash text."""

    def compute_sketch(text: str) -> tuple:
        shingles = hasher.shingle_set(text)
        return (
            len(shingles),
            *np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64),
            hasher.buckets(shingles),
        )

    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    sketches = texts.select(
        *TEXT_KEY, make_per_text_udf(compute_sketch, _SKETCH)("text").alias("sketch")
    )
    sketches_by_id = sketches.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash"),
        min_by("sketch", "text_hash").alias("sketch"),
        count("*").alias("n_rows"),
    )
    return sketches_by_id.select(*TEXT_KEY, "n_rows", "sketch.*")


def _select_one_row_per_id(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per text key in ``keys``. Only ids with ``n_rows > 1`` are aggregated."""
    unique_keys, duplicate_keys = (
        keys.filter(cond).select(*TEXT_KEY) for cond in ("n_rows = 1", "n_rows > 1")
    )
    rows = join_on_text_key(docs, unique_keys, "left_semi")
    if duplicate_keys.isEmpty():
        return rows
    duplicates = join_on_text_key(docs, duplicate_keys, "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    return rows.union(
        duplicates.groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _pair_with_min_id(df: DataFrame, *keys: str) -> DataFrame:
    """Return rows that share ``keys`` with another row, adding the group's lowest id as ``partner``."""
    return with_group_aggregates(
        df, keys, col("group_rows") > 1, partner=F.min("doc_id")
    )


def _shingle_sets(
    docs: DataFrame, sketches: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Materialize full shingle sets only for the documents in ``sketches``, since sets are as large as the texts."""
    texts = _select_one_row_per_id(
        docs.select("doc_id", "text"),
        materialize(sketches.select(*TEXT_KEY, "n_rows"), "chosen"),
    )
    shingle_udf = make_per_text_udf(lambda text: (hasher.shingle_set(text),), _SET)
    return materialize(
        with_struct_fields(texts, shingle_udf("text"), _SET).drop("text"),
        "shingle-sets",
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, hasher: MinMaxHasher, threshold_pct: int
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that is connected to a lower id."""
    identical = _pair_with_min_id(
        sketches.filter(col("n_shingles") > 0), "set_hash", "set_hash_tail"
    )
    duplicates = materialize(
        identical.filter(col("doc_id") > col("partner")).select("doc_id", "partner"),
        "copies",
    )

    representatives = sketches.join(
        duplicates.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    bucket_members = materialize(_pair_with_min_id(doc_buckets, "bucket"), "members")
    candidates = materialize(
        bucket_members.groupBy("doc_id").agg(F.min("partner").alias("partner")),
        "candidates",
    )
    shingle_sets = _shingle_sets(
        docs, sketches.join(candidates, "doc_id", "left_semi"), hasher
    )
    components = build_components(
        duplicates.union(
            verify_candidate_pairs(
                candidates.filter(col("doc_id") > col("partner")),
                shingle_sets,
                threshold_pct,
            )
        )
    )

    cross_component_members = filter_cross_component_keys(
        with_component(bucket_members, components), "bucket"
    )
    unresolved = materialize(
        cross_component_members.select("doc_id").distinct(), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    return merge_similar_components(
        components,
        shingle_sets.join(with_join_hint(unresolved), "doc_id", "left_semi"),
        threshold_pct,
    )


def _assign_components(
    docs: DataFrame, hasher: MinMaxHasher, threshold_pct: int
) -> DataFrame:
    with working_tables() as keep:
        sketches = materialize(_compute_sketches(docs, hasher), "sketches")
        assignments = with_component(
            sketches, _find_components(docs, sketches, hasher, threshold_pct)
        )
        return keep(
            materialize(
                assignments.select(*TEXT_KEY, "n_rows", "n_shingles", "component_id"),
                "components",
            )
        )


def near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 75, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and a ``kept`` flag marking the representative.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.
    Each connected component is identified by its lowest id. For a lower threshold, use a ``hasher`` with more bands.

    Null texts and texts with no words have an empty shingle set and are never linked. Texts may have any length.
    Rows that share an id are treated as one document; if their texts differ, the one with the lowest hash is used.
    Rows with a null id are ignored. Empty input yields empty output. Only ``doc_id`` and ``text`` are read.
    """
    components = _assign_components(docs, hasher or MinMaxHasher(), threshold_pct)
    is_representative = col("doc_id") == col("component_id")
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Return one unmodified row for each document that ``near_duplicate_groups`` marks as ``kept``."""
    components = _assign_components(docs, hasher or MinMaxHasher(), threshold_pct)
    return _select_one_row_per_id(
        docs, components.filter(col("doc_id") == col("component_id"))
    )
