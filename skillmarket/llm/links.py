"""Exact similarity join and connected components over shingle sets, without comparing pairs within a component.

``sets_df`` is a materialized DataFrame of ``doc_id`` and ``shingles``. ``components_df`` holds the ``component_id`` of
each ``doc_id`` known to be connected to a lower id. ``threshold_pct`` is the minimum Jaccard similarity for an edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    mode,
    row_number,
    size,
    struct,
    when,
)

from skillmarket.llm.joins import with_group_aggregates
from skillmarket.operators.components import connected_components
from skillmarket.operators.relational import find_hot_keys, salted_join
from skillmarket.sources.scratch import materialize

# Number of edges each task contracts in memory before the distributed connected components passes.
LINKS_PER_TASK = 1_000_000


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, threshold_pct: int
) -> Column:
    return (
        overlap.cast("bigint") * (100 + threshold_pct)
        >= (left_size.cast("bigint") + right_size) * threshold_pct
    )


def verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Filter materialized (``doc_id``, ``partner``) pairs to those whose full sets meet the Jaccard threshold."""
    partners_df = sets_df.toDF("partner", "partner_shingles").hint("merge")
    with_partner_df = salted_join(pairs_df, partners_df, "partner", "doc_id")
    joined_df = salted_join(
        with_partner_df,
        sets_df.hint("merge"),
        "doc_id",
        "partner",
        hot=find_hot_keys(pairs_df, "doc_id"),
    )
    overlap = size(array_intersect("shingles", "partner_shingles"))
    is_similar = _meets_jaccard_threshold(
        overlap, size("shingles"), size("partner_shingles"), threshold_pct
    )
    return joined_df.filter(is_similar).select("doc_id", "partner")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one edge from each document to the lowest id in its local component."""
    edge_batches = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_batches:
        return
    ids, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    parents = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    yield pa.record_batch({"doc_id": ids, "partner": ids[parents]})


def build_components(edges_df: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list."""
    materialized_df = materialize(edges_df.toDF("doc_id", "partner"), "confirmed-links")
    partitioned_df = materialized_df.repartitionByRange(
        1 + materialized_df.count() // LINKS_PER_TASK, "partner", "doc_id"
    )
    return connected_components(
        partitioned_df.mapInArrow(_contract_edges, materialized_df.schema)
    ).toDF("doc_id", "component_id")


def with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's ``component_id``, defaulting to its own ``doc_id`` if it is not in ``components_df``."""
    joined_df = rows.join(components_df.hint("shuffle_hash"), "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def filter_cross_component_keys(
    rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` occurs in more than one component, and add the per-key ``aggregates``."""
    bounds = {"lowest": F.min("component_id"), "highest": F.max("component_id")}
    return with_group_aggregates(
        rows, [key], col("lowest") < col("highest"), **bounds, **aggregates
    ).drop(*bounds)


def _build_prefix_index(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    With shingles ordered rarest first, ``rest`` is the suffix length including the current shingle, an upper bound on
    the overlap (Xiao et al., 2008). Sets that share only boilerplate have too many unique shingles and produce no rows.
    """
    shingles_df = sets_df.select(
        "doc_id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_df = with_group_aggregates(
        shingles_df, ["shingle"], col("holders") > 1, holders=count("*")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    ranked_df = shared_df.select(
        "shingle", "doc_id", col("size").cast("bigint"), suffix_length.alias("rest")
    )
    return ranked_df.filter(col("rest") * 100 >= col("size") * threshold_pct)


def _filter_candidate_pairs(pairs_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep the (prefix row, ``mate``) pairs that are in different components and could meet the threshold."""
    candidate = col("mate")
    may_match = _meets_jaccard_threshold(
        least("rest", candidate.rest), col("size"), candidate["size"], threshold_pct
    )
    cross_component_df = pairs_df.filter(
        (col("component_id") != candidate.component_id) & may_match
    )
    ordered_df = cross_component_df.select(
        greatest("doc_id", candidate.doc_id), least("doc_id", candidate.doc_id)
    )
    return materialize(ordered_df.toDF("doc_id", "partner").distinct(), "pairs")


def _candidate_struct() -> Column:
    return struct(
        (col("rest") / col("size")).alias("typical"),
        "doc_id",
        "component_id",
        "size",
        "rest",
    )


def _pair_with_representative(prefixes: DataFrame) -> DataFrame:
    """Pair each row with one representative document for its shingle.

    The representative has the smallest fraction of rarer shingles, like the original in a near-duplicate cluster.
    """
    return filter_cross_component_keys(
        prefixes, "shingle", mate=F.max(_candidate_struct())
    )


def _pair_across_components(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each row that could be the smaller set of a match with the other documents containing its shingle.

    Documents in a shingle's largest component are never joined to each other, so a near-duplicate cluster costs
    only its size times the number of documents outside it.
    """
    cross_component_df = filter_cross_component_keys(
        prefixes, "shingle", largest=mode("component_id", deterministic=True)
    )
    in_largest = col("component_id") == col("largest")
    smaller_df = cross_component_df.filter(
        _meets_jaccard_threshold(col("rest"), col("size"), col("size"), threshold_pct)
    ).withColumn("inside", in_largest)
    join_flags = when(in_largest, lit([False])).otherwise(lit([False, True]))
    candidates_df = cross_component_df.select(
        "shingle",
        _candidate_struct().alias("mate"),
        explode(join_flags).alias("inside"),
    )
    return smaller_df.join(candidates_df.hint("merge"), ["shingle", "inside"])


def merge_similar_components(
    components_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Merge all components that are connected by a pair of similar sets in ``sets_df``."""
    prefixes = materialize(
        with_component(_build_prefix_index(sets_df, threshold_pct), components_df),
        "prefixes",
    )
    for generate_pairs in (
        _pair_with_representative,
        lambda rows: _pair_across_components(rows, threshold_pct),
    ):
        pairs_df = _filter_candidate_pairs(generate_pairs(prefixes), threshold_pct)
        if not pairs_df.isEmpty():
            components_df = build_components(
                components_df.union(
                    verify_candidate_pairs(pairs_df, sets_df, threshold_pct)
                )
            )
            prefixes = with_component(prefixes.drop("component_id"), components_df)
    return components_df
