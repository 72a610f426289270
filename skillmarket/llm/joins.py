"""Join helpers for corpus-wide operators: attach group aggregates to rows, and per-text results to documents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, size, xxhash64
from pyspark.sql.types import ArrayType

from skillmarket.llm.batches import sanitize_text
from skillmarket.operators.relational import find_hot_keys_from_counts, salted_join
from skillmarket.sources.scratch import materialize

# Join key for per-text results. The hash distinguishes different texts that share an id.
TEXT_KEY = ("doc_id", "text_hash")

# Broadcast threshold, measured in rows plus array elements. All values are assumed to be fixed-width.
MAX_BROADCAST_VALUES = 2_000_000


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``TEXT_KEY``, the sanitized ``text`` and any ``extra_cols``."""
    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], having: Column, **aggregates: Column
) -> DataFrame:
    """Join each row to its group's ``aggregates``, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never sends a whole group to one task: aggregates are combined map-side, and
    rows with hot keys are salted by ``doc_id``. ``rows`` is read twice and should be materialized.
    ``having`` may also reference ``group_rows``, the group's row count.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups_df = materialize(
        rows.groupBy(*keys)
        .agg(count("*").alias("group_rows"), *agg_exprs)
        .filter(having),
        "groups",
    )
    hot_keys = find_hot_keys_from_counts(groups_df, keys[0], "group_rows")
    return salted_join(
        rows,
        groups_df.drop("group_rows").hint("shuffle_hash"),
        keys,
        "doc_id",
        hot=hot_keys,
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has few enough rows and array elements to broadcast."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    value_count = df.agg(
        F.sum(sum((greatest(size(name), lit(0)) for name in array_cols), lit(1)))
    ).first()[0]
    return (value_count or 0) <= MAX_BROADCAST_VALUES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` is small, else a shuffle hash join to avoid sorting texts."""
    return broadcast(df) if is_broadcastable(df) else df.hint("shuffle_hash")


def join_on_text_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``results_df``, a materialized DataFrame with at most one row per ``TEXT_KEY``.

    Result columns overwrite columns of the same name, and the join is null-safe on ``doc_id``. Texts are hashed
    before the join, so they are only shuffled if they are read downstream.
    """
    value_cols = [name for name in results_df.columns if name not in TEXT_KEY]
    right_id, right_hash, left_hash = (
        f"{name}_{uuid.uuid4().int}" for name in (*TEXT_KEY, "own_hash")
    )
    right_df = with_join_hint(
        results_df.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    left_df = docs.withColumn(left_hash, xxhash64("text")).drop(*value_cols)
    return left_df.join(right_df, join_condition, how).drop(
        right_id, right_hash, left_hash
    )
