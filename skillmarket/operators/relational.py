"""Relational operators that keep partitions balanced under heavy key skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skillmarket.schemas import BIGINT, record
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import create_literal_df

MAX_BROADCAST_ROWS = 200_000

# A key is hot if it is among the MAX_HOT_KEYS most frequent and has at least MIN_HOT_ROWS rows. Adaptive query
# execution handles milder skew.
MAX_HOT_KEYS = 500
MIN_HOT_ROWS = 10_000

_ID_BUCKETS = 16_384


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the partition count to use for stages whose workload is much larger than their input."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def deduplicate_keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the first row by ``order`` and adding per-group ``extra_aggs``.

    Using an aggregation combines duplicates before the shuffle and lets Spark prune unused columns.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    agg_exprs = [
        min_by(name, sort_key).alias(name) for name in rows.columns if name not in keys
    ]
    agg_exprs += [expr.alias(name) for name, expr in extra_aggs.items()]
    # String values force a sort-based aggregation, where a leading hash resolves nearly every key comparison.
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(*agg_exprs)
        .select(*rows.columns, *extra_aggs)
    )


def get_top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with their 1-based rank in ``place``.

    Negate a numeric column to sort it in descending order.
    """
    sort_keys = [col(key) if isinstance(key, str) else key for key in order]
    entry = struct(
        *[key.alias(f"key_{i}") for i, key in enumerate(sort_keys)],
        struct(*rows.columns).alias("row"),
    )
    top_rows = (
        rows.orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_rows.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return each group's first ``n`` rows, ranked in ``place``. Each task shuffles at most ``n`` rows per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in expressions on another DataFrame."""
    return rows.agg(F.count("*")).scalar()


def collect_bounded_list(
    rows: DataFrame, value: Column | str, max_rows: int = MAX_BROADCAST_ROWS
) -> Column:
    """Collect ``value`` into a sorted array as a scalar subquery, for tables with one row per skill or snapshot.

    The array is sent to every task, so exceeding ``max_rows`` raises an error instead of silently truncating.
    """
    limit_error = raise_error(
        lit(f"More than {max_rows} values of {rows.columns[0]} do not fit into a list.")
    )
    sorted_values = when(
        F.count("*") <= max_rows, sort_array(collect_list(value))
    ).otherwise(limit_error)
    return rows.limit(max_rows + 1).agg(sorted_values).scalar()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``max_rows`` rows. Larger ones use a shuffle join."""
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the values of ``key``, including null, with too many rows for one task, using a single-pass sketch."""
    sketch = rows.selectExpr(
        f"approx_top_k(`{key}`, {MAX_HOT_KEYS}, {2 * MAX_HOT_KEYS}) AS commonest"
    )
    return [
        row.item
        for row in sketch.select(inline("commonest"))
        .filter(col("count") >= MIN_HOT_ROWS)
        .collect()
    ]


def find_hot_keys_from_counts(counts: DataFrame, key: str, count: str) -> list:
    """Find hot keys like ``find_hot_keys``, but from a precomputed row ``count`` per ``key``."""
    hot_key_counts = (
        counts.filter(col(count) >= MIN_HOT_ROWS)
        .orderBy(desc(count))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_key_counts.collect()]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Inner- or left-join ``facts`` to ``lookup``, salting hot keys to spread them across all partitions.

    Fact rows with a hot key are salted by a hash of the ``salt_by`` column, and only the matching ``lookup`` rows
    are replicated for each salt. ``hot`` lists the hot values of the first join key. If it is omitted, they are
    detected with an extra scan of that column, so ``facts`` should then be materialized.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, [key, *other_keys], how)
    num_salts = when(
        col(key).isNull() | col(key).isin(hot), get_shuffle_partitions(facts)
    ).otherwise(1)
    salted_facts = facts.withColumn("salt", pmod(F.hash(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, *other_keys, "salt"], how).drop(
        "salt"
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a narrow, materialized ``lookup``, broadcasting it if small and salting the join otherwise."""
    maybe_broadcast = broadcast_if_small(lookup, MAX_BROADCAST_ROWS)
    return (
        salted_join(facts, lookup, key, salt_by, how)
        if maybe_broadcast is lookup
        else facts.join(maybe_broadcast, key, how)
    )


def numbered(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a global 1-based row number as the column ``name``. ``order`` must not produce ties.

    Range partitions are sorted and numbered in parallel, and only their row counts are collected to the driver.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), *order
    ).sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumn(name, monotonically_increasing_id()), "numbered"
    )
    with_partition_id = materialized.withColumn("range", shiftright(name, 33))
    sizes = dict(sorted(with_partition_id.groupBy("range").count().collect()))
    offsets = [
        (partition_id, start - (partition_id << 33))
        for partition_id, start in zip(sizes, accumulate(sizes.values(), initial=1))
    ]
    offsets_df = broadcast(
        create_literal_df(rows.sparkSession, offsets, record(range=BIGINT, by=BIGINT))
    )
    return with_partition_id.join(offsets_df, "range").select(
        *rows.columns, (col(name) + col("by")).alias(name)
    )


def generate_surrogate_id(keys: Sequence[str], id_offset: Column) -> Column:
    """Generate a unique surrogate ID greater than ``id_offset``. ``keys`` must uniquely identify a row.

    Rows are hashed into buckets and numbered within each, and the buckets' IDs are interleaved. Unlike hashes,
    the IDs cannot collide. They also need no global sort and are deterministic across task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return id_offset + (row_number - 1) * _ID_BUCKETS + bucket + 1
