"""Tests for relational operators and scratch storage."""

import random
import statistics
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from skillmarket.operators import relational
from skillmarket.operators.quantiles import compute_exact_median
from skillmarket.session import run_concurrently
from skillmarket.sources import scratch
from skillmarket.sources.filesystem import exists, make_temporary_folder
from skillmarket.sources.tables import append
from tests.support import (
    assert_rows_equal,
    fail_first_task_attempt,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so only the operator under test can mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(shuffling, how):
    join_key = when(col("id") < 20_000, 7).when(col("id") < 40_000, col("id") % 3000)
    fact_df = shuffling.range(60_000).withColumn("key", join_key)
    lookup_df = shuffling.range(2500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert set(relational.find_hot_keys(fact_df, "key")) == {7, None}
    joined_df = relational.salted_join(fact_df, lookup_df, "key", "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.27 * sum(partition_sizes)


def test_broadcasts_only_tables_within_row_limit(shuffling):
    def get_join_plan(num_rows: int) -> str:
        joined_df = shuffling.range(99).join(
            relational.broadcast_if_small(shuffling.range(num_rows), max_rows=10), "id"
        )
        return get_physical_plan(joined_df)

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(11)


def test_collect_bounded_list_returns_all_values_or_raises(spark):
    def collect_values(num_rows: int) -> list[int]:
        return (
            spark.range(1)
            .select(
                relational.collect_bounded_list(
                    spark.range(num_rows), -col("id"), max_rows=3
                )
            )
            .first()[0]
        )

    assert (collect_values(0), collect_values(3)) == ([], [-2, -1, 0])
    with pytest.raises(Exception, match="More than 3 values"):
        collect_values(4)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    def assign_ids(num_partitions: int) -> list[tuple]:
        df = spark.range(50_000, numPartitions=num_partitions)
        return collect_sorted_rows(
            df.withColumn("fresh", relational.generate_surrogate_id(["id"], lit(2**40)))
        )

    ids = {surrogate_id for _, surrogate_id in assign_ids(1)}
    assert len(ids) == 50_000 and min(ids) > 2**40
    assert assign_ids(1) == assign_ids(7)


def test_deduplicate_keep_first_preserves_nulls_in_first_row(spark):
    rows = [(None, 2, 0, "late"), (None, 1, 9, None), ("k", 1, 1, "x")]
    df = spark.createDataFrame(rows, "key string, a int, b int, v string")
    assert_rows_equal(
        relational.deduplicate_keep_first(df, ["key"], ["a", "b"]),
        [(None, 1, 9, None), ("k", 1, 1, "x")],
    )


def test_medians_are_exact_across_bands(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(-30, 30) * rng.choice([1, 50]) for _ in range(size)]
        for size in range(1, 60)
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = compute_exact_median(
        spark.createDataFrame(rows, "key int, value long"),
        "key",
        "value",
        band_width=10,
    )
    assert_rows_equal(
        medians_df,
        [(key, float(statistics.median(group))) for key, group in groups.items()],
    )


def test_append_counts_and_writes_rows_once_on_task_retry(spark, folder):
    assert (
        append(fail_first_task_attempt(spark.range(30_000, numPartitions=2)), folder)
        == 30_000
    )
    assert spark.read.parquet(folder).count() == 30_000


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "numbers"
        )


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))


def test_row_numbers_are_consecutive_across_partitions(spark):
    ranked_df = relational.numbered(
        spark.range(5000, numPartitions=3), "place", desc("id")
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        (row_id, 5000 - row_id) for row_id in range(5000)
    ]


def test_working_tables_deletes_intermediates_and_keeps_result(spark):
    def is_stored(df) -> bool:
        return exists(spark, df.inputFiles()[0])

    with scratch.working_tables():
        with scratch.working_tables() as keep:
            (intermediate_df,) = run_concurrently(
                spark, lambda: scratch.materialize(spark.range(3), "step")
            )
            result_df = keep(scratch.materialize(intermediate_df, "result"))
        assert (is_stored(intermediate_df), is_stored(result_df)) == (False, True)
    assert not is_stored(result_df)
