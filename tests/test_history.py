"""Tests for the listings table, cardinality sketches, salary quartiles and review sample."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, raise_error

from skillmarket.operators.history import merge_listings
from skillmarket.operators.summaries import salary_quartiles
from skillmarket.operators.vocabulary_review import description_review_sample
from skillmarket.plans.history import (
    LateSnapshotError,
    read_listings,
    update_market_reach,
    upsert_listings,
)
from skillmarket.queries.sql import render_duckdb_sql
from skillmarket.sources.tables import read_table
from tests.support import assert_matches_sql, postings, collect_sorted_rows


def test_incremental_upserts_match_full_rebuild_and_ignore_replays(
    spark, odd_dir, folder
):
    raw = read_table(spark, odd_dir, "raw_postings")
    for snapshots in ([1], [2, 4], [4], [4, 5], [9], [9], [1]):
        upsert_listings(raw.filter(col("snapshot_id").isin(snapshots)), folder)
    listings = read_listings(spark, folder)
    assert_matches_sql(
        listings.toArrow(), render_duckdb_sql("upsert_current_listings"), odd_dir
    )
    assert collect_sorted_rows(merge_listings(listings, raw)) == collect_sorted_rows(
        listings
    )


def test_upsert_rejects_late_snapshot(spark, folder):
    upsert_listings(postings(spark, {"title": "A", "snapshot_id": 3}), folder)
    with pytest.raises(LateSnapshotError, match="Snapshot 2 came after 3"):
        upsert_listings(
            postings(
                spark,
                {"title": "B", "snapshot_id": 2},
                {"title": "C", "snapshot_id": 4},
            ),
            folder,
        )


def test_failed_upsert_leaves_listings_unchanged(spark, folder):
    upsert_listings(postings(spark, {"title": "A"}), folder)
    next_snapshot = postings(spark, {"title": "B", "snapshot_id": 2})
    with pytest.raises(Exception, match="disk full"):
        upsert_listings(
            next_snapshot.repartition(2).withColumn(
                "category", raise_error("disk full").cast("string")
            ),
            folder,
        )
    assert collect_sorted_rows(
        read_listings(spark, folder).select("title", "active")
    ) == [("A", True)]
    upsert_listings(next_snapshot, folder)
    assert collect_sorted_rows(
        read_listings(spark, folder).select("title", "active")
    ) == [("A", False), ("B", True)]


def test_cumulative_reach_is_computed_from_stored_sketches(spark, folder):
    edge_cases = [
        {"title": "x"},
        {"company": "x"},
        {"location": "x"},
        {"company": ""},
        {},
        {"company": "Unknown"},
    ] * 2
    update_market_reach(postings(spark, *edge_cases, {"snapshot_id": 0}), folder)
    for snapshot_id, numbers in ((2, range(40_000)), (3, range(20_000, 60_000))):
        rows = [
            {"snapshot_id": snapshot_id, "title": str(n), "company": str(n // 2)}
            for n in numbers
        ]
        reach = update_market_reach(postings(spark, *rows), folder)
    snapshot_0, snapshot_1, snapshot_2, snapshot_3 = collect_sorted_rows(reach)
    assert (snapshot_0, snapshot_1) == ((0, 1, 0, 1, 0, 1), (1, 12, 3, 6, 3, 6))
    assert snapshot_2 == pytest.approx(
        (2, 40_000, 20_000, 40_000, 20_003, 40_006), rel=0.02
    )
    assert snapshot_3 == pytest.approx(
        (3, 40_000, 20_000, 40_000, 30_003, 60_006), rel=0.02
    )


def test_salary_quartiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(0)
    salaries = {
        f"size {n}": sorted(rng.lognormvariate(11, 1) for _ in range(n))
        for n in (1, 2, 7, 60_000)
    }
    rows = [
        {"title": str(s), "category": name, "salary_min": s}
        for name, group in salaries.items()
        for s in group
    ]
    missing_salary = [
        {"title": "A", "salary_min": float("nan")},
        {"title": "A", "salary_min": 1.0},
        {"title": "B"},
    ]
    quartiles = {
        row.category: row
        for row in salary_quartiles(postings(spark, *rows, *missing_salary)).collect()
    }
    assert quartiles.pop(None)[2:] == (2, 0, None, None, None)
    for name, group in salaries.items():
        assert quartiles[name].n == len(group)
        for q, value in zip((0.25, 0.5, 0.75), quartiles[name][-3:]):
            assert abs(group.index(value) + 1 - q * len(group)) <= 1 + 0.001 * len(
                group
            )


def test_review_sample_is_stratified_uniform_and_deterministic(spark):
    texts = (
        [f"Text {n}" for n in range(1000)]
        + [f"SQL {n}" for n in range(7)]
        + [f"{n:0500}" for n in range(60)]
    )
    raw = postings(
        spark, *[{"description": text} for text in [*texts, None, *texts[:500]]]
    )
    sample = collect_sorted_rows(description_review_sample(raw))
    assert Counter(row[1:4] for row in sample) == {
        (False, False, 1000): 50,
        (False, True, 7): 7,
        (True, False, 60): 50,
    }
    assert all(texts[seq - 1] == description for seq, *_, description in sample)
    assert 15 <= sum(seq <= 500 for seq, *_ in sample) <= 35
    assert (
        collect_sorted_rows(
            description_review_sample(raw.orderBy(desc("ingest_seq")).repartition(3))
        )
        == sample
    )
    assert collect_sorted_rows(description_review_sample(raw, seed=1)) != sample
