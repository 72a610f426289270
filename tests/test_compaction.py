"""Tests that warehouse compaction rewrites files without changing the data."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skillmarket.plans import compact
from skillmarket.plans.load import WarehouseIntegrityError
from skillmarket.sources.warehouse import insert, open_warehouse
from tests.support import collect_sorted_rows, make_table_df, make_warehouse


def read_warehouse_rows(spark, folder: str) -> list[list[tuple]]:
    return [collect_sorted_rows(df) for df in open_warehouse(spark, folder)]


@pytest.fixture
def scattered(spark, folder) -> list[list[tuple]]:
    """Write a warehouse with six files per table to ``folder`` and return its rows."""
    for table_name, df in (
        make_warehouse(spark, {f"Firma {n}": ["SQL", "AWS"] for n in range(200)})
        .by_name()
        .items()
    ):
        insert(df.coalesce(1).repartition(6), folder, table_name)
    return read_warehouse_rows(spark, folder)


def test_compacted_tables_preserve_rows_and_accept_inserts(spark, folder, scattered):
    compaction_stats = compact.compact_warehouse(spark, folder, folder)
    assert compaction_stats == [
        ("companies", 200, 6, 1),
        ("jobs", 200, 6, 1),
        ("job_skills", 400, 6, 1),
    ]
    assert read_warehouse_rows(spark, folder) == scattered
    insert(
        make_table_df(spark, "jobs", [{"job_id": 999, "title": "Analyst"}]),
        folder,
        "jobs",
    )
    assert compact.compact_warehouse(spark, folder, folder)[1] == ("jobs", 201, 2, 1)


def test_compacted_files_have_disjoint_key_ranges(spark, folder, scattered):
    compact.compact_warehouse(spark, folder, folder, file_bytes=4000)
    jobs_by_file = (
        open_warehouse(spark, folder)
        .jobs.select("job_id", "_metadata.file_name")
        .groupBy("file_name")
    )
    key_ranges = sorted(
        row[1:] for row in jobs_by_file.agg(F.min("job_id"), F.max("job_id")).collect()
    )
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )


def test_failed_integrity_check_preserves_original_data(
    spark, folder, scattered, monkeypatch
):
    monkeypatch.setattr(
        compact, "_in_key_ranges", lambda df, *_: df.replace("AWS", "Git")
    )
    with pytest.raises(WarehouseIntegrityError, match="job_skills"):
        compact.compact_warehouse(spark, folder, folder)
    assert read_warehouse_rows(spark, folder) == scattered
