"""Streams end at the batch result, however their input is cut up, restarted and replayed."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from skillmarket.defaults import SKILLS
from skillmarket.operators.job_views import jobs_changed_by_load
from skillmarket.plans.load import REJECTED_POSTINGS_TABLE
from skillmarket.queries.common import flat
from skillmarket.queries.sql import render_duckdb_sql
from skillmarket.sources.tables import read_table, get_table_path
from skillmarket.sources.versions import read_current_version
from skillmarket.sources.warehouse import copy_warehouse, open_warehouse
from skillmarket.streaming import (
    daily_counts,
    fetch_health,
    gap_closures,
    refresh,
    runner,
    skill_demand,
)
from skillmarket.streaming.totals import update_totals
from tests.support import make_arrow_table, assert_matches_sql, assert_rows_equal


def run_with_failure_before_commit(module, job) -> None:
    """Run ``job`` so that it dies when its first batch is written but not yet recorded as done."""

    def dying(stream, folder, name, write_batch, *mode):
        def write_and_die(batch, batch_id):
            write_batch(batch, batch_id)
            raise RuntimeError("simulated crash")

        runner.catch_up(stream, folder, name, write_and_die, *mode)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(module, "catch_up", dying)
        job()


@pytest.mark.parametrize(
    ("module", "track", "source", "statement"),
    [
        (
            fetch_health,
            fetch_health.track_fetch_health,
            "search_pages",
            "stream_fetch_health",
        ),
        (
            skill_demand,
            skill_demand.track_skill_demand,
            "raw_postings",
            "stream_skill_demand",
        ),
        (
            daily_counts,
            daily_counts.track_daily_counts,
            "raw_postings",
            "stream_daily_counts",
        ),
    ],
    ids=["fetch_health", "skill_demand", "daily_counts"],
)
def test_running_totals_take_rows_in_any_order(
    spark, odd_dir, tmp_path, folder, module, track, source, statement
):
    rows = pq.read_table(get_table_path(odd_dir, source))
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), landing / f"{part}.parquet"
        )

    def job():
        return track(
            runner.read_landing_stream(spark, str(landing), source, max_files=1), folder
        )

    land(0)
    assert not job().isEmpty()
    land(1)
    land(2)
    run_with_failure_before_commit(module, job)
    for _ in range(2):
        assert_matches_sql(job().toArrow(), render_duckdb_sql(statement), odd_dir)


def test_a_correction_moves_a_job_without_reading_older_changes(
    spark, tmp_path, folder
):
    def deliver(seq: int, created: str, *titles: str):
        rows = [
            {"ingest_seq": seq, "snapshot_id": 1, "title": title, "created": created}
            for title in titles
        ]
        pq.write_table(
            make_arrow_table("raw_postings", rows),
            tmp_path / "landing" / f"{seq}.parquet",
        )
        stream = runner.read_landing_stream(
            spark, str(tmp_path / "landing"), "raw_postings"
        )
        return daily_counts.track_daily_counts(stream, folder)

    (tmp_path / "landing").mkdir()
    deliver(5, "2025-03-02", "A", "B")
    for journal in Path(folder, "date_changes").glob("*.parquet"):
        journal.write_bytes(b"made unreadable for the test")
    assert_rows_equal(
        deliver(4, "2021-01-01", "A"), [(date(2021, 1, 1), 1), (date(2025, 3, 2), 1)]
    )


def test_a_failed_or_repeated_update_leaves_the_totals_right(spark, folder):
    def add_up(rows):
        return rows.agg(F.sum("id").alias("id"))

    batch = spark.range(4)
    update_totals(batch, folder, 0, add_up)
    with pytest.raises(Exception, match="disk full"):
        update_totals(
            batch.withColumn("id", raise_error("disk full").cast("bigint")),
            folder,
            1,
            add_up,
        )
    assert_rows_equal(read_current_version(spark, folder, batch.schema), [(6,)])
    for _ in range(2):
        update_totals(batch, folder, 1, add_up)
        assert_rows_equal(read_current_version(spark, folder, batch.schema), [(12,)])


def test_skill_demand_takes_a_huge_vocabulary(spark, odd_dir, folder):
    vocabulary = [*SKILLS, *(f"Team {number} sucht" for number in range(5000))]
    stream = runner.read_landing_stream(
        spark, get_table_path(odd_dir, "raw_postings"), "raw_postings"
    )
    demand = skill_demand.track_skill_demand(stream, folder, vocabulary)
    assert_matches_sql(
        demand.toArrow(), render_duckdb_sql("stream_skill_demand"), odd_dir
    )


def run_incrementally_with_recovery(spark, odd_dir, landing: Path, module, job) -> None:
    """Run ``job`` after the early snapshots, and again after the later ones, where it first crashes."""
    raw = read_table(spark, odd_dir, "raw_postings").coalesce(1)
    early = col("snapshot_id") < 4

    def run() -> None:
        job(runner.read_landing_stream(spark, str(landing), "raw_postings"))

    runner.land_snapshots(raw.filter(early), str(landing))
    run()
    runner.land_snapshots(raw.filter(~early), str(landing))
    run_with_failure_before_commit(module, run)
    run()
    run()


def test_the_refresh_stream_loads_each_snapshot_once(
    spark, odd_dir, tmp_path, folder, run_log
):
    stored = open_warehouse(spark, odd_dir)
    copy_warehouse(stored, folder)
    job = partial(refresh.refresh_from_stream, folder=folder)
    run_incrementally_with_recovery(spark, odd_dir, tmp_path / "landing", refresh, job)

    changed = jobs_changed_by_load(stored, open_warehouse(spark, folder))
    columns = (
        "stored_job_id",
        "company_name",
        "title",
        "location",
        "created_date",
        "added_skills",
    )
    assert_matches_sql(
        flat(changed.select(*columns)).toArrow(),
        render_duckdb_sql("refresh_stream"),
        odd_dir,
    )
    loads = [message for message in run_log.messages if "new_jobs" in message]
    assert len(loads) == 3
    assert "new_companies=0, new_jobs=0, new_skills=0" in loads[-1]
    rejects = spark.read.parquet(f"{folder}/{REJECTED_POSTINGS_TABLE}")
    assert rejects.count() == rejects.select("ingest_seq").distinct().count() > 0


def test_each_gap_closure_is_raised_once(spark, odd_dir, tmp_path, folder):
    def job(stream):
        gap_closures.track_gap_closures(stream, open_warehouse(spark, odd_dir), folder)

    run_incrementally_with_recovery(
        spark, odd_dir, tmp_path / "landing", gap_closures, job
    )
    alerts = spark.read.parquet(f"{folder}/gap_closures").toArrow()
    assert len(alerts) > 0
    assert_matches_sql(alerts, render_duckdb_sql("stream_gap_closures"), odd_dir)
