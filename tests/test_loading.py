"""Tests for loading, refreshing and re-tagging the warehouse."""

import pytest
from pyspark.sql.functions import raise_error

from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.gaps import skill_gap_all
from skillmarket.operators.job_views import company_skill_sets, job_details
from skillmarket.operators.validation import count_constraint_violations
from skillmarket.plans import load, refresh
from skillmarket.plans.audit import validate_postings
from skillmarket.plans.repair import repair_warehouse
from skillmarket.queries import ingest as ingest_queries
from skillmarket.queries import warehouse as queries
from skillmarket.reporting import read_report
from skillmarket.schemas import CLEAN_POSTING_SCHEMA, TABLE_SCHEMAS
from skillmarket.sources.tables import read_table
from skillmarket.sources.warehouse import (
    Warehouse,
    copy_warehouse,
    create_warehouse,
    open_warehouse,
)
from tests.support import (
    assert_rows_equal,
    fail_first_task_attempt,
    postings,
    make_response,
    collect_sorted_rows,
    make_table_df,
)

# Covers the same title in two cities, duplicate listings, and a null company alongside a literal "Unknown".
EXAMPLE_POSTINGS = [
    ("Analyst", "Acme", "Berlin", "Python und SQL"),
    ("Analyst", "Acme", "Berlin", "Tableau"),
    ("Analyst", "Acme", "München", "SQL, AWS"),
    ("Engineer", None, "Deutschland", "Docker"),
    ("Engineer", None, "Deutschland", "Linux"),
    ("Engineer", "Unknown", "Deutschland", "SQL"),
    ("Developer", "Beta", None, "C# und .NET, excellent"),
    ("Analyst", "Gamma", "Köln", None),
    (None, "Delta", "Köln", "Git"),
]


@pytest.fixture(scope="module")
def example(spark):
    return postings(
        spark,
        *[
            dict(zip(("title", "company", "location", "description"), row))
            for row in EXAMPLE_POSTINGS
        ],
    )


@pytest.fixture(scope="module")
def built(spark, example, tmp_path_factory):
    """Return the load summary and warehouse from an uninterrupted load of the example postings."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return load.build_warehouse(example, folder), open_warehouse(spark, folder)


def collect_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    return [collect_sorted_rows(df) for df in warehouse]


def test_load_keeps_first_location_and_merges_skills_per_job(built):
    summary, warehouse = built
    assert summary == load.LoadSummary(
        4, 6, 6, new_companies=4, new_jobs=4, new_skills=5
    )
    expected = [
        ("Acme", "Berlin", ["AWS", "Python", "SQL"]),
        ("Unknown", "Deutschland", ["Docker", "SQL"]),
        ("Beta", None, []),
        ("Gamma", "Köln", []),
    ]
    assert_rows_equal(
        job_details(warehouse).select("company_name", "location", "skills"), expected
    )


def test_skill_gaps_use_only_detected_skills(built):
    gaps = skill_gap_all(built[1]).select("company_name", "missing_skills")
    assert_rows_equal(gaps, [("Acme", ["Docker"]), ("Unknown", ["AWS", "Python"])])


def test_create_warehouse_writes_expected_schemas(spark, folder):
    create_warehouse(spark, folder)
    for name in Warehouse._fields:
        assert (
            spark.read.parquet(f"{folder}/{name}.parquet").schema == TABLE_SCHEMAS[name]
        )


def test_load_is_idempotent(spark, example, built, folder):
    copy_warehouse(built[1], folder)
    assert load.load_postings(clean_postings(example), folder) == (4, 6, 6, 0, 0, 0)
    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(built[1])


def test_later_snapshot_adds_skills_without_updating_jobs(spark, built, folder):
    copy_warehouse(built[1], folder)
    repost = dict(
        snapshot_id=2,
        title="Analyst",
        company="Acme",
        location="Kiel",
        description="Tableau, SQL",
    )
    assert load.load_postings(clean_postings(postings(spark, repost)), folder) == (
        1,
        1,
        2,
        0,
        0,
        1,
    )
    assert collect_sorted_rows(
        open_warehouse(spark, folder).jobs
    ) == collect_sorted_rows(built[1].jobs)


def test_interrupted_load_resumes_with_same_tables_and_ids(
    spark, example, built, folder, run_log
):
    clean = clean_postings(example.repartition(5))
    for last_table in ("companies", "jobs"):
        with pytest.raises(load.LoadStoppedError):
            load.load_postings(clean, folder, stop_after=last_table)
        assert count_constraint_violations(open_warehouse(spark, folder)).isEmpty()
    assert load.load_postings(clean, folder)[3:] == (0, 0, 5)

    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(built[1])
    rejects = spark.read.parquet(f"{folder}/{load.REJECTED_POSTINGS_TABLE}")
    assert_rows_equal(
        rejects.select("company", "description", "reject_reason"),
        [("Delta", "Git", "missing_title")],
    )
    assert (
        run_log.text.count("load: failed"),
        run_log.text.count("load: succeeded"),
    ) == (2, 1)


def test_load_is_unaffected_by_task_retries_and_uncommitted_writes(
    spark, example, built, folder
):
    create_warehouse(spark, folder)
    built[1].jobs.write.parquet(f"{folder}/jobs.parquet/_temporary/0/task_killed")
    assert (
        load.load_postings(
            clean_postings(fail_first_task_attempt(example.coalesce(2))), folder
        )
        == built[0]
    )
    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(built[1])


def test_initial_load_requires_only_csv_files(spark, tmp_path):
    (tmp_path / "clean_csv_files").mkdir()
    record = "Analyst,Acme,Köln,,,,2025-09-01,,,False,['SQL']"
    (tmp_path / "clean_csv_files/delivery.csv").write_text(
        f"{','.join(CLEAN_POSTING_SCHEMA.names)}\n{record}", "utf-8-sig"
    )
    jobs = queries.load_clean_files(spark, str(tmp_path))
    assert_rows_equal(
        jobs.select("stored_job_id", "company_name", "location", "skills"),
        [(None, "Acme", "Köln", "SQL")],
    )


def test_new_ids_do_not_collide_with_existing_or_dangling_ids(spark, odd_dir, folder):
    stored = open_warehouse(spark, odd_dir)
    files = read_table(spark, odd_dir, "clean_csv_files")
    copy_warehouse(stored, folder)
    assert min(load.load_csv_files(files, folder)) > 0
    loaded = open_warehouse(spark, folder)

    assert collect_sorted_rows(
        count_constraint_violations(loaded)
    ) == collect_sorted_rows(count_constraint_violations(stored))
    assert all(
        set(before) < set(after)
        for before, after in zip(
            collect_warehouse_rows(stored), collect_warehouse_rows(loaded)
        )
    )
    assert load.load_csv_files(files, folder)[3:] == (0, 0, 0)
    rejects = spark.read.parquet(f"{folder}/{load.REJECTED_RECORDS_TABLE}").collect()
    assert len(set(rejects)) == len(rejects)
    reasons = {
        "wrong_field_count",
        "missing_title",
        "missing_company",
        "malformed_skill_list",
    }
    assert {row.reject_reason for row in rejects} == reasons


def test_duplicate_jobs_resolve_to_lowest_id(spark, odd_dir):
    stored = sorted(
        job_details(open_warehouse(spark, odd_dir)).collect(),
        key=lambda job: -job.job_id,
    )
    min_id_by_key = {(job.company_name, job.title): job.job_id for job in stored}
    resolved = queries.resolve_ids(spark, odd_dir).collect()
    assert len({job.job_id for job in resolved}) == len(resolved)
    for job in resolved:
        assert job.is_new == ((job.company_name, job.title) not in min_id_by_key)
        assert (
            job.job_id > stored[0].job_id
            if job.is_new
            else job.job_id == min_id_by_key[job.company_name, job.title]
        )


def test_detects_constraint_violations(spark):
    invalid_warehouse = Warehouse(
        make_table_df(
            spark,
            "companies",
            [
                {"company_id": 1, "company_name": "A"},
                {"company_id": 2, "company_name": "A"},
            ],
        ),
        make_table_df(
            spark, "jobs", [{"job_id": 1, "company_id": 9}, {"job_id": 1, "title": "T"}]
        ),
        make_table_df(spark, "job_skills", [{"job_id": 5, "skill_name": "SQL"}] * 2),
    )
    assert dict(count_constraint_violations(invalid_warehouse).collect()) == {
        "unique companies(company_name)": 2,
        "unique jobs(job_id)": 2,
        "unique job_skills(job_id, skill_name)": 2,
        "not null jobs(title)": 1,
        "foreign key jobs(company_id)": 1,
        "foreign key job_skills(job_id)": 2,
    }


def test_rebuild_matches_fresh_build_and_preserves_tables_on_failure(
    spark, example, built, folder, monkeypatch
):
    old_postings = postings(
        spark,
        {"title": "Analyst", "company": "Acme", "location": "Kiel"},
        {"title": "Removed"},
    )
    load.load_postings(clean_postings(old_postings), folder)
    load.build_warehouse(example, folder)
    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(built[1])

    with monkeypatch.context() as patch, pytest.raises(
        load.WarehouseIntegrityError, match="unique jobs"
    ):
        patch.setattr(
            load.loading, "load_jobs", lambda *_: built[1].jobs.union(built[1].jobs)
        )
        load.build_warehouse(old_postings, folder)
    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(built[1])

    load.load_postings(clean_postings(old_postings), folder)
    assert read_table(spark, folder, "jobs").count() == built[1].jobs.count() + 1


def test_file_based_stages_match_direct_refresh(spark, tmp_path, folder):
    special_char_hit = {
        "title": 'The "Lead",\r\n\\ ',
        "salary_min": 2.5e7,
        "description": "SQL\nund 'Git'",
    }
    location_hits = [
        {"title": "Analyst", "location": {"display_name": f"Ort {number}"}}
        for number in range(12)
    ]
    rows = [
        make_response(page, hit, snapshot_id=10)
        for page, hit in enumerate(location_hits[:6], 1)
    ]
    rows += [
        make_response(
            1,
            *location_hits[:5:-1],
            special_char_hit,
            {"description": "no title"},
            snapshot_id=9,
        )
    ]
    responses = make_table_df(spark, "search_pages", rows)
    direct_summary = refresh.run_refresh(responses, str(tmp_path / "direct"))

    first, rerun = (refresh.run_file_stages(responses, folder) for _ in range(2))

    assert (first.fetched, first.cleaned[:2], first.loaded, rerun.loaded[3:]) == (
        14,
        (14, 0),
        direct_summary,
        (0, 0, 0),
    )
    assert collect_warehouse_rows(
        open_warehouse(spark, folder)
    ) == collect_warehouse_rows(open_warehouse(spark, str(tmp_path / "direct")))
    (reject,) = spark.read.parquet(f"{folder}/{load.REJECTED_RECORDS_TABLE}").collect()
    assert (reject.file.partition("/")[0], reject.reject_reason) == (
        "snapshot_id=9",
        "missing_title",
    )
    assert "no title" in reject.record
    assert ingest_queries.read_raw_csv(spark, folder).count() == 14


def test_repair_accounts_for_all_rows_and_is_idempotent(spark, odd_dir, folder):
    stored = open_warehouse(spark, odd_dir)
    first = repair_warehouse(stored, folder)
    assert (
        first.warehouse.jobs.count() + first.removed_jobs.count() == stored.jobs.count()
    )
    assert collect_sorted_rows(
        company_skill_sets(first.warehouse)
    ) == collect_sorted_rows(company_skill_sets(stored))
    originals = first.removed_jobs.drop("absorbed_by").union(
        first.changed_jobs.drop("reason")
    )
    assert collect_sorted_rows(
        stored.jobs.subtract(first.warehouse.jobs)
    ) == collect_sorted_rows(originals)
    assert {"missing_job", "moved_to_twin", "repeated"} <= {
        row.reason for row in first.changed_skills.collect()
    }

    second = repair_warehouse(open_warehouse(spark, folder), folder)
    assert collect_warehouse_rows(second.warehouse) == collect_warehouse_rows(
        first.warehouse
    )
    assert all(changes.isEmpty() for changes in second[1:])


def test_retagging_adds_only_missing_skills_to_existing_jobs(
    spark, example, built, folder
):
    copy_warehouse(built[1], folder)
    raw = example.union(
        postings(
            spark,
            {"ingest_seq": 99, "title": "Neu", "company": "Beta", "description": "und"},
        )
    )
    added = load.retag_warehouse(raw, folder, ["SQL", "und"]).join(
        job_details(built[1]), "job_id"
    )
    expected = [("Acme", "Analyst", "und"), ("Beta", "Developer", "und")]
    assert_rows_equal(added.select("company_name", "title", "skill_name"), expected)
    assert load.retag_warehouse(raw, folder, ["SQL", "und"]).isEmpty()
    assert [df.count() for df in open_warehouse(spark, folder)] == [4, 4, 7]


def test_refresh_runs_stages_in_order_and_is_idempotent(spark, folder, run_log):
    hits = [
        {"title": "Analyst", "description": "SQL"},
        {"title": "Analyst"},
        {"description": "no title"},
    ]
    responses = make_table_df(spark, "search_pages", [make_response(1, *hits)])
    error_responses = make_table_df(
        spark, "search_pages", [make_response(1, status=503)]
    )

    summaries = [
        refresh.run_refresh(batch, folder)
        for batch in (responses, responses, error_responses)
    ]

    assert summaries == [(1, 1, 1, 1, 1, 1), (1, 1, 1, 0, 0, 0), (0, 0, 0, 0, 0, 0)]
    output_tables = (
        refresh.FETCHED_POSTINGS_TABLE,
        refresh.CLEAN_POSTINGS_TABLE,
        load.REJECTED_POSTINGS_TABLE,
        "jobs.parquet",
    )
    assert [
        spark.read.parquet(f"{folder}/{name}").count() for name in output_tables
    ] == [3, 2, 1, 1]
    started_stages = [
        message.removesuffix(": started")
        for message in run_log.messages
        if message.endswith("started")
    ]
    assert started_stages == ["refresh", "fetch", "clean", "load"] * 3


def test_refresh_stops_at_first_failing_stage(spark, folder, run_log, monkeypatch):
    def inject_failure(raw, *_):
        return raw.withColumn("title", raise_error("disk full").cast("string"))

    monkeypatch.setattr(refresh, "clean_postings", inject_failure)
    with pytest.raises(Exception, match="disk full"):
        refresh.run_refresh(
            make_table_df(spark, "search_pages", [make_response(1)]), folder
        )
    for line in ("fetch: succeeded", "clean: failed", "refresh: failed"):
        assert line in run_log.text
    assert "load: started" not in run_log.text


def test_validation_quarantines_unloadable_rows_once(spark, example, folder, run_log):
    for _ in range(2):
        violations = validate_postings(
            example, make_table_df(spark, "fetch_runs", []), folder
        )
    assert_rows_equal(violations.filter("blocks_load"), [(9, "missing_title", 1, True)])
    assert spark.read.parquet(f"{folder}/{load.REJECTED_POSTINGS_TABLE}").count() == 1
    assert (
        "broken_rules: snapshot_id=1, rule=missing_company, count=2" in run_log.messages
    )


def test_validation_report_is_complete_for_many_snapshots(spark, folder):
    raw = postings(spark, *[{"snapshot_id": number} for number in range(400)])
    validate_postings(raw, make_table_df(spark, "fetch_runs", []), folder)
    expected = [
        (number, rule, 1)
        for number in range(400)
        for rule in ("missing_title", "missing_company", "bad_date")
    ]
    assert_rows_equal(read_report(spark, folder, "broken_rules"), expected)
