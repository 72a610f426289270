"""Tests for ingesting landed responses and cleaning CSV files. Malformed bodies and records are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest

from skillmarket.operators import paging
from skillmarket.plans.ingest import (
    CLEAN_CSV_DIR,
    CLEANING_REPORT,
    QUARANTINE_TABLE,
    RAW_CSV_DIR,
    land_postings,
    run_clean,
    run_fetch,
)
from skillmarket.queries.history import skill_trend
from skillmarket.schemas import (
    FILE_ORDER,
    HIT_ORDER,
    INGEST_ORDER,
    POSTING_SCHEMA,
    TABLE_SCHEMAS,
)
from skillmarket.sources import csv_files
from skillmarket.sources.pages import scan_pages
from skillmarket.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    postings,
    make_response,
    collect_sorted_rows,
    make_table_df,
)

HEADER = ",".join(POSTING_SCHEMA.names)


def generate_special_char_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ['"', ",", "\n", "\r\n", "\\", " ", "#", "ü", "🚀", "a"],
            k=rng.randint(1, 6),
        )
    )


def read_exported_records(folder: str) -> list[dict]:
    texts = [path.read_bytes().decode() for path in sorted(Path(folder).rglob("*.csv"))]
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_pagination_stops_at_first_unusable_page(spark):
    searches = [
        (
            [
                make_response(1),
                make_response(2, status=503),
                make_response(2, attempt=2),
            ],
            "absent",
            2,
        ),
        (
            [make_response(1), make_response(2, status=429), make_response(3)],
            "http_error",
            1,
        ),
        (
            [
                make_response(1),
                make_response(2, body='{"results": []}'),
                make_response(3),
            ],
            "exhausted",
            1,
        ),
        (
            [make_response(1), make_response(1, attempt=2, status=None)],
            "no_response",
            0,
        ),
        ([make_response(1, body='{"results": [{"title": "A"}]')], "bad_json", 0),
        ([make_response(1, body='{"results": [{"title": "A"}]}<html>')], "bad_json", 0),
        ([make_response(1, body='{"results": [{"title": "A"}]},"x":1')], "bad_json", 0),
        ([make_response(1, body='{"results": [{"title": "A"}]},{}')], "bad_json", 0),
        ([make_response(2)], "absent", 0),
        ([make_response(page) for page in range(1, 18)] * 2, "page_limit", 15),
    ]
    rows = [
        {**row, "query_idx": index}
        for index, (pages, _, _) in enumerate(searches)
        for row in pages
    ]
    outcomes = paging.fetch_outcomes(make_table_df(spark, "search_pages", rows))
    expected = [
        (index, reason, page_count, page_count)
        for index, (_, reason, page_count) in enumerate(searches)
    ]
    assert_rows_equal(
        outcomes.select("query_idx", "stop_reason", "pages_kept", "hits"), expected
    )


def test_missing_and_null_json_fields_flatten_to_null(spark, tmp_path):
    hits = [
        {"title": "A"},
        {"company": None},
        {"company": {"display_name": "NA"}, "salary_is_predicted": 1},
    ]
    (tmp_path / "landed.json").write_text(json.dumps(make_response(1, *hits)))
    flattened = paging.flatten_postings(
        paging.valid_pages(scan_pages(spark, str(tmp_path)))
    )
    expected = [(1, "A", None, None), (2, None, None, None), (3, None, "NA", "1")]
    assert_rows_equal(
        flattened.select("hit_no", "title", "company", "salary_is_predicted"), expected
    )


def test_fetch_overwrites_only_snapshots_with_hits(spark, folder, run_log):
    first = [
        make_response(1, {"title": "old"}, {"title": "older"}, snapshot_id=snapshot_id)
        for snapshot_id in (1, 2)
    ]
    second = [
        make_response(1, {"title": "new"}),
        make_response(1, snapshot_id=2, status=500),
    ]
    assert [
        run_fetch(make_table_df(spark, "search_pages", rows), folder)
        for rows in (first, second, [])
    ] == [4, 1, 0]
    stored = csv_files.read_raw_export(spark, f"{folder}/{RAW_CSV_DIR}", HIT_ORDER)
    assert_rows_equal(
        stored.select("snapshot_id", "hit_no", "title"),
        [(1, 1, "new"), (2, 1, "old"), (2, 2, "older")],
    )
    assert "fetch: collected 4 hits" in run_log.messages


def test_csv_export_round_trip_preserves_values(spark, folder):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "NA",
        "\r",
        *(generate_special_char_text(rng) for _ in range(300)),
    ]
    raw = postings(
        spark,
        *[{"title": text, "description": text, "salary_min": 2.5e7} for text in texts],
    )
    csv_files.write_raw_csv(raw, folder, INGEST_ORDER)
    assert collect_sorted_rows(
        csv_files.read_raw_export(spark, folder, INGEST_ORDER).select(raw.columns)
    ) == collect_sorted_rows(raw)
    stdlib_titles = {
        int(record["ingest_seq"]): record["title"]
        for record in read_exported_records(folder)
    }
    assert stdlib_titles == {seq: text or "" for seq, text in enumerate(texts, 1)}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_raw_csv_parses_stdlib_writer_output(spark, line_end):
    rng, buffer = random.Random(1), io.StringIO()
    expected = [
        (record_no, generate_special_char_text(rng), generate_special_char_text(rng))
        for record_no in range(1, 301)
    ]
    expected.append((301, "long", 'viele "Worte",\n' * 30_000))
    csv.writer(buffer, lineterminator=line_end).writerows(
        [title, *[""] * 7, body] for _, title, body in expected
    )
    files = make_table_df(
        spark,
        "raw_csv_files",
        [{"csv_text": f"\N{BOM}{HEADER}{line_end * 2}{buffer.getvalue()}"}],
    )
    records = csv_files.get_valid_records(csv_files.read_raw_csv(files))
    assert_rows_equal(records.select("record_no", "title", "description"), expected)


def write_csv_file(folder: Path, name: str, *records: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([HEADER, *records]), "utf-8-sig")


def test_scanned_files_are_sorted_by_numeric_path_components(spark, tmp_path):
    names = [
        "3/v1-part-2.csv",
        "3/v1-part-10.csv",
        "12/jobs_2025-09-30.csv",
        "12/jobs_2025-10-01 ö+%.csv",
    ]
    for name in names:
        write_csv_file(tmp_path / "in box", f"snapshot_id={name}", f"{name},NA,,,,,,,")
    records = csv_files.read_raw_csv(
        csv_files.scan_csv_files(spark, str(tmp_path / "in box")), na_values=[""]
    )
    expected = [
        (int(name.partition("/")[0]), file_id, name, "NA")
        for file_id, name in enumerate(names, 1)
    ]
    assert_rows_equal(
        records.select("snapshot_id", "file_id", "title", "company"), expected
    )


def test_quarantine_distinguishes_same_filename_across_snapshots(
    spark, tmp_path, folder
):
    names = [f"snapshot_id={snapshot}/part-1.csv" for snapshot in (2, 1)]
    for name in names:
        write_csv_file(tmp_path / "in", name, "too,few")
        assert (
            run_clean(
                csv_files.scan_csv_files(spark, str(tmp_path / "in")), folder
            ).quarantined
            == 1
        )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/{QUARANTINE_TABLE}").select("file"),
        list(zip(names)),
    )


def test_malformed_export_records_are_quarantined(spark, tmp_path, folder):
    (tmp_path / "in/snapshot_id=1").mkdir(parents=True)
    (tmp_path / "in/snapshot_id=1/part.csv").write_text(
        f"{HEADER},ingest_seq\nA,,,2.5E7,,,,,,1\ncut,off\nB,,,,,,,,,\n"
    )
    assert run_clean(csv_files.scan_csv_files(spark, str(tmp_path / "in")), folder)[
        :2
    ] == (1, 2)
    clean = csv_files.read_clean_export(
        spark, f"{folder}/{CLEAN_CSV_DIR}", INGEST_ORDER
    )
    assert_rows_equal(
        clean.select("title", "salary_min", "has_salary_data"), [("A", 2.5e7, True)]
    )


def test_run_clean_deduplicates_quarantines_and_logs_metrics(spark, folder, run_log):
    earlier_csv = f"{HEADER}\nAnalyst,NA,Köln,ab 50k,,,,,SQL und Python\ntoo,few\nDev,Acme,,52000.0,,,,,\n"
    later_csv = f"{HEADER}\nAnalyst,,Köln,1,,,,,Docker\n"
    texts = {7: later_csv, 3: earlier_csv, 8: "\N{BOM}\n", 9: HEADER}
    files = make_table_df(
        spark,
        "raw_csv_files",
        [{"file_id": i, "snapshot_id": 1, "csv_text": t} for i, t in texts.items()],
    )

    assert [run_clean(files, folder)[:2] for _ in range(2)] == [(2, 1), (2, 0)]

    clean = csv_files.read_clean_export(spark, f"{folder}/{CLEAN_CSV_DIR}", FILE_ORDER)
    assert_rows_equal(
        clean.select(
            "file_id", "record_no", "company", "has_salary_data", "extracted_skills"
        ),
        [(3, 1, "Unknown", False, ["Python", "SQL"]), (3, 3, "Acme", True, [])],
    )
    assert {record["extracted_skills"] for record in read_exported_records(folder)} == {
        "['Python', 'SQL']",
        "[]",
    }
    rejects = spark.read.parquet(f"{folder}/{QUARANTINE_TABLE}").drop("record_key")
    assert_rows_equal(rejects, [("3", 2, "wrong_field_count", "too,few")])
    metrics = (
        "duplicates_removed, n=1",
        "companies_filled, n=1",
        "with_salary, n=1, total=2, pct=50.0",
    )
    assert all(
        f"metric={metric}" in run_log.text
        for metric in (*metrics, "missing_company, n=2")
    )


def test_cleaning_report_is_complete_and_rerun_overwrites_only_its_snapshots(
    spark, folder
):
    def build_report(snapshot_ids, records: str):
        files = [
            {
                "file_id": number,
                "snapshot_id": number,
                "csv_text": f"{HEADER}\n{records}",
            }
            for number in snapshot_ids
        ]
        return run_clean(
            make_table_df(spark, "raw_csv_files", files).coalesce(1), folder
        ).report

    assert build_report(range(200), "too,few").count() == 200 * 14
    assert build_report([7], "").count() == 14
    quarantined = spark.read.parquet(f"{folder}/{CLEANING_REPORT}").filter(
        "metric = 'quarantined'"
    )
    assert_rows_equal(
        quarantined.select("snapshot_id", "n"),
        [(number, int(number != 7)) for number in range(200)],
    )


def test_landing_appends_only_new_snapshots_and_supports_history_queries(spark, folder):
    def land_responses(*rows) -> int:
        return land_postings(make_table_df(spark, "search_pages", rows), folder)

    initial_responses = [
        make_response(2, {"title": "B"}),
        make_response(1, {"title": "NA", "description": "SQL"}, {}),
    ]
    assert (
        land_responses(*initial_responses, make_response(1, snapshot_id=2, status=500))
        == 3
    )
    initial_rows = collect_sorted_rows(read_table(spark, folder, "raw_postings"))
    new_response = make_response(
        1, {"title": "C", "description": "SQL"}, snapshot_id=2**50
    )
    assert [
        land_responses(*initial_responses, new_response),
        land_responses(new_response),
    ] == [1, 0]
    raw = read_table(spark, folder, "raw_postings")
    assert (
        raw.schema == TABLE_SCHEMAS["raw_postings"]
        and collect_sorted_rows(raw)[:3] == initial_rows
    )
    assert_rows_equal(
        raw.select("ingest_seq", "title"), [(1, "NA"), (2, None), (3, "B"), (4, "C")]
    )
    trend = skill_trend(spark, folder).filter("skill_name = 'SQL'")
    assert_rows_equal(
        trend.select("snapshot_id", "pct"), [(1, 100 / 3), (2**50, 100.0)]
    )
