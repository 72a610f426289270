"""Ingestion jobs that land fetched postings in CSV files or the raw postings table, and clean them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from skillmarket.defaults import SKILLS
from skillmarket.operators.cleaning import fill_company, flag_salary
from skillmarket.operators.cleaning_report import (
    cleaning_report,
    deduplicate_with_counts,
)
from skillmarket.operators.paging import flatten_postings, valid_pages
from skillmarket.operators.relational import numbered
from skillmarket.operators.tagging import Vocabulary, extract_skills
from skillmarket.reporting import log, log_metrics, logged
from skillmarket.schemas import HIT_ORDER, TABLE_SCHEMAS
from skillmarket.session import run_concurrently
from skillmarket.sources import csv_files
from skillmarket.sources.scratch import materialize, working_tables
from skillmarket.sources.tables import (
    append_new_rows,
    read_table_or_empty,
    overwrite_snapshots,
    get_table_path,
)

RAW_CSV_DIR = "raw_csv"
CLEAN_CSV_DIR = "clean_csv"
QUARANTINE_TABLE = "quarantined_records"
CLEANING_REPORT = "cleaning_report"


class CleanSummary(NamedTuple):
    """Counts of clean postings written and records newly quarantined by a cleaning run, plus its stored report."""

    written: int
    quarantined: int
    report: DataFrame


def run_fetch(responses: DataFrame, folder: str) -> int:
    """Write each snapshot's hits to ``raw_csv`` in ``folder`` and return the hit count.

    A rerun overwrites a snapshot's files. An empty snapshot, such as after an outage, overwrites nothing.
    """
    with logged("fetch"):
        hit_count = csv_files.write_raw_csv(
            flatten_postings(valid_pages(responses)),
            f"{folder}/{RAW_CSV_DIR}",
            HIT_ORDER,
        )
        log.info("fetch: collected %d hits", hit_count)
    return hit_count


def land_postings(responses: DataFrame, folder: str) -> int:
    """Add hits from new snapshots to ``raw_postings`` in ``folder`` and return the number added.

    ``ingest_seq`` continues from the stored maximum, ordered by snapshot and then fetch order. Each snapshot is
    written atomically and is immutable afterwards, so land it only after its fetch has finished.
    """
    path = get_table_path(folder, "raw_postings")
    schema = TABLE_SCHEMAS["raw_postings"]
    with logged("land"), working_tables():
        existing_postings = read_table_or_empty(responses.sparkSession, path, schema)
        landed_ids, max_seq = existing_postings.agg(
            collect_set("snapshot_id"), F.max("ingest_seq")
        ).first()
        hits = flatten_postings(
            valid_pages(responses.filter(~col("snapshot_id").isin(landed_ids)))
        )
        numbered_hits = numbered(hits, "ingest_seq", "snapshot_id", *HIT_ORDER.names)
        new_postings = numbered_hits.withColumn(
            "ingest_seq", col("ingest_seq") + (max_seq or 0)
        ).select(*schema.names)
        _, added_count = overwrite_snapshots(new_postings, path)
        log.info("land: added %d hits", added_count)
    return added_count


def _write_quarantined_records(records: DataFrame, path: str) -> int:
    added_count = append_new_rows(
        csv_files.get_rejected_records(records), path, ["record_key"]
    )
    log.info("quarantine: added %d records", added_count)
    return added_count


def quarantine_invalid_records(records: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Parse CSV ``records`` once and append the invalid ones to the table at ``path``.

    Returns the valid records and the number of newly quarantined records.
    """
    parsed = materialize(records, "csv-records")
    return csv_files.get_valid_records(parsed), _write_quarantined_records(parsed, path)


def run_clean(
    files: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> CleanSummary:
    """Clean delivered or fetched raw CSV files and write the result to ``clean_csv`` in ``folder``.

    Malformed records go to ``quarantined_records``, and metrics for all records to ``cleaning_report``. A rerun
    overwrites the clean files and the report for its snapshots.
    """
    with logged("clean"), working_tables():
        order_schema = csv_files.get_record_order(files)
        deduplicated = materialize(
            deduplicate_with_counts(csv_files.read_raw_csv(files), order_schema),
            "first-records",
        )
        cleaned = extract_skills(
            flag_salary(fill_company(csv_files.get_valid_records(deduplicated))),
            vocabulary,
        )
        # Only delivered snapshots can be empty.
        metrics = cleaning_report(
            deduplicated, files if "csv_text" in files.columns else deduplicated
        )
        written_count, quarantined_count, (report, _) = run_concurrently(
            files.sparkSession,
            lambda: csv_files.write_clean_csv(
                cleaned, f"{folder}/{CLEAN_CSV_DIR}", order_schema
            ),
            lambda: _write_quarantined_records(
                deduplicated, f"{folder}/{QUARANTINE_TABLE}"
            ),
            lambda: overwrite_snapshots(metrics, f"{folder}/{CLEANING_REPORT}"),
        )
        log_metrics("clean", report)
        log.info("clean: wrote %d postings", written_count)
    return CleanSummary(written_count, quarantined_count, report)
