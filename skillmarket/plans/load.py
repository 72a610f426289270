"""Load postings into the warehouse.

Parquet has no multi-table transactions, and none are needed: parent tables are written first, and every
write inserts only missing rows. Loads are idempotent, so rerunning after a failure at any point produces the same
rows as an uninterrupted load. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from skillmarket.defaults import SKILLS
from skillmarket.functions.stats import sum_or_zero
from skillmarket.operators import loading
from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.relational import find_hot_keys_from_counts
from skillmarket.operators.tagging import Vocabulary
from skillmarket.operators.validation import count_constraint_violations
from skillmarket.plans.ingest import quarantine_invalid_records
from skillmarket.reporting import log, logged
from skillmarket.schemas import POSTING_SCHEMA
from skillmarket.session import run_concurrently
from skillmarket.sources.csv_files import read_clean_csv, get_record_order
from skillmarket.sources.scratch import (
    materialize,
    materialize_with_metrics,
    working_tables,
)
from skillmarket.sources.tables import BUILDS_DIR, append_new_rows, read_table
from skillmarket.sources.versions import new_version
from skillmarket.sources.warehouse import (
    create_warehouse,
    insert,
    open_warehouse,
    open_warehouse_or_empty,
)

REJECTED_POSTINGS_TABLE = "rejected_postings"
REJECTED_RECORDS_TABLE = "rejected_records"


class LoadStoppedError(RuntimeError):
    """Raised when ``stop_after`` interrupts a load between table writes."""


class WarehouseIntegrityError(RuntimeError):
    """Raised when tables violate a unique, not-null or foreign-key constraint, or a copy differs from its source."""


class LoadSummary(NamedTuple):
    """Counts of the companies, postings and skill mentions a load processed, and of the rows it inserted."""

    batch_companies: int
    batch_jobs: int
    batch_skills: int
    new_companies: int
    new_jobs: int
    new_skills: int


def insert_new_records(
    conformed: DataFrame,
    folder: str,
    order_by: Sequence[str],
    stop_after: str | None = None,
) -> LoadSummary:
    """Insert new records from ``conformed`` into the warehouse in ``folder``, creating it if needed.

    To test failure recovery, set ``stop_after`` to a table name to raise ``LoadStoppedError`` after writing it.
    """
    spark = conformed.sparkSession
    warehouse = open_warehouse_or_empty(spark, folder)
    metric_exprs = {
        "batch_jobs": sum_or_zero("postings"),
        "batch_skills": sum_or_zero("mentions"),
    }
    (batch, batch_metrics), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            loading.aggregate_postings_to_jobs(conformed, order_by),
            "load-batch",
            **metric_exprs,
        ),
        lambda: create_warehouse(spark, folder),
    )

    def write_table(name: str, new_rows: DataFrame) -> int:
        inserted_count = insert(new_rows, folder, name)
        if name == stop_after:
            raise LoadStoppedError(f"stopped after writing {name}")
        return inserted_count

    def write_companies() -> tuple[int, int, list[str]]:
        job_counts, metrics = materialize_with_metrics(
            batch.groupBy("company_name").count(), "employers", names=count("*")
        )
        inserted_count = write_table(
            "companies", loading.load_companies(job_counts, warehouse)
        )
        return (
            metrics["names"],
            inserted_count,
            find_hot_keys_from_counts(job_counts, "company_name", "count"),
        )

    (company_count, new_company_count, hot_keys), resolved_jobs = run_concurrently(
        spark, write_companies, lambda: loading.resolve_ids(batch, warehouse)
    )
    summary = LoadSummary(
        batch_companies=company_count,
        **batch_metrics,
        new_companies=new_company_count,
        new_jobs=write_table(
            "jobs",
            loading.load_jobs(
                resolved_jobs, read_table(spark, folder, "companies"), hot_keys
            ),
        ),
        new_skills=write_table(
            "job_skills",
            loading.get_job_skills_to_insert(resolved_jobs, warehouse.job_skills),
        ),
    )
    log.info("load: %s", summary)
    return summary


def write_rejects(
    postings: DataFrame, path: str, key_columns: Sequence[str] = loading.SNAPSHOT_ORDER
) -> int:
    """Append rejected postings to the table at ``path``, skipping existing keys. Return the number added."""
    rejects = loading.rejected_postings(postings).select(
        *key_columns, *POSTING_SCHEMA.names, "reject_reason"
    )
    return append_new_rows(rejects, path, key_columns)


def load_postings(
    postings: DataFrame,
    folder: str,
    order_by: Sequence[str] = loading.SNAPSHOT_ORDER,
    stop_after: str | None = None,
) -> LoadSummary:
    """Load clean postings from any number of snapshots, with the same result as loading them sequentially.

    Postings without a title go to ``rejected_postings`` in the same folder.
    """
    with logged("load"), working_tables():
        rejected_count, summary = run_concurrently(
            postings.sparkSession,
            lambda: write_rejects(
                postings, f"{folder}/{REJECTED_POSTINGS_TABLE}", order_by
            ),
            lambda: insert_new_records(
                loading.conform_jobs(postings, order_by), folder, order_by, stop_after
            ),
        )
        log.info("load: rejected %d further postings", rejected_count)
    return summary


def load_csv_files(files: DataFrame, folder: str) -> LoadSummary:
    """Load clean CSV files, either delivered or written by the clean stage, using the skills they already list.

    Invalid records go to ``rejected_records``.
    """
    order_by = [
        *(["snapshot_id"] if "snapshot_id" in files.columns else []),
        *get_record_order(files).names,
    ]
    with logged("load"), working_tables():
        valid_records, _ = quarantine_invalid_records(
            read_clean_csv(files).drop("description"),
            f"{folder}/{REJECTED_RECORDS_TABLE}",
        )
        return insert_new_records(
            loading.conform_jobs(valid_records, order_by), folder, order_by
        )


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``WarehouseIntegrityError`` unless ``violations``, a DataFrame of ``rule`` and ``rows``, is empty."""
    with logged("verify"):
        if violation_counts := dict(violations.collect()):
            raise WarehouseIntegrityError(
                f"rows breaking each rule: {violation_counts}"
            )


def build_warehouse(
    raw: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> LoadSummary:
    """Rebuild the warehouse in ``folder`` from scratch by cleaning and loading every snapshot in ``raw``.

    Each build is written with its rejected postings to a new subfolder of ``builds``, and is published only after its
    constraints are validated. Until then, or if the build fails, readers and loads use the previous tables.
    """
    spark = raw.sparkSession
    with new_version(spark, f"{folder}/{BUILDS_DIR}") as build_path:
        summary = load_postings(clean_postings(raw, vocabulary), build_path)
        require_no_violations(
            count_constraint_violations(open_warehouse(spark, build_path))
        )
    return summary


def retag_warehouse(
    raw: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Backfill missing skills for existing jobs after the vocabulary is extended, and return the inserted rows.

    The warehouse does not store descriptions, so they are read from ``raw``. No jobs or companies are added.
    """
    with logged("retag"):
        conformed = loading.conform_jobs(clean_postings(raw, vocabulary))
        new_skills = materialize(
            loading.find_missing_job_skills(
                conformed, open_warehouse(raw.sparkSession, folder)
            ),
            "new-skills",
        )
        log.info("retag: added %d skills", insert(new_skills, folder, "job_skills"))
    return new_skills
