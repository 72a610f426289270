"""Data quality checks for incoming postings and warehouse tables."""

from pyspark.sql import DataFrame

from skillmarket.operators.validation import (
    count_constraint_violations,
    find_posting_violations,
    find_integrity_issues,
)
from skillmarket.plans.load import REJECTED_POSTINGS_TABLE, write_rejects
from skillmarket.reporting import logged, write_report
from skillmarket.session import run_concurrently
from skillmarket.sources.warehouse import Warehouse


def validate_postings(raw: DataFrame, fetch_runs: DataFrame, folder: str) -> DataFrame:
    """Return all rule violations, write per-snapshot counts to ``broken_rules``, and quarantine unloadable rows."""
    with logged("validate"):
        violations = find_posting_violations(raw, fetch_runs)
        counts = (
            violations.groupBy("snapshot_id", "rule")
            .count()
            .orderBy("snapshot_id", "rule")
        )
        run_concurrently(
            raw.sparkSession,
            lambda: write_rejects(raw, f"{folder}/{REJECTED_POSTINGS_TABLE}"),
            lambda: write_report(counts, folder, "broken_rules"),
        )
    return violations


def check_warehouse(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the ``broken_constraints`` report to ``folder`` and return row-level findings. No table is modified."""
    with logged("integrity check"):
        write_report(
            count_constraint_violations(warehouse), folder, "broken_constraints"
        )
    return find_integrity_issues(warehouse)
