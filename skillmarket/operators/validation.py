"""Data quality rules for raw postings before a load and for the warehouse after it."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from skillmarket.functions.values import parse_posting_date, utc_date
from skillmarket.operators.cleaning import flag_salary
from skillmarket.operators.relational import broadcast_if_small, salted_join
from skillmarket.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS
from skillmarket.sources.warehouse import Warehouse

# The only rule that prevents a posting from being loaded when violated.
BLOCKING_RULE = "missing_title"

UNIQUE_KEYS = (*PRIMARY_KEYS.items(), ("companies", ("company_name",)))
FOREIGN_KEYS = (("jobs", "company_id", "companies"), ("job_skills", "job_id", "jobs"))


def _explode_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits the name of each rule the row violates."""
    return explode(
        array_compact(
            array(*[when(is_violated, name) for name, is_violated in rules.items()])
        )
    )


def with_fetch_date(
    df: DataFrame, fetch_runs: DataFrame, snapshot_column: str = "snapshot_id"
) -> DataFrame:
    """Add the UTC ``fetch_date`` of the snapshot in ``snapshot_column``, or null if it has no matching fetch run."""
    fetch_dates = fetch_runs.select(
        col("snapshot_id").alias(snapshot_column),
        utc_date("started_at").alias("fetch_date"),
    )
    return df.join(broadcast_if_small(fetch_dates), snapshot_column, "left")


def find_posting_violations(raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Return one row per raw posting and violated ``rule``, with a ``blocks_load`` flag."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    rules = {
        BLOCKING_RULE: col("title").isNull(),
        "missing_company": col("company").isNull(),
        "bad_date": col("date").isNull(),
        "future_date": col("date") > col("fetch_date"),
        "salary_not_positive": (salary_min <= 0) | (salary_max <= 0),
        "salary_reversed": salary_min > salary_max,
        "lone_salary_max": salary_min.isNull() & salary_max.isNotNull(),
    }
    return (
        with_fetch_date(flag_salary(raw), fetch_runs)
        .withColumn("date", parse_posting_date())
        .select(
            "ingest_seq", _explode_violated_rules(rules).alias("rule"), "snapshot_id"
        )
        .withColumn("blocks_load", col("rule") == BLOCKING_RULE)
    )


def find_integrity_issues(warehouse: Warehouse) -> DataFrame:
    """Return a ``finding`` and ``row_id`` for each orphaned row, duplicate job and incorrect salary flag."""
    companies, jobs, job_skills = warehouse

    def label_ids(finding: str, ids: DataFrame) -> DataFrame:
        return ids.select(lit(finding), "*")

    has_company = col("company_id").isNotNull()
    rules = {
        "job_without_company": ~has_company,
        "dangling_company": has_company & col("known").isNull(),
        "salary_flag": ~col("has_salary_data").eqNullSafe(
            col("salary_min").isNotNull()
        ),
    }
    company_keys = companies.select("company_id", lit(True).alias("known"))
    row_findings = salted_join(
        jobs, company_keys, "company_id", "job_id", "left"
    ).select(_explode_violated_rules(rules), "job_id")
    # All rows except each group's lowest id are duplicates. Joining on the id avoids skew from large groups.
    first_jobs = (
        jobs.filter(has_company)
        .groupBy("title", "company_id")
        .agg(F.min("job_id").alias("job_id"))
    )
    duplicate_job_ids = (
        jobs.filter(has_company)
        .select("job_id")
        .join(first_jobs, "job_id", "left_anti")
    )
    dangling_job_ids = (
        job_skills.select("job_id").distinct().join(jobs, "job_id", "left_anti")
    )
    company_job_counts = companies.select("company_id").join(
        _count_rows_per_key(jobs, "company_id"), "company_id", "left"
    )
    return (
        row_findings.toDF("finding", "row_id")
        .union(label_ids("twin_job", duplicate_job_ids))
        .union(label_ids("dangling_skill", dangling_job_ids))
        .union(
            label_ids(
                "company_without_jobs",
                company_job_counts.filter(col("rows").isNull()).drop("rows"),
            )
        )
    )


def _count_rows_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(count("*").alias("rows"))


def count_constraint_violations(
    warehouse: Warehouse, unique_keys: Sequence[tuple] = UNIQUE_KEYS
) -> DataFrame:
    """Count the offending ``rows`` for each violated unique, not-null or foreign-key ``rule``."""
    tables = warehouse.by_name()
    violations = []
    for name, key in unique_keys:
        duplicate_keys = _count_rows_per_key(tables[name], *key).filter(col("rows") > 1)
        violations.append(
            duplicate_keys.select(lit(f"unique {name}({', '.join(key)})"), "rows")
        )
    for name, columns in REQUIRED_COLUMNS.items():
        null_checks = {
            f"not null {name}({column})": col(column).isNull() for column in columns
        }
        violations.append(
            tables[name].select(_explode_violated_rules(null_checks), lit(1))
        )
    for name, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(column, lit(True).alias("known"))
        references = _count_rows_per_key(
            tables[name].filter(col(column).isNotNull()), column
        ).join(parent_keys, column, "left")
        violations.append(
            references.filter(col("known").isNull()).select(
                lit(f"foreign key {name}({column})"), "rows"
            )
        )
    return (
        reduce(DataFrame.union, violations)
        .toDF("rule", "rows")
        .groupBy("rule")
        .agg(F.sum("rows").alias("rows"))
    )
