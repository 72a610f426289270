"""Compute the warehouse rows to insert for a batch of clean postings.

Loads are insert-only. A job is keyed by company and title, regardless of location. It keeps the values of its
first posting and accumulates the skills of all its postings. If overlapping loads created duplicate jobs,
the lowest id is canonical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from skillmarket.functions.skill_lists import coalesce_skills, collect_skill_set
from skillmarket.functions.stats import count_unexploded, sum_or_zero
from skillmarket.functions.values import (
    parse_numeric_flag,
    parse_posting_date,
    round_to_cents,
)
from skillmarket.operators.job_views import with_skills
from skillmarket.operators.relational import (
    generate_surrogate_id,
    join_lookup,
    salted_join,
)
from skillmarket.operators.tagging import unnest_skills
from skillmarket.schemas import JOB_KEY, TABLE_SCHEMAS
from skillmarket.sources.scratch import materialize
from skillmarket.sources.warehouse import Warehouse

SNAPSHOT_ORDER = ("snapshot_id", "ingest_seq")

JOB_VALUE_COLUMNS = (
    "location",
    "salary_min",
    "salary_max",
    "has_salary_data",
    "salary_is_predicted",
    "created_date",
    "category",
)


def conform_jobs(
    postings: DataFrame, order: Sequence[str] = SNAPSHOT_ORDER
) -> DataFrame:
    """Conform loadable clean postings to the warehouse's column names and types, dropping descriptions."""
    conformed_columns = {
        "company_name": col("company"),
        "salary_min": round_to_cents("salary_min"),
        "salary_max": round_to_cents("salary_max"),
        "salary_is_predicted": parse_numeric_flag("salary_is_predicted"),
        "created_date": parse_posting_date(),
    }
    loadable = postings.filter(col("title").isNotNull())
    return loadable.withColumns(conformed_columns).select(
        *order, *JOB_KEY, *JOB_VALUE_COLUMNS, "extracted_skills"
    )


def rejected_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that ``conform_jobs`` filters out, with their ``reject_reason``."""
    return postings.filter(col("title").isNull()).withColumn(
        "reject_reason", lit("missing_title")
    )


def prune_descriptions_for_load(postings: DataFrame) -> DataFrame:
    """Null out ``description`` on loadable postings, since a load only reads it for rejected ones."""
    is_loadable = col("title").isNotNull()
    return (
        postings.filter(is_loadable)
        .drop("description")
        .unionByName(postings.filter(~is_loadable), allowMissingColumns=True)
    )


def aggregate_postings_to_jobs(
    rows: DataFrame, order: Sequence[str] = SNAPSHOT_ORDER
) -> DataFrame:
    """Aggregate conformed ``rows`` to one row per job, with ``skills`` and counts of ``postings`` and ``mentions``."""
    return (
        rows.select(
            "*", posexplode_outer("extracted_skills").alias("position", "skill_name")
        )
        .groupBy(*JOB_KEY)
        .agg(
            min_by(struct(*JOB_VALUE_COLUMNS), struct(*order)).alias("first"),
            collect_skill_set().alias("skills"),
            count_unexploded("position").alias("postings"),
            count("skill_name").alias("mentions"),
        )
        .select(*JOB_KEY, "first.*", "skills", "postings", "mentions")
    )


def lookup_existing_job_ids(
    warehouse: Warehouse, batch: DataFrame | None = None
) -> DataFrame:
    """Return the canonical ``job_id`` for each existing company name and title.

    Pass a materialized ``batch`` to restrict the lookup to its companies. If there are few of them, other
    companies' jobs are filtered out during the scan.
    """
    companies = warehouse.companies
    if batch is not None:
        batch_companies = batch.select("company_name").distinct()
        companies = materialize(
            companies.join(batch_companies, "company_name", "left_semi"),
            "batch-companies",
        )
    jobs_with_company = join_lookup(warehouse.jobs, companies, "company_id", "job_id")
    return jobs_with_company.groupBy(*JOB_KEY).agg(F.min("job_id").alias("job_id"))


def _get_max_id(
    id_column: str, parent_table: DataFrame, child_table: DataFrame
) -> Column:
    """Return the highest id in use, including dangling foreign keys so that new rows never match orphaned ones."""
    ids = parent_table.select(id_column).union(child_table.select(id_column))
    return coalesce(ids.agg(F.max(id_column)).scalar(), lit(0))


def resolve_ids(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each job its existing ``job_id``, or generate an unused one and flag the job as ``is_new``.

    ``batch`` is the materialized output of ``aggregate_postings_to_jobs``. Ids are generated only for new jobs,
    and the lookup is skipped if the warehouse has no jobs.
    """
    existing_jobs = batch.limit(0).withColumn("job_id", lit(0).cast("bigint"))
    if not warehouse.jobs.isEmpty():
        job_ids = materialize(lookup_existing_job_ids(warehouse, batch), "stored-ids")
        existing_jobs = batch.join(job_ids, list(JOB_KEY))
        batch = batch.join(job_ids, list(JOB_KEY), "left_anti")
    new_id = generate_surrogate_id(
        JOB_KEY, _get_max_id("job_id", warehouse.jobs, warehouse.job_skills)
    )
    new_jobs = materialize(batch.withColumn("job_id", new_id), "new-jobs")
    return new_jobs.withColumn("is_new", lit(True)).unionByName(
        existing_jobs.withColumn("is_new", lit(False))
    )


def load_companies(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows to insert into ``companies``: the batch's new company names, with new surrogate ids."""
    new_companies = (
        batch.select("company_name")
        .distinct()
        .join(warehouse.companies, "company_name", "left_anti")
    )
    new_id = generate_surrogate_id(
        ["company_name"], _get_max_id("company_id", warehouse.companies, warehouse.jobs)
    )
    return new_companies.select(new_id.alias("company_id"), "company_name")


def load_jobs(
    resolved_jobs: DataFrame, companies: DataFrame, hot: list[str] | None = None
) -> DataFrame:
    """Return the rows to insert into ``jobs``.

    ``companies`` must already contain every company name in the batch. ``hot`` lists the names that are hot join keys.
    """
    company_ids = companies.groupBy("company_name").agg(
        F.min("company_id").alias("company_id")
    )
    return salted_join(
        resolved_jobs.filter("is_new"), company_ids, "company_name", "job_id", hot=hot
    ).select(*TABLE_SCHEMAS["jobs"].names)


def get_job_skills_to_insert(
    resolved_jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Return the rows to insert into ``job_skills``, for both new and existing jobs."""
    batch_skills = resolved_jobs.select("job_id", explode("skills").alias("skill_name"))
    return batch_skills.join(job_skills, ["job_id", "skill_name"], "left_anti")


def find_missing_job_skills(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the skills in conformed ``rows`` that existing warehouse jobs lack, with their ``first_snapshot_id``."""
    return (
        unnest_skills(rows)
        .groupBy(*JOB_KEY, "skill_name")
        .agg(F.min("snapshot_id").alias("first_snapshot_id"))
        .join(lookup_existing_job_ids(warehouse), list(JOB_KEY))
        .join(warehouse.job_skills, ["job_id", "skill_name"], "left_anti")
        .select("job_id", "skill_name", "first_snapshot_id")
    )


def load_summary(clean_postings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the rows that would be processed and inserted per snapshot if the snapshots were loaded in order.

    Each insert is attributed to the first snapshot that contains the row, so no load has to be replayed.
    """
    columns = [
        "snapshot_id",
        col("company").alias("company_name"),
        "title",
        "extracted_skills",
    ]
    postings = materialize(clean_postings.select(*columns), "load-summary")
    is_loadable = col("title").isNotNull()
    processed_counts = postings.groupBy("snapshot_id").agg(
        count_if(~is_loadable).alias("rejected"),
        count_distinct(when(is_loadable, col("company_name"))).alias("batch_companies"),
        count_if(is_loadable).alias("batch_jobs"),
        sum_or_zero(when(is_loadable, size("extracted_skills"))).alias("batch_skills"),
    )
    first_snapshot = F.min("snapshot_id").alias("snapshot_id")
    new_companies = (
        postings.filter(is_loadable)
        .groupBy("company_name")
        .agg(first_snapshot)
        .join(warehouse.companies, "company_name", "left_anti")
        .groupBy("snapshot_id")
        .agg(count("*").alias("new_companies"))
    )
    # Append a null skill as a sentinel for each job, so that one join identifies both new jobs and new skills.
    skill = col("skill_name")
    new_jobs_and_skills = (
        postings.filter(is_loadable)
        .withColumn("skill_name", explode(array_append("extracted_skills", lit(None))))
        .groupBy(*JOB_KEY, "skill_name")
        .agg(first_snapshot)
        .join(
            with_skills(lookup_existing_job_ids(warehouse), warehouse.job_skills),
            list(JOB_KEY),
            "left",
        )
        .groupBy("snapshot_id")
        .agg(
            count_if(skill.isNull() & col("job_id").isNull()).alias("new_jobs"),
            count_if(~array_contains(coalesce_skills("skills"), skill)).alias(
                "new_skills"
            ),
        )
    )
    summary = processed_counts.join(new_companies, "snapshot_id", "left").join(
        new_jobs_and_skills, "snapshot_id", "left"
    )
    return summary.fillna(0)
