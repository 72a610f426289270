"""Joins across the three warehouse tables, shared by reports and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, isnull, lit, size

from skillmarket.functions.skill_lists import coalesce_skills, collect_skill_set
from skillmarket.functions.stats import sum_or_zero
from skillmarket.operators.relational import salted_join
from skillmarket.sources.warehouse import Warehouse


def collect_skills_per_job(job_skills: DataFrame) -> DataFrame:
    """Return a sorted ``skills`` array for each ``job_id`` with at least one skill."""
    return job_skills.groupBy("job_id").agg(collect_skill_set().alias("skills"))


def deduplicate_job_skills(job_skills: DataFrame) -> DataFrame:
    """Deduplicate ``job_skills`` per job, so that a subsequent join on ``job_id`` needs no extra shuffle."""
    return collect_skills_per_job(job_skills).select(
        "job_id", explode("skills").alias("skill_name")
    )


def with_skills(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add each job's sorted ``skills`` array, which is empty for jobs with no skills."""
    return jobs.join(collect_skills_per_job(job_skills), "job_id", "left").withColumn(
        "skills", coalesce_skills("skills")
    )


def with_skill_flag(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add a ``has_skill`` flag, which is cheaper than collecting the ``skills`` array."""
    skill_flags = job_skills.select("job_id", lit(True).alias("has_skill")).distinct()
    return jobs.join(skill_flags, "job_id", "left").fillna({"has_skill": False})


def with_company_name(
    jobs: DataFrame, companies: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each job's ``company_name``, using a salted join to handle skew from large agencies."""
    return salted_join(jobs, companies, "company_id", "job_id", how)


def company_skill_sets(warehouse: Warehouse) -> DataFrame:
    """Return a sorted ``skills`` array for each ``company_name`` with at least one skill."""
    skills = (
        warehouse.jobs.join(warehouse.job_skills, "job_id")
        .select("company_id", "skill_name")
        .distinct()
    )
    return (
        skills.join(warehouse.companies, "company_id")
        .groupBy("company_name")
        .agg(collect_skill_set().alias("skills"))
    )


def job_details(warehouse: Warehouse) -> DataFrame:
    """Return every job with its ``company_name`` and ``skills``."""
    return with_skills(
        with_company_name(warehouse.jobs, warehouse.companies), warehouse.job_skills
    )


def job_skill_extract(warehouse: Warehouse) -> DataFrame:
    """Build a denormalized table for BI tools: one row per job and skill, or one row for a job with no skills."""
    return job_details(warehouse).select(
        "job_id",
        explode_outer("skills").alias("skill_name"),
        "title",
        "company_name",
        "location",
        "category",
        "created_date",
        "has_salary_data",
        col("salary_min").cast("double"),
        col("salary_max").cast("double"),
        size("skills").alias("skill_count"),
    )


def jobs_after_load(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return ``job_details`` for ``after``, with ``stored_job_id`` set for jobs that already exist in ``before``."""
    existing_ids = before.jobs.select("job_id", col("job_id").alias("stored_job_id"))
    return job_details(after).join(existing_ids, "job_id", "left")


def jobs_changed_by_load(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the jobs that are new in ``after`` or gained a skill, with their ``added_skills``."""
    added_skills = after.job_skills.join(
        before.job_skills, ["job_id", "skill_name"], "left_anti"
    )
    jobs = jobs_after_load(before, Warehouse(after.companies, after.jobs, added_skills))
    is_changed = col("stored_job_id").isNull() | (size("skills") > 0)
    return jobs.filter(is_changed).withColumnRenamed("skills", "added_skills")


def company_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the jobs (``job_count``) and job-skill rows (``skill_rows``) for each company name."""
    counts_by_id = (
        warehouse.jobs.join(
            warehouse.job_skills.groupBy("job_id").count(), "job_id", "left"
        )
        .groupBy("company_id")
        .agg(count("*").alias("job_count"), F.sum("count").alias("skill_rows"))
    )
    by_name = warehouse.companies.join(counts_by_id, "company_id", "left").groupBy(
        "company_name"
    )
    return by_name.agg(
        sum_or_zero("job_count").alias("job_count"),
        sum_or_zero("skill_rows").alias("skill_rows"),
    )


def companies_after_load(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return ``company_sizes`` for ``after``, with an ``is_new`` flag for companies not in ``before``."""
    existing_names = before.companies.select(
        "company_name", lit(True).alias("was_stored")
    ).distinct()
    companies = company_sizes(after).join(existing_names, "company_name", "left")
    return companies.select(
        "company_name", isnull("was_stored").alias("is_new"), "job_count", "skill_rows"
    )
