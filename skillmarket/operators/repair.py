"""Repair duplicate jobs, dangling foreign keys and incorrect flags left in a warehouse by overlapping loads."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from skillmarket.operators.relational import salted_join
from skillmarket.schemas import TABLE_SCHEMAS
from skillmarket.sources.scratch import materialize
from skillmarket.sources.warehouse import Warehouse


class RepairResult(NamedTuple):
    """The repaired tables and the original version of every removed or modified row."""

    warehouse: Warehouse
    removed_jobs: DataFrame
    changed_jobs: DataFrame
    changed_skills: DataFrame


def _concat_reasons(**conditions: Column) -> Column:
    return concat_ws(
        ", ", *[when(condition, name) for name, condition in conditions.items()]
    ).alias("reason")


def _with_survivor_id(warehouse: Warehouse) -> DataFrame:
    """Return all jobs with ``has_company`` (the company exists) and ``survivor`` (the ID kept by deduplication)."""
    company_ids = warehouse.companies.select(
        "company_id", lit(True).alias("has_company")
    ).distinct()
    jobs = salted_join(
        warehouse.jobs, company_ids, "company_id", "job_id", "left"
    ).fillna({"has_company": False})
    groups = warehouse.jobs.groupBy("company_id", "title").agg(
        F.min("job_id").alias("lowest"), count("*").alias("n")
    )
    duplicate_groups = groups.filter(col("n") > 1).drop("n")
    joined = salted_join(
        materialize(jobs, "checked-jobs"),
        duplicate_groups,
        ["company_id", "title"],
        "job_id",
        "left",
    )
    survivor_id = coalesce(when(col("has_company"), col("lowest")), "job_id")
    return joined.select(
        *warehouse.jobs.columns, "has_company", survivor_id.alias("survivor")
    )


def plan_repair(warehouse: Warehouse) -> RepairResult:
    """Merge duplicate jobs into the one with the lowest ID, clear dangling references and recompute salary flags.

    Duplicates are jobs with the same title at the same existing company. The surviving job keeps its own values
    and inherits the duplicates' skills, so no company's skill set changes.
    """
    columns = TABLE_SCHEMAS["jobs"].names
    jobs = materialize(_with_survivor_id(warehouse), "survivors")
    surviving_jobs = jobs.filter("job_id = survivor")
    duplicate_jobs = jobs.filter("job_id != survivor")
    salary_flag = col("salary_min").isNotNull()
    repaired_columns = {
        "company_id": when(col("has_company"), col("company_id")),
        "has_salary_data": salary_flag,
    }
    job_change_reasons = _concat_reasons(
        dangling_company=col("company_id").isNotNull() & ~col("has_company"),
        salary_flag=~col("has_salary_data").eqNullSafe(salary_flag),
    )

    skill_counts = warehouse.job_skills.groupBy("job_id", "skill_name").agg(
        count("*").alias("copies")
    )
    skills = materialize(
        skill_counts.join(jobs.select("job_id", "survivor"), "job_id", "left"),
        "surviving-skills",
    )
    merged_skills = (
        skills.filter(isnotnull("survivor"))
        .select(col("survivor").alias("job_id"), "skill_name")
        .distinct()
    )
    skill_change_reasons = _concat_reasons(
        missing_job=isnull("survivor"),
        moved_to_twin=col("survivor") != col("job_id"),
        repeated=col("copies") > 1,
    )
    return RepairResult(
        Warehouse(
            warehouse.companies,
            surviving_jobs.withColumns(repaired_columns).select(*columns),
            merged_skills,
        ),
        duplicate_jobs.select(*columns, col("survivor").alias("absorbed_by")),
        surviving_jobs.select(*columns, job_change_reasons).filter("reason != ''"),
        skills.select("job_id", "skill_name", "copies", skill_change_reasons).filter(
            "reason != ''"
        ),
    )
