"""Demand metrics by skill, city, category, role and employer, reported with their sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    grouping,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    substring_index,
    try_divide,
    when,
)

from skillmarket.defaults import COUNTRY_LOCATIONS
from skillmarket.functions.skill_lists import coalesce_skills, collect_skill_set
from skillmarket.functions.stats import (
    count_unexploded,
    percent,
    sum_or_zero,
    wilson_interval,
)
from skillmarket.functions.text import normalize_title
from skillmarket.functions.values import is_city, is_unknown_category
from skillmarket.operators.job_views import (
    company_skill_sets,
    deduplicate_job_skills,
    with_company_name,
    with_skill_flag,
)
from skillmarket.operators.quantiles import compute_exact_median
from skillmarket.operators.relational import row_count, get_top_n, get_top_n_per_group
from skillmarket.schemas import JOB_KEY
from skillmarket.sources.scratch import materialize_with_metrics
from skillmarket.sources.warehouse import Warehouse


def _count_jobs(jobs: DataFrame, *keys: str) -> DataFrame:
    return jobs.groupBy(*keys).agg(count("*").alias("job_count"))


def city_postings(
    jobs: DataFrame, exclude: Sequence[str] = COUNTRY_LOCATIONS
) -> DataFrame:
    """Filter to jobs whose location is known and more specific than a country."""
    return jobs.filter(is_city(exclude))


def list_cities(jobs: DataFrame) -> DataFrame:
    """Return the distinct city locations in ascending code point order."""
    return city_postings(jobs).select("location").distinct().orderBy("location")


def kpi_totals(warehouse: Warehouse) -> DataFrame:
    """Return a single row with ``total_jobs`` and ``total_companies``."""
    totals = warehouse.jobs.agg(count("*").alias("total_jobs"))
    return totals.withColumn("total_companies", row_count(warehouse.companies))


def skill_mentions(job_skills: DataFrame) -> DataFrame:
    """Count ``mentions`` per detected skill. Mentions count jobs, not occurrences in the text."""
    return job_skills.groupBy("skill_name").agg(count("*").alias("mentions"))


def top_skills(job_skills: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` skills by mentions. As in all rankings, ties are broken by name, ascending."""
    return get_top_n(skill_mentions(job_skills), n, -col("mentions"), "skill_name")


def top_cities(jobs: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by job count."""
    return get_top_n(
        _count_jobs(city_postings(jobs), "location"), n, -col("job_count"), "location"
    )


def top_companies(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies by job count, aggregating jobs before joining company names."""
    counts = _count_jobs(warehouse.jobs, "company_id").join(
        warehouse.companies, "company_id"
    )
    by_name = counts.groupBy("company_name").agg(F.sum("job_count").alias("job_count"))
    return get_top_n(by_name, n, -col("job_count"), "company_name")


def top_skills_of_postings(postings: DataFrame, n: int = 10) -> DataFrame:
    """Compute ``top_skills`` directly from conformed postings, with skill coverage as the counts are lower bounds."""
    jobs = (
        postings.withColumn("skill_name", explode_outer("extracted_skills"))
        .groupBy(*JOB_KEY)
        .agg(collect_skill_set().alias("skills"))
    )
    # Also count each job once under its first skill (or null), so the totals are computed in the same pass.
    counts = (
        jobs.select(posexplode_outer("skills").alias("position", "skill_name"))
        .groupBy("skill_name")
        .agg(
            count("skill_name").alias("mentions"),
            count_unexploded("position").alias("jobs"),
        )
    )
    has_mentions = col("mentions") > 0
    metrics = {
        "jobs_with_skill": sum_or_zero(when(has_mentions, col("jobs"))),
        "total_jobs": sum_or_zero("jobs"),
    }
    materialized, metric_values = materialize_with_metrics(
        counts, "skill-counts", **metrics
    )
    ranking = get_top_n(
        materialized.filter(has_mentions).drop("jobs"),
        n,
        -col("mentions"),
        "skill_name",
    )
    return ranking.withColumns(
        {name: lit(metric_values[name]).cast("bigint") for name in metrics}
    )


def jobs_by_category(jobs: DataFrame) -> DataFrame:
    """Return the job count and percentage per category, largest first, including ``Unknown`` and null."""
    counts = _count_jobs(jobs, "category").withColumn(
        "pct", percent("job_count", row_count(jobs))
    )
    return counts.orderBy(desc("job_count"), "category")


def jobs_by_city(warehouse: Warehouse, city: str) -> DataFrame:
    """Return the title, employer and category of jobs that have a company and whose location equals ``city``."""
    city_jobs = warehouse.jobs.filter(col("location") == city)
    return with_company_name(city_jobs, warehouse.companies, "inner").select(
        "title", "company_name", "category"
    )


def city_job_count(warehouse: Warehouse, city: str) -> DataFrame:
    """Return a single row with the ``job_count`` of ``jobs_by_city``, which is 0 for an unknown city."""
    per_company = _count_jobs(
        warehouse.jobs.filter(col("location") == city), "company_id"
    )
    return per_company.join(warehouse.companies, "company_id", "left_semi").agg(
        sum_or_zero("job_count").alias("job_count")
    )


def daily_counts(jobs: DataFrame) -> DataFrame:
    """Count jobs per ``created_date``. Days without jobs are omitted, and null dates are grouped into one row."""
    return _count_jobs(jobs, "created_date")


def demand_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate job, employer and completeness counts over a cube of category, location and month."""
    return (
        with_skill_flag(warehouse.jobs, warehouse.job_skills)
        .withColumn(
            "created_month", substring_index(col("created_date").cast("string"), "-", 2)
        )
        .cube("category", "location", "created_month")
        .agg(
            (grouping("category") == 0).alias("by_category"),
            (grouping("location") == 0).alias("by_location"),
            (grouping("created_month") == 0).alias("by_month"),
            count("*").alias("job_count"),
            count_distinct("company_id").alias("company_count"),
            count_if("has_skill").alias("jobs_with_skill"),
            count_if("has_salary_data").alias("jobs_with_salary"),
        )
        .select(
            *(
                "by_category",
                "by_location",
                "by_month",
                "category",
                "location",
                "created_month",
            ),
            *("job_count", "company_count", "jobs_with_skill", "jobs_with_salary"),
        )
    )


def _mentions_by(jobs: DataFrame, job_skills: DataFrame, key: str) -> DataFrame:
    mentions = jobs.join(deduplicate_job_skills(job_skills), "job_id")
    return mentions.groupBy(key, "skill_name").agg(count("*").alias("mentions"))


def top_skills_by_city(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return each city's top ``n`` skills, with its total job count and the number of jobs with any skill."""
    jobs = city_postings(warehouse.jobs)
    sample_sizes = (
        with_skill_flag(jobs, warehouse.job_skills)
        .groupBy("location")
        .agg(
            count_if("has_skill").alias("jobs_with_skill"),
            count("*").alias("city_jobs"),
        )
    )
    mentions = _mentions_by(jobs, warehouse.job_skills, "location")
    ranking = get_top_n_per_group(
        mentions, ["location"], n, desc("mentions"), "skill_name"
    )
    return ranking.select("location", "place", "skill_name", "mentions").join(
        sample_sizes, "location"
    )


def skill_share_by_category(warehouse: Warehouse) -> DataFrame:
    """Compute each skill's share of a category's jobs, with a 95% Wilson interval to show sampling uncertainty."""
    category_totals = warehouse.jobs.groupBy(col("category").alias("sized")).agg(
        count("*").alias("category_jobs")
    )
    low, high = wilson_interval(col("share"), col("category_jobs"))
    return (
        _mentions_by(warehouse.jobs, warehouse.job_skills, "category")
        .join(category_totals, col("category").eqNullSafe(col("sized")))
        .drop("sized")
        .withColumn("share", col("mentions") / col("category_jobs"))
        .withColumns({"share_low": low, "share_high": high})
    )


def role_demand(warehouse: Warehouse) -> DataFrame:
    """Return the job count, employer count and top skill per role, where a role is a normalized title."""
    jobs = warehouse.jobs.withColumn("role", normalize_title("title"))
    top_skill_by_role = (
        _mentions_by(warehouse.jobs, warehouse.job_skills, "title")
        .groupBy(normalize_title("title").alias("role"), "skill_name")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("role")
        .agg(
            min_by("skill_name", struct(-col("mentions"), "skill_name")).alias(
                "top_skill"
            )
        )
    )
    return (
        with_skill_flag(jobs, warehouse.job_skills)
        .groupBy("role")
        .agg(
            count("*").alias("job_count"),
            count_distinct("company_id").alias("company_count"),
            count_if("has_skill").alias("jobs_with_skill"),
        )
        .join(top_skill_by_role, "role", "left")
    )


def salary_by_skill(warehouse: Warehouse) -> DataFrame:
    """Compute the mean and exact median ``salary_min`` per skill, with sample sizes since few jobs list a salary."""
    jobs = warehouse.jobs.join(deduplicate_job_skills(warehouse.job_skills), "job_id")
    has_salary = col("salary_min").isNotNull()
    return (
        jobs.groupBy("skill_name")
        .agg(
            count("*").alias("job_count"),
            count("salary_min").alias("with_salary"),
            percent(count("salary_min"), count("*")).alias("salary_pct"),
            count_if(has_salary & col("salary_is_predicted")).alias("predicted"),
            try_divide(F.sum("salary_min").cast("double"), count("salary_min")).alias(
                "mean_salary"
            ),
        )
        .join(
            compute_exact_median(jobs, "skill_name", "salary_min", band_width=100),
            "skill_name",
            "left",
        )
        .withColumnRenamed("median", "median_salary")
    )


def company_profiles(warehouse: Warehouse) -> DataFrame:
    """Build a hiring profile (cities, date range, data completeness) per company name, including those with no jobs."""
    count_conditions = {
        "job_count": lit(True),
        "jobs_with_skill": col("has_skill"),
        "jobs_with_salary": col("has_salary_data"),
        "unknown_category_jobs": is_unknown_category(),
    }
    aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[sum_or_zero(name).alias(name) for name in count_conditions],
    ]
    # Pre-aggregate per city before joining company names to avoid skew from agencies with many jobs.
    per_city = (
        with_skill_flag(warehouse.jobs, warehouse.job_skills)
        .withColumns(
            {
                name: condition.cast("int")
                for name, condition in count_conditions.items()
            }
        )
        .withColumns(dict.fromkeys(("first_date", "last_date"), col("created_date")))
        .groupBy("company_id", when(is_city(), col("location")).alias("city"))
        .agg(*aggs)
    )
    city_sort_key = when(col("city").isNotNull(), struct(-col("job_count"), "city"))
    return (
        warehouse.companies.join(per_city, "company_id", "left")
        .groupBy("company_name", "city")
        .agg(*aggs)
        .groupBy("company_name")
        .agg(
            count("city").alias("city_count"),
            min_by("city", city_sort_key).alias("top_city"),
            *aggs,
        )
        .join(company_skill_sets(warehouse), "company_name", "left")
        .withColumn("skill_count", size(coalesce_skills("skills")).cast("bigint"))
        .select(
            *(
                "company_name",
                "job_count",
                "city_count",
                "top_city",
                "first_date",
                "last_date",
            ),
            *(
                "skill_count",
                "jobs_with_skill",
                "jobs_with_salary",
                "unknown_category_jobs",
            ),
        )
    )
