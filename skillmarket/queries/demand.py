"""Demand rankings and aggregations over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from skillmarket.operators import dashboard, demand, skill_sets
from skillmarket.queries.common import flat
from skillmarket.reporting import log_metrics
from skillmarket.sources.tables import read_table
from skillmarket.sources.warehouse import open_warehouse

DEFAULT_CITY = "Berlin"


def dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's initial data: totals, top skills, and the city, company and skill lists."""
    return dashboard.dashboard_metrics(open_warehouse(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total job and company counts."""
    return demand.kpi_totals(open_warehouse(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` skills by job count."""
    return demand.top_skills(read_table(spark, data_dir, "job_skills"), n)


def top_cities(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by job count."""
    return demand.top_cities(read_table(spark, data_dir, "jobs"), n)


def top_companies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies by job count."""
    return demand.top_companies(open_warehouse(spark, data_dir), n)


def jobs_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per category, including jobs with an unknown category."""
    return demand.jobs_by_category(read_table(spark, data_dir, "jobs"))


def city_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with a city-level location, excluding those that list only the country."""
    return demand.city_postings(read_table(spark, data_dir, "jobs")).select(
        "job_id", "title", "location"
    )


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities available for filtering."""
    return demand.list_cities(read_table(spark, data_dir, "jobs"))


def jobs_by_city(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the jobs in ``city`` with their employer and category, and log the job count."""
    warehouse = open_warehouse(spark, data_dir)
    log_metrics(f"jobs listed for {city!r}", demand.city_job_count(warehouse, city))
    return demand.jobs_by_city(warehouse, city)


def city_job_count(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count the jobs listed for ``city``."""
    return demand.city_job_count(open_warehouse(spark, data_dir), city)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per posting date."""
    return demand.daily_counts(read_table(spark, data_dir, "jobs"))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by category, location and month, including all subtotals."""
    return demand.demand_cube(open_warehouse(spark, data_dir))


def top_skills_by_city(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` skills per city, with sample sizes."""
    return demand.top_skills_by_city(open_warehouse(spark, data_dir), n)


def skill_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's share of jobs per category, with a confidence interval."""
    return demand.skill_share_by_category(open_warehouse(spark, data_dir))


def role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand and top skill for each role."""
    return demand.role_demand(open_warehouse(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics per skill, including the number of jobs with salary data."""
    return demand.salary_by_skill(open_warehouse(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one hiring profile per employer."""
    return demand.company_profiles(open_warehouse(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill pairs that co-occur in jobs."""
    return skill_sets.skill_pairs(read_table(spark, data_dir, "job_skills"))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill itemsets of any size across jobs."""
    return flat(
        skill_sets.frequent_skill_sets(read_table(spark, data_dir, "job_skills"))
    )


def skill_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training plan by greedily ordering skills by the number of additional jobs each covers."""
    return skill_sets.skill_cover_order(read_table(spark, data_dir, "job_skills"))
