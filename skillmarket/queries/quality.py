"""Data quality metrics and validation checks."""

from pyspark.sql import DataFrame, SparkSession

from skillmarket.operators import quality
from skillmarket.operators.cleaning import dedup_postings, flag_salary
from skillmarket.plans.audit import check_warehouse, validate_postings
from skillmarket.queries.common import (
    resolve_output_folder,
    read_postings_and_vocabulary,
)
from skillmarket.schemas import POSTING_SCHEMA
from skillmarket.sources.tables import read_table
from skillmarket.sources.warehouse import open_warehouse


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness statistics to publish alongside the warehouse metrics."""
    return quality.data_quality_report(open_warehouse(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each raw column, per snapshot."""
    return quality.profile_columns(
        read_table(spark, data_dir, "raw_postings"),
        POSTING_SCHEMA.names,
        by=["snapshot_id"],
    )


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates removed, missing companies filled and salary coverage for each fetch run."""
    stats = quality.cleaning_stats(read_table(spark, data_dir, "raw_postings"))
    return quality.with_empty_fetches(stats, read_table(spark, data_dir, "fetch_runs"))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rate across all raw postings."""
    return quality.duplicate_stats(read_table(spark, data_dir, "raw_postings"))


def missing_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean postings whose company was missing in the source."""
    return quality.missing_company_count(read_table(spark, data_dir, "raw_postings"))


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of clean postings with salary data."""
    return quality.salary_coverage(
        dedup_postings(flag_salary(read_table(spark, data_dir, "raw_postings")))
    )


def unknown_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of jobs without a usable category."""
    return quality.unknown_category_share(read_table(spark, data_dir, "jobs"))


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of jobs with at least one detected skill."""
    return quality.skill_coverage(open_warehouse(spark, data_dir))


def gap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of companies eligible for skill gap analysis."""
    return quality.gap_coverage(open_warehouse(spark, data_dir))


def truncation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many descriptions reach the source's length limit, and their skill detection rate."""
    return quality.truncation_share(*read_postings_and_vocabulary(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and concentration of posting dates to assess whether they support trend analysis."""
    return quality.date_coverage(read_table(spark, data_dir, "jobs"))


def date_concentration(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Return the share of dated jobs posted in the most recent ``days`` days."""
    return quality.date_concentration(read_table(spark, data_dir, "jobs"), days)


def merged_city_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the jobs lost per city when a title posted in multiple locations is deduplicated to a single job."""
    return quality.merged_city_loss(read_table(spark, data_dir, "raw_postings"))


def posting_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all rule violations in the raw postings. Write postings that cannot be loaded to a rejects table."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    fetch_runs = read_table(spark, data_dir, "fetch_runs")
    return validate_postings(
        raw_postings, fetch_runs, resolve_output_folder(spark, output)
    )


def warehouse_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return orphaned rows, duplicates and incorrect salary flags. Write schema constraint violations to a report."""
    return check_warehouse(
        open_warehouse(spark, data_dir), resolve_output_folder(spark, output)
    )
