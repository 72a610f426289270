"""Data completeness metrics. Every percentage is reported with its count and sample size.

Raw postings, cleaned postings and jobs are three different samples, so check which one each function expects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skillmarket.defaults import MAX_DESCRIPTION_LENGTH, SKILLS
from skillmarket.functions.stats import percent, sum_or_zero
from skillmarket.functions.values import is_city, is_unknown_category, nan_to_null
from skillmarket.operators.cleaning import clean_postings, fill_company, flag_salary
from skillmarket.operators.demand import daily_counts
from skillmarket.operators.gaps import eligible_companies
from skillmarket.operators.job_views import with_skill_flag
from skillmarket.operators.relational import deduplicate_keep_first, row_count
from skillmarket.operators.tagging import Vocabulary
from skillmarket.schemas import DOUBLE, INGEST_ORDER, LISTING_KEY
from skillmarket.sources.warehouse import Warehouse


def _compute_share(df: DataFrame, condition: Column) -> DataFrame:
    counts = df.agg(count_if(condition).alias("n"), count("*").alias("total"))
    return counts.withColumn("pct", percent("n", "total"))


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Report each column's data type and non-null and null counts per group, in one pass. NaN counts as null."""
    data_types = {name: df.schema[name].dataType for name in columns}
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type.simpleString()).alias("data_type"),
            count(nan_to_null(name) if data_type == DOUBLE else name).alias("present"),
        )
        for name, data_type in data_types.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*column_stats).alias("entries"), count("*").alias("total"))
        .select(*by, inline("entries"), "total")
        .withColumn("missing", col("total") - col("present"))
        .select(*by, "column_name", "data_type", "present", "missing", "total")
    )


def cleaning_stats(raw: DataFrame, order: StructType = INGEST_ORDER) -> DataFrame:
    """Report duplicates removed, null companies filled and salary coverage for each non-empty snapshot."""
    listings = (
        flag_salary(raw)
        .groupBy("snapshot_id", *LISTING_KEY)
        .agg(
            count("*").alias("copies"),
            min_by("has_salary_data", struct(*order.names)).alias("has_salary_data"),
        )
    )
    rows_before = F.sum("copies")
    rows_after = count("*")
    rows_with_salary = count_if("has_salary_data")
    return listings.groupBy("snapshot_id").agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("removed"),
        percent(rows_before - rows_after, rows_before).alias("removed_pct"),
        count_if(col("company").isNull()).alias("companies_filled"),
        rows_with_salary.alias("with_salary"),
        percent(rows_with_salary, rows_after).alias("salary_pct"),
    )


def with_empty_fetches(stats: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Add fetch runs that returned no rows to per-snapshot ``stats``, with zero counts and null percentages."""
    count_columns = [name for name, data_type in stats.dtypes if data_type == "bigint"]
    return stats.join(fetch_runs.select("snapshot_id"), "snapshot_id", "full").fillna(
        0, count_columns
    )


def duplicate_stats(raw: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after deduplication, summed over all snapshots."""
    totals = cleaning_stats(raw).agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("rows_before", "rows_after", "removed")
        ]
    )
    return totals.withColumn("pct", percent("removed", "rows_before"))


def missing_company_count(raw: DataFrame) -> DataFrame:
    """Return a single row with the number of deduplicated postings whose null company is ``filled``."""
    return cleaning_stats(raw.filter(col("company").isNull())).agg(
        sum_or_zero("companies_filled").alias("filled")
    )


def salary_coverage(df: DataFrame) -> DataFrame:
    """Return the share of cleaned postings or jobs that have a salary."""
    return _compute_share(df, col("has_salary_data"))


def unknown_category_share(jobs: DataFrame) -> DataFrame:
    """Return the share of jobs whose category is null or ``Unknown``."""
    return _compute_share(jobs, is_unknown_category())


def skill_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the share of jobs with at least one detected skill."""
    return _compute_share(
        with_skill_flag(warehouse.jobs, warehouse.job_skills), col("has_skill")
    )


def gap_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the share of companies eligible for skill gap analysis."""
    eligible_count = eligible_companies(warehouse).agg(count("*").alias("n"))
    return eligible_count.withColumn(
        "total", row_count(warehouse.companies)
    ).withColumn("pct", percent("n", "total"))


def data_quality_report(warehouse: Warehouse) -> DataFrame:
    """Return the four completeness metrics to publish alongside warehouse results, one row per ``metric``."""
    job_counts = with_skill_flag(warehouse.jobs, warehouse.job_skills).agg(
        count("*").alias("total"),
        count_if(is_unknown_category()).alias("unknown_category"),
        count_if("has_salary_data").alias("with_salary"),
        count_if("has_skill").alias("with_skill"),
    )
    job_metrics = job_counts.unpivot("total", None, "metric", "n").withColumn(
        "pct", percent("n", "total")
    )
    gap_metric = gap_coverage(warehouse).select(
        lit("gap_eligible").alias("metric"), "*"
    )
    return job_metrics.select(*gap_metric.columns).union(gap_metric)


def truncation_share(
    raw: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    max_length: int = MAX_DESCRIPTION_LENGTH,
) -> DataFrame:
    """Report cleaned posting counts and skill coverage by description length: missing, below or at ``max_length``."""
    # Compute the length before cleaning so the description text does not have to be shuffled.
    cleaned = clean_postings(
        raw.withColumn("length", F.length("description")), vocabulary
    )
    length = col("length")
    buckets = {
        "missing": length.isNull(),
        "below_cap": length < max_length,
        "at_cap": length >= max_length,
    }
    bucket_stats = [
        struct(
            lit(name).alias("length_class"),
            count_if(condition).alias("n"),
            count_if(condition & (size("extracted_skills") > 0)).alias("with_skill"),
        )
        for name, condition in buckets.items()
    ]
    return (
        cleaned.agg(array(*bucket_stats).alias("entries"), count("*").alias("total"))
        .select(inline("entries"), "total")
        .withColumns(
            {"pct": percent("n", "total"), "skill_pct": percent("with_skill", "n")}
        )
        .select("length_class", "n", "total", "pct", "with_skill", "skill_pct")
    )


def date_coverage(jobs: DataFrame, recent_days: int = 10) -> DataFrame:
    """Return a single row with the posting date range and the concentration of jobs in the last ``recent_days``.

    Dates clustered around the fetch date, with a sparse tail of single-job days, cannot support trend analysis.
    """
    jobs_per_day = daily_counts(jobs.filter(col("created_date").isNotNull()))
    max_date = jobs_per_day.agg(F.max("created_date")).scalar()
    recent_jobs = sum_or_zero(when(col("recent"), col("job_count")))
    return jobs_per_day.withColumn(
        "recent", datediff(max_date, "created_date") < recent_days
    ).agg(
        F.min("created_date").alias("min_date"),
        F.max("created_date").alias("max_date"),
        count("*").alias("distinct_dates"),
        sum_or_zero("job_count").alias("dated_jobs"),
        recent_jobs.alias("recent_jobs"),
        percent(recent_jobs, sum_or_zero("job_count")).alias("recent_pct"),
        count_if(~col("recent")).alias("older_days"),
        count_if(~col("recent") & (col("job_count") == 1)).alias("older_single_days"),
    )


def date_concentration(jobs: DataFrame, recent_days: int = 10) -> DataFrame:
    """Return the share of recent jobs from ``date_coverage`` in the standard ``n``, ``total``, ``pct`` format."""
    metrics = date_coverage(jobs, recent_days).withColumnsRenamed(
        {"recent_jobs": "n", "dated_jobs": "total", "recent_pct": "pct"}
    )
    return metrics.select("n", "total", "pct", "older_days", "older_single_days")


def merged_city_loss(raw: DataFrame) -> DataFrame:
    """Measure how much each city is undercounted because deduplication keeps only a job's first posting location."""
    postings = fill_company(raw.filter(col("title").isNotNull()))
    advertised = (
        postings.select(*LISTING_KEY)
        .distinct()
        .groupBy("location")
        .agg(count("*").alias("advertised_jobs"))
    )
    attributed = (
        deduplicate_keep_first(
            postings, ["title", "company"], ["snapshot_id", "ingest_seq"]
        )
        .groupBy("location")
        .agg(count("*").alias("credited_jobs"))
    )
    return (
        advertised.filter(is_city())
        .join(attributed, "location", "left")
        .fillna({"credited_jobs": 0})
        .withColumn("lost_jobs", col("advertised_jobs") - col("credited_jobs"))
    )
