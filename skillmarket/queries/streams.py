"""Streaming jobs that use the tables in the data directory as landing zones.

When rerun with the same ``output``, each job processes only the files added to its source table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from skillmarket.operators.job_views import jobs_changed_by_load
from skillmarket.queries.common import (
    flat,
    resolve_output_folder,
    read_vocabulary,
    create_working_copy,
)
from skillmarket.schemas import JOB_KEY
from skillmarket.sources.tables import repartition_if_small, get_table_path
from skillmarket.sources.warehouse import open_warehouse
from skillmarket.streaming.daily_counts import track_daily_counts
from skillmarket.streaming.fetch_health import track_fetch_health
from skillmarket.streaming.gap_closures import track_gap_closures
from skillmarket.streaming.refresh import refresh_from_stream
from skillmarket.streaming.runner import read_landing_stream
from skillmarket.streaming.skill_demand import track_skill_demand


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing_stream(spark, get_table_path(data_dir, table), table)


def _read_postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_stream(spark, data_dir, "raw_postings"),
        get_table_path(data_dir, "raw_postings"),
    )


def refresh_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed snapshots into a copy of the warehouse and return new jobs and jobs with added skills."""
    warehouse, output_dir = create_working_copy(spark, data_dir, output)
    refresh_from_stream(
        _read_postings_stream(spark, data_dir),
        output_dir,
        read_vocabulary(spark, data_dir),
    )
    changed_jobs = jobs_changed_by_load(warehouse, open_warehouse(spark, output_dir))
    return flat(
        changed_jobs.select(
            "stored_job_id", *JOB_KEY, "location", "created_date", "added_skills"
        )
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count search API responses by outcome in 15-minute windows."""
    return track_fetch_health(
        _read_stream(spark, data_dir, "search_pages"),
        resolve_output_folder(spark, output),
    )


def stream_skill_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running job and employer counts per skill."""
    postings = _read_postings_stream(spark, data_dir)
    return track_skill_demand(
        postings, resolve_output_folder(spark, output), read_vocabulary(spark, data_dir)
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running job counts per posting date."""
    return track_daily_counts(
        _read_stream(spark, data_dir, "raw_postings"),
        resolve_output_folder(spark, output),
    )


def stream_gap_closures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert the first time a company's postings mention a skill from its stored skill gap."""
    postings = _read_postings_stream(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir)
    return track_gap_closures(
        postings,
        warehouse,
        resolve_output_folder(spark, output),
        read_vocabulary(spark, data_dir),
    )
