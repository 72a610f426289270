"""Load, refresh and publish the warehouse. Loads write to a working copy of the stored tables."""

from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from skillmarket.operators import job_views, loading
from skillmarket.operators.cleaning import clean_postings
from skillmarket.plans import compact, load, publish, repair, sync
from skillmarket.plans.refresh import run_file_stages, run_refresh
from skillmarket.queries.common import (
    flat,
    resolve_output_folder,
    read_postings_and_vocabulary,
    read_feed,
    read_vocabulary,
    create_working_copy,
)
from skillmarket.schemas import BIGINT, JOB_KEY, STRING, record
from skillmarket.sources import warehouse as storage
from skillmarket.sources.jdbc import Database, embedded_database, read_jdbc
from skillmarket.sources.scratch import materialize, create_scratch_folder
from skillmarket.sources.tables import create_literal_df


def open_warehouse(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Run an SQL ``statement`` over ``companies``, ``jobs`` and ``job_skills``; by default, count their rows."""
    count_queries = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in storage.WAREHOUSE_TABLES
    ]
    return storage.open_warehouse(spark, data_dir).sql(
        statement or " UNION ALL ".join(count_queries)
    )


def _get_loadable_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.conform_jobs(
        clean_postings(*read_postings_and_vocabulary(spark, data_dir))
    )


def _plan_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, storage.Warehouse]:
    warehouse = storage.open_warehouse(spark, data_dir)
    batch = materialize(
        loading.aggregate_postings_to_jobs(_get_loadable_postings(spark, data_dir)),
        "load-batch",
    )
    return loading.resolve_ids(batch, warehouse), warehouse


def conform_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable clean postings, conformed to the warehouse's column names and types."""
    return flat(_get_loadable_postings(spark, data_dir))


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job in the raw postings with its existing warehouse ID, or the ID a load would assign."""
    resolved_jobs, _ = _plan_load(spark, data_dir)
    return resolved_jobs.select(*JOB_KEY, "job_id", "is_new", "postings")


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: return the companies that loading the raw postings would insert."""
    warehouse = storage.open_warehouse(spark, data_dir)
    return loading.load_companies(
        _get_loadable_postings(spark, data_dir), warehouse
    ).select("company_name")


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: return the jobs that loading the raw postings would insert."""
    resolved_jobs, warehouse = _plan_load(spark, data_dir)
    batch = resolved_jobs.filter("is_new")
    companies = warehouse.companies.union(loading.load_companies(batch, warehouse))
    new_jobs = loading.load_jobs(batch, companies).join(
        batch.select("job_id", "company_name"), "job_id"
    )
    return flat(new_jobs.select(*JOB_KEY, *loading.JOB_VALUE_COLUMNS))


def load_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: return the skills that loading the raw postings would insert for new and existing jobs."""
    resolved_jobs, warehouse = _plan_load(spark, data_dir)
    batch = materialize(
        resolved_jobs.filter(size("skills") > 0).select("job_id", *JOB_KEY, "skills"),
        "load-batch",
    )
    return (
        loading.get_job_skills_to_insert(batch, warehouse.job_skills)
        .join(batch, "job_id")
        .select(*JOB_KEY, "skill_name")
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: return how many rows each snapshot's load would process and how many it would insert."""
    cleaned_postings = clean_postings(*read_postings_and_vocabulary(spark, data_dir))
    return loading.load_summary(
        cleaned_postings, storage.open_warehouse(spark, data_dir)
    )


def refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean and load the raw postings, and return the processed and inserted row counts."""
    _, folder = create_working_copy(spark, data_dir, output)
    summary = load.load_postings(
        clean_postings(*read_postings_and_vocabulary(spark, data_dir)), folder
    )
    return create_literal_df(
        spark, [summary], record(**dict.fromkeys(summary._fields, BIGINT))
    )


def load_clean_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered clean CSV files, and return all jobs in the updated warehouse."""
    original_warehouse, folder = create_working_copy(spark, data_dir, output)
    load.load_csv_files(read_feed(spark, data_dir, "clean_csv_files"), folder)
    jobs = job_views.jobs_after_load(
        original_warehouse, storage.open_warehouse(spark, folder)
    )
    return flat(
        jobs.select("stored_job_id", *JOB_KEY, *loading.JOB_VALUE_COLUMNS, "skills")
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch, clean and load the landed responses, and return all jobs in the updated warehouse."""
    original_warehouse, folder = create_working_copy(spark, data_dir, output)
    run_refresh(
        read_feed(spark, data_dir, "search_pages"),
        folder,
        read_vocabulary(spark, data_dir),
    )
    jobs = job_views.jobs_after_load(
        original_warehouse, storage.open_warehouse(spark, folder)
    )
    return flat(
        jobs.select(
            "stored_job_id", *JOB_KEY, "location", "category", "created_date", "skills"
        )
    )


def chained_file_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate a new warehouse by chaining fetch, clean and load through CSV files, and return its jobs."""
    folder = resolve_output_folder(spark, output)
    run_file_stages(
        read_feed(spark, data_dir, "search_pages"),
        folder,
        read_vocabulary(spark, data_dir),
    )
    jobs = job_views.job_details(storage.open_warehouse(spark, folder))
    value_columns = (
        "location",
        "category",
        "has_salary_data",
        "salary_is_predicted",
        "created_date",
        "skills",
    )
    return flat(jobs.select(*JOB_KEY, *value_columns))


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build or rebuild a warehouse from the raw postings alone, validate its keys, and return its jobs."""
    raw_postings, vocabulary = read_postings_and_vocabulary(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    load.build_warehouse(raw_postings, folder, vocabulary)
    jobs = job_views.job_details(storage.open_warehouse(spark, folder))
    return flat(jobs.select(*JOB_KEY, *loading.JOB_VALUE_COLUMNS, "skills"))


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: interrupt a load after companies, then after jobs, complete it, and return the companies.

    The three runs share only persisted state: the clean postings and the warehouse.
    """
    original_warehouse, folder = create_working_copy(spark, data_dir, output)
    cleaned_postings = materialize(
        loading.prune_descriptions_for_load(
            clean_postings(*read_postings_and_vocabulary(spark, data_dir))
        ),
        "clean-postings",
    )
    for last_table in ("companies", "jobs"):
        with suppress(load.LoadStoppedError):
            load.load_postings(cleaned_postings, folder, stop_after=last_table)
    load.load_postings(cleaned_postings, folder)
    return job_views.companies_after_load(
        original_warehouse, storage.open_warehouse(spark, folder)
    )


def retag_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retag the existing jobs with the current vocabulary, and return the skills that were added."""
    raw_postings, vocabulary = read_postings_and_vocabulary(spark, data_dir)
    _, folder = create_working_copy(spark, data_dir, output)
    return load.retag_warehouse(raw_postings, folder, vocabulary)


def repair_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy without duplicate jobs, dangling foreign keys or incorrect salary flags, and return its jobs."""
    result = repair.repair_warehouse(
        storage.open_warehouse(spark, data_dir), resolve_output_folder(spark, output)
    )
    _, jobs, job_skills = result.warehouse
    merge_counts = result.removed_jobs.groupBy(col("absorbed_by").alias("job_id")).agg(
        count("*").alias("merged_jobs")
    )
    return flat(
        job_views.with_skills(
            jobs.join(merge_counts, "job_id", "left").fillna({"merged_jobs": 0}),
            job_skills,
        )
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = compact.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the tables into large files sorted by key, and return each table's row and file counts."""
    table_stats = compact.compact_warehouse(
        spark, data_dir, resolve_output_folder(spark, output), file_bytes
    )
    schema = record(
        table_name=STRING, row_count=BIGINT, files_before=BIGINT, files_after=BIGINT
    )
    return create_literal_df(spark, table_stats, schema)


def _round_trip_database(
    spark: SparkSession, data_dir: str, database: Database | None, times: int
) -> storage.Warehouse:
    """Publish the tables the given number of ``times``, then read them back from the database."""
    warehouse = storage.open_warehouse(spark, data_dir)
    folder = create_scratch_folder(spark, "read-back")
    with nullcontext(database) if database else embedded_database(spark) as target:
        for _ in range(times):
            publish.publish_warehouse(warehouse, target)
        storage.copy_warehouse(read_jdbc(spark, target), folder)
    return storage.open_warehouse(spark, folder)


def jdbc_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the tables to a relational database, and summarize the published jobs and skills per company."""
    return job_views.company_sizes(
        _round_trip_database(spark, data_dir, database, times=1)
    )


def publish_warehouse(
    spark: SparkSession, data_dir: str, database: Database | None = None, times: int = 2
) -> DataFrame:
    """Publish the tables to a relational database, and return all jobs as read back from it.

    The default ``times=2`` shows that publishing to a new database is idempotent; once is enough after
    that. If ``database`` is omitted, an embedded one is used, which works in local mode only.
    """
    jobs = job_views.job_details(_round_trip_database(spark, data_dir, database, times))
    return flat(
        jobs.select(
            "job_id",
            "title",
            "company_id",
            "company_name",
            *loading.JOB_VALUE_COLUMNS,
            "skills",
        )
    )


def sync_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    output: str | None = None,
    times: int = 2,
) -> DataFrame:
    """Insert missing rows that satisfy a live database's key constraints, and return the outcome per warehouse key.

    The default ``times=2`` shows that a rerun inserts nothing; once is enough after that. If ``database`` is
    omitted, an embedded one is used, which works in local mode only.
    """
    warehouse = storage.open_warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    with nullcontext(database) if database else embedded_database(spark) as target:
        results = [sync.sync_database(warehouse, target, folder) for _ in range(times)]
    return results[-1].outcomes


def bi_job_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Export and return the denormalized job-by-skill extract for BI tools, or the result of an SQL ``statement``."""
    return publish.export_extract(
        storage.open_warehouse(spark, data_dir),
        resolve_output_folder(spark, output),
        statement,
    )
