"""Ingestion and cleaning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    size,
    sort_array,
    when,
)

from skillmarket.operators import cleaning, paging
from skillmarket.operators.relational import broadcast_if_small
from skillmarket.plans.history import get_latest_snapshot_id
from skillmarket.plans.ingest import (
    CLEAN_CSV_DIR,
    QUARANTINE_TABLE,
    RAW_CSV_DIR,
    land_postings,
    quarantine_invalid_records,
    run_clean,
    run_fetch,
)
from skillmarket.queries.common import (
    flat,
    resolve_output_folder,
    read_postings_and_vocabulary,
    read_feed,
    read_vocabulary,
)
from skillmarket.schemas import HIT_ORDER, INGEST_ORDER, LISTING_KEY, POSTING_SCHEMA
from skillmarket.sources import csv_files
from skillmarket.sources.pages import parse_pages
from skillmarket.sources.tables import read_table, read_text_table


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed response with its hit count and failure reason, if any."""
    pages = parse_pages(read_feed(spark, data_dir, "search_pages"), ["title"])
    hit_count = coalesce(array_size("hits"), lit(0))
    return pages.select(
        "response_id", *paging.RESPONSE_KEY, "failure", hit_count.alias("hits")
    )


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid result pages with their hit counts."""
    pages = paging.valid_pages(
        read_feed(spark, data_dir, "search_pages"), fields=["title"]
    )
    return pages.withColumn("hits", size("hits"))


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages into one raw posting per hit, without writing any output."""
    return paging.flatten_postings(
        paging.valid_pages(read_feed(spark, data_dir, "search_pages"))
    )


def fetch_raw_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fetch job and read the postings back from its CSV output."""
    output_dir = resolve_output_folder(spark, output)
    run_fetch(read_feed(spark, data_dir, "search_pages"), output_dir)
    return csv_files.read_raw_export(spark, f"{output_dir}/{RAW_CSV_DIR}", HIT_ORDER)


def land_raw_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load responses into ``raw_postings`` in ``output`` and return the table with each hit's rank.

    Earlier snapshots are backfilled first, then the latest is appended. Trend and history queries can use ``output``
    as their data directory.
    """
    responses = read_feed(spark, data_dir, "search_pages")
    output_dir = resolve_output_folder(spark, output)
    is_latest = col("snapshot_id") == lit(get_latest_snapshot_id(responses))
    land_postings(responses.filter(~is_latest), output_dir)
    land_postings(responses.filter(is_latest), output_dir)
    raw_postings = read_table(spark, output_dir, "raw_postings")
    offsets = broadcast_if_small(
        raw_postings.groupBy("snapshot_id").agg(F.min("ingest_seq").alias("first"))
    )
    hit_rank = (col("ingest_seq") - col("first") + 1).alias("hit_rank")
    return raw_postings.join(offsets, "snapshot_id").select(
        "snapshot_id", hit_rank, "ingest_seq", *POSTING_SCHEMA.names
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination progress and stop reason for each snapshot and search term."""
    return paging.fetch_outcomes(read_feed(spark, data_dir, "search_pages"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which search terms contribute unique listings and which only overlap with other terms."""
    return paging.search_term_yield(read_feed(spark, data_dir, "search_pages"))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the raw CSV feed."""
    return csv_files.get_valid_records(
        csv_files.read_raw_csv(read_feed(spark, data_dir, "raw_csv_files"))
    )


def read_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the clean CSV feed."""
    return flat(
        csv_files.get_valid_records(
            csv_files.read_clean_csv(read_feed(spark, data_dir, "clean_csv_files"))
        )
    )


def write_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw postings to CSV and read them back."""
    path = f"{resolve_output_folder(spark, output)}/{RAW_CSV_DIR}"
    csv_files.write_raw_csv(
        read_text_table(spark, data_dir, "raw_postings"), path, INGEST_ORDER
    )
    return csv_files.read_raw_export(spark, path, INGEST_ORDER)


def write_clean_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw postings, export them to CSV, and read them back."""
    path = f"{resolve_output_folder(spark, output)}/{CLEAN_CSV_DIR}"
    csv_files.write_clean_csv(
        cleaning.clean_postings(*read_postings_and_vocabulary(spark, data_dir)),
        path,
        INGEST_ORDER,
    )
    return flat(csv_files.read_clean_export(spark, path, INGEST_ORDER))


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot's raw postings by title, company and location, keeping the first occurrence."""
    return cleaning.dedup_postings(read_table(spark, data_dir, "raw_postings"))


def fill_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's company, filling missing values with ``Unknown``."""
    return cleaning.fill_company(read_table(spark, data_dir, "raw_postings")).select(
        "ingest_seq", "company"
    )


def flag_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's salary range and ``has_salary_data`` flag."""
    flagged = cleaning.flag_salary(read_table(spark, data_dir, "raw_postings"))
    return flagged.select("ingest_seq", "salary_min", "salary_max", "has_salary_data")


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated postings for all snapshots, with filled company names, salary flags and extracted skills."""
    return flat(cleaning.clean_postings(*read_postings_and_vocabulary(spark, data_dir)))


def clean_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job on the delivered or fetched raw files and read back its clean CSV output."""
    raw_files = read_feed(spark, data_dir, "raw_csv_files")
    output_dir = resolve_output_folder(spark, output)
    run_clean(raw_files, output_dir, read_vocabulary(spark, data_dir))
    order_schema = csv_files.get_record_order(raw_files)
    postings = csv_files.read_clean_export(
        spark, f"{output_dir}/{CLEAN_CSV_DIR}", order_schema
    )
    return flat(
        postings.select(
            *order_schema.names, *postings.drop(*order_schema.names).columns
        )
    )


def cleaning_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cleaning job and return its stored reconciliation report, with 14 metrics per snapshot."""
    raw_files = read_feed(spark, data_dir, "raw_csv_files")
    return run_clean(
        raw_files,
        resolve_output_folder(spark, output),
        read_vocabulary(spark, data_dir),
    ).report


def preview_skills(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` clean postings per snapshot with their skills, for spot checks."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    return flat(
        cleaning.preview_skills(raw_postings, read_vocabulary(spark, data_dir), n)
    )


def merge_posting_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the search and CSV feeds, extracting skills from each listing's longest description."""
    records = csv_files.read_raw_csv(read_feed(spark, data_dir, "raw_csv_files"))
    valid_records, _ = quarantine_invalid_records(
        records, f"{resolve_output_folder(spark, output)}/{QUARANTINE_TABLE}"
    )
    feeds = {
        "search": read_table(spark, data_dir, "raw_postings"),
        "csv": valid_records,
    }
    listings = cleaning.merge_feeds(feeds, read_vocabulary(spark, data_dir))
    source_feed = (
        when(size("feeds") == len(feeds), "both")
        .otherwise(get("feeds", 0))
        .alias("feeds")
    )
    skills = sort_array("extracted_skills").alias("skills")
    return flat(listings.select(*LISTING_KEY, source_feed, "description", skills))
