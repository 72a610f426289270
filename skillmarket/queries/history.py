"""Cross-snapshot comparisons and per-snapshot summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skillmarket.operators import history, summaries
from skillmarket.plans.history import (
    get_latest_snapshot_id,
    read_listings,
    update_market_reach,
    upsert_listings,
)
from skillmarket.queries.common import (
    resolve_output_folder,
    read_postings_and_vocabulary,
)
from skillmarket.sources.tables import read_table


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's share of postings across snapshots."""
    return history.skill_trend(*read_postings_and_vocabulary(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reappearing and removed listings for each snapshot."""
    return history.snapshot_changes(read_table(spark, data_dir, "raw_postings"))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's active periods, defined as runs of consecutive snapshots that contain it."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    fetch_runs = read_table(spark, data_dir, "fetch_runs")
    return history.listing_spells(raw_postings, fetch_runs)


def posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of postings at fetch time."""
    return history.posting_age(
        read_table(spark, data_dir, "raw_postings"),
        read_table(spark, data_dir, "fetch_runs"),
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the listings table from earlier snapshots, upsert the latest snapshot, and return the table."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    output_dir = resolve_output_folder(spark, output)
    is_latest = col("snapshot_id") == lit(get_latest_snapshot_id(raw_postings))
    upsert_listings(raw_postings.filter(~is_latest), output_dir)
    upsert_listings(raw_postings.filter(is_latest), output_dir)
    return read_listings(spark, output_dir)


def approx_market_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct counts of employers and listings from stored sketches."""
    return update_market_reach(
        read_table(spark, data_dir, "raw_postings"),
        resolve_output_folder(spark, output),
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quartiles per snapshot and category."""
    return summaries.salary_quartiles(read_table(spark, data_dir, "raw_postings"))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent employers (heavy hitters) in each snapshot's search results."""
    return summaries.frequent_employers(read_table(spark, data_dir, "raw_postings"))
