"""Job counts per posting date, from a stream with duplicate and out-of-order postings.

Two streaming queries run in sequence. The first appends to a changelog whenever a job's earliest posting
changes. The second tracks the date each job is counted under in keyed state, and moves the count to the new date.
Both process only the data added since their last run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    lit,
    stack,
    struct,
    to_json,
)

from skillmarket.functions.text import fingerprint
from skillmarket.functions.values import parse_posting_date
from skillmarket.operators.cleaning import fill_company
from skillmarket.schemas import BIGINT, DATE, STRING, record
from skillmarket.sources.filesystem import exists
from skillmarket.sources.tables import append
from skillmarket.sources.versions import read_current_version
from skillmarket.streaming.runner import catch_up
from skillmarket.streaming.totals import batch_time, update_totals

DAILY_COUNTS_SCHEMA = record(created_date=DATE, job_count=BIGINT)
DATE_CHANGES_SCHEMA = record(
    job=STRING, snapshot_id=BIGINT, ingest_seq=BIGINT, created_date=DATE
)


def date_changes(postings: DataFrame) -> DataFrame:
    """Emit jobs whose earliest posting arrived in this batch (update mode). The state store filters out duplicates."""
    job_key = fingerprint(to_json(struct("title", "company")))
    return (
        fill_company(postings.filter(col("title").isNotNull()))
        .withColumns(
            {
                "job": job_key,
                "batch": batch_time(),
                "created_date": parse_posting_date(),
            }
        )
        .groupBy("job")
        .agg(
            F.min(struct("snapshot_id", "ingest_seq", "batch", "created_date")).alias(
                "earliest"
            )
        )
        .filter(col("earliest.batch") == batch_time())
        .select("job", "earliest.*")
        .select(*DATE_CHANGES_SCHEMA.names)
    )


def compute_daily_count_deltas(changes: DataFrame) -> DataFrame:
    """Emit +1 for each changed job's current date and -1 for its previously counted date (update mode).

    The deltas for a redelivered change sum to zero.
    """
    change = struct("snapshot_id", "ingest_seq", "batch", "created_date")
    histories = (
        changes.withColumn("batch", batch_time())
        .groupBy("job")
        .agg(collect_set(change).alias("history"))
    )
    previous_entry = array_min(
        F.filter("history", lambda entry: entry.batch != batch_time())
    )
    deltas = histories.select(
        stack(lit(2), array_min("history"), lit(1), previous_entry, lit(-1))
    )
    return (
        deltas.toDF("entry", "job_count")
        .filter(col("entry").isNotNull())
        .select("entry.created_date", "job_count")
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("created_date").agg(F.sum("job_count").alias("job_count"))
    return totals.filter(col("job_count") != 0)


def track_daily_counts(postings: DataFrame, folder: str) -> DataFrame:
    """Update the ``daily_counts`` table in ``folder`` from a stream of postings and return it."""
    spark = postings.sparkSession
    path = f"{folder}/daily_counts"
    changelog_path = f"{folder}/date_changes"

    def process_batch(deltas: DataFrame, batch_id: int) -> None:
        update_totals(_aggregate_counts(deltas), path, batch_id, _aggregate_counts)

    catch_up(
        date_changes(postings),
        folder,
        "date_changes",
        lambda changes, _: append(changes, changelog_path),
        "update",
    )
    if exists(spark, changelog_path):
        changes = spark.readStream.schema(DATE_CHANGES_SCHEMA).parquet(changelog_path)
        catch_up(
            compute_daily_count_deltas(changes),
            folder,
            "daily_counts",
            process_batch,
            "update",
        )
    return read_current_version(spark, path, DAILY_COUNTS_SCHEMA)
