"""Running job and company counts per skill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from skillmarket.defaults import SKILLS
from skillmarket.operators.cleaning import fill_company
from skillmarket.operators.tagging import Vocabulary, explode_skill_mentions
from skillmarket.schemas import BIGINT, STRING, record
from skillmarket.sources.versions import read_current_version
from skillmarket.streaming.runner import catch_up
from skillmarket.streaming.totals import deduplicate_stream, update_totals

SKILL_DEMAND_SCHEMA = record(
    skill_name=STRING, job_count=BIGINT, company_count=BIGINT, last_snapshot_id=BIGINT
)


def extract_skill_facts(
    postings: DataFrame, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Explode each skill mention into three fact rows: one each for the job, the company and the snapshot.

    Keying state by fact rather than by skill avoids skew: even the most common skill is spread across all tasks.
    """

    def build_fact(kind: str, *key_columns: str) -> Column:
        field_names = ("title", "company", "snapshot_id")
        values = [
            (col(name) if name in key_columns else lit(None)).alias(name)
            for name in field_names
        ]
        return struct(lit(kind).alias("kind"), *values)

    facts = array(
        build_fact("job", "title", "company"),
        build_fact("company", "company"),
        build_fact("snapshot", "snapshot_id"),
    )
    jobs = fill_company(postings.filter(col("title").isNotNull()))
    mentions = explode_skill_mentions(
        jobs.select("title", "company", "snapshot_id", "description"), vocabulary
    )
    return mentions.select("skill_name", inline(facts))


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("skill_name").agg(
        F.sum("job_count").alias("job_count"),
        F.sum("company_count").alias("company_count"),
        F.max("last_snapshot_id").alias("last_snapshot_id"),
    )


def track_skill_demand(
    postings: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Update the ``skill_demand`` table in ``folder`` from a stream of postings and return it."""
    path = f"{folder}/skill_demand"

    def process_batch(new_facts: DataFrame, batch_id: int) -> None:
        counts = new_facts.select(
            "skill_name",
            (col("kind") == "job").cast("int").alias("job_count"),
            (col("kind") == "company").cast("int").alias("company_count"),
            col("snapshot_id").alias("last_snapshot_id"),
        )
        update_totals(_aggregate_counts(counts), path, batch_id, _aggregate_counts)

    catch_up(
        deduplicate_stream(extract_skill_facts(postings, vocabulary)),
        folder,
        "skill_demand",
        process_batch,
        "update",
    )
    return read_current_version(postings.sparkSession, path, SKILL_DEMAND_SCHEMA)
