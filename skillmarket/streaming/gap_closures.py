"""Alerts for companies whose postings start to mention a skill from their stored skill gap."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from skillmarket.defaults import SKILLS
from skillmarket.operators.cleaning import fill_company
from skillmarket.operators.gaps import skill_gap_all
from skillmarket.operators.loading import SNAPSHOT_ORDER
from skillmarket.operators.relational import deduplicate_keep_first
from skillmarket.operators.tagging import Vocabulary, extract_skills, unnest_skills
from skillmarket.reporting import log
from skillmarket.schemas import BIGINT, STRING, record
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import append_new_rows, read_table_or_empty
from skillmarket.sources.warehouse import Warehouse
from skillmarket.streaming.runner import catch_up

ALERTS_SCHEMA = record(
    company_name=STRING,
    skill_name=STRING,
    snapshot_id=BIGINT,
    ingest_seq=BIGINT,
    title=STRING,
)
ALERT_KEY = ("company_name", "skill_name")


def gap_closures(
    postings: DataFrame, gaps: DataFrame, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Return each company's earliest posting that mentions each of its ``missing_skills`` in ``gaps``."""
    mentions = unnest_skills(extract_skills(fill_company(postings), vocabulary))
    return (
        deduplicate_keep_first(
            mentions.withColumnRenamed("company", "company_name"),
            ALERT_KEY,
            SNAPSHOT_ORDER,
        )
        .join(gaps, "company_name")
        .filter(array_contains("missing_skills", col("skill_name")))
        .select(*ALERTS_SCHEMA.names)
    )


def track_gap_closures(
    postings: DataFrame,
    warehouse: Warehouse,
    folder: str,
    vocabulary: Vocabulary = SKILLS,
) -> DataFrame:
    """Idempotently append alerts to the ``gap_closures`` table in ``folder`` and return it.

    Snapshots must arrive complete and in order, because alerts are never updated.
    """
    path = f"{folder}/gap_closures"

    @cache
    def get_skill_gaps() -> DataFrame:
        return materialize(
            skill_gap_all(warehouse).select("company_name", "missing_skills"), "gaps"
        )

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        log.info(
            "gap closures: %d alerts",
            append_new_rows(
                gap_closures(batch_df, get_skill_gaps(), vocabulary), path, ALERT_KEY
            ),
        )

    projected_postings = postings.select(
        *SNAPSHOT_ORDER, "title", "company", "description"
    )
    catch_up(projected_postings, folder, "gap_closures", write_alerts)
    return read_table_or_empty(postings.sparkSession, path, ALERTS_SCHEMA)
