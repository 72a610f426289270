"""Streaming metrics for search service failures, throttling and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, window

from skillmarket.operators.paging import RESPONSE_KEY
from skillmarket.schemas import BIGINT, TIMESTAMP, record
from skillmarket.sources.versions import read_current_version
from skillmarket.streaming.runner import catch_up
from skillmarket.streaming.totals import deduplicate_stream, update_totals

# Maps each metric to the SQL predicate for the responses it counts.
OUTCOME_CONDITIONS = {
    "responses": "true",
    "ok": "status = 200",
    "throttled": "status = 429",
    "server_errors": "status BETWEEN 500 AND 599",
    "no_response": "status IS NULL",
    "retries": "attempt > 1",
}

FETCH_HEALTH_SCHEMA = record(
    period_start=TIMESTAMP, **dict.fromkeys(OUTCOME_CONDITIONS, BIGINT)
)


def count_outcomes(responses: DataFrame, period: str) -> DataFrame:
    """Count the responses matching each of ``OUTCOME_CONDITIONS`` per UTC-aligned ``period`` of ``fetched_at``."""
    by_window = responses.groupBy(
        window("fetched_at", period)["start"].alias("period_start")
    )
    return by_window.agg(
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in OUTCOME_CONDITIONS.items()
        ]
    )


def track_fetch_health(
    responses: DataFrame, folder: str, period: str = "15 minutes"
) -> DataFrame:
    """Update the ``fetch_health`` table in ``folder`` from a stream of responses and return it.

    Each response is counted exactly once, even if it is redelivered or arrives late.
    """
    path = f"{folder}/fetch_health"

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("period_start").agg(
            *[F.sum(name).alias(name) for name in OUTCOME_CONDITIONS]
        )

    def process_batch(new_responses: DataFrame, batch_id: int) -> None:
        update_totals(
            count_outcomes(new_responses, period), path, batch_id, aggregate_counts
        )

    distinct_responses = deduplicate_stream(
        responses.select(*RESPONSE_KEY, "status", "fetched_at")
    )
    catch_up(distinct_responses, folder, "fetch_health", process_batch, "update")
    return read_current_version(responses.sparkSession, path, FETCH_HEALTH_SCHEMA)
