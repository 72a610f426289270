"""Generate and audit company briefings. Answers are cached so each distinct prompt is paid for only once."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    when,
)

from skillmarket.functions.skill_lists import coalesce_skills
from skillmarket.operators import briefings
from skillmarket.operators.briefing_audit import briefing_findings
from skillmarket.operators.gaps import filter_to_company, skill_gap_all
from skillmarket.operators.tagging import Vocabulary
from skillmarket.reporting import log, logged
from skillmarket.schemas import TABLE_SCHEMAS
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import (
    append,
    read_table_or_empty,
    create_literal_df,
    get_table_path,
)
from skillmarket.sources.versions import write_version
from skillmarket.sources.warehouse import Warehouse

ANSWERS_TABLE = "briefing_answers"
FINDINGS_TABLE = "briefing_findings"


class BriefingError(RuntimeError):
    """Raised when the text model call fails. Nothing is cached, so the next request retries it."""


class BriefingRun(NamedTuple):
    """Each company's prompt, briefing and state at the start of the run, plus total and failed call counts.

    A failed call leaves its briefing null and pending for the next run.
    """

    briefings: DataFrame
    states: DataFrame
    calls: int
    failed: int


class Briefing(NamedTuple):
    """A company's prompt inputs and briefing, and whether the request required a model call."""

    company_name: str
    company_skills: list[str]
    market_skills: list[str]
    missing_skills: list[str]
    briefing: str
    model_called: bool


class AuditResult(NamedTuple):
    """The stored findings, with counts of audited, flagged and null answers."""

    findings: DataFrame
    audited: int
    flagged: int
    missing: int


def run_briefings(
    warehouse: Warehouse,
    folder: str,
    model: briefings.TextModel,
    concurrency: int | None = None,
) -> BriefingRun:
    """Call the model for uncached prompts and append the answers to ``briefing_answers`` in ``folder``.

    Cached answers are immutable and keyed by prompt only, so use a separate folder for each model.
    """
    spark = warehouse.spark
    path = f"{folder}/{ANSWERS_TABLE}"
    with logged("briefings"):
        prompts = materialize(
            briefings.briefing_prompts(skill_gap_all(warehouse)), "prompts"
        )
        cached_answers = read_table_or_empty(spark, path, briefings.ANSWERS)
        failure_metrics = Observation()
        results = briefings.generate_briefings(
            briefings.pending_briefings(prompts, cached_answers), model, concurrency
        )
        results = results.observe(
            failure_metrics,
            count("failure").alias("count"),
            F.min("failure").alias("example"),
        )
        stored_count = append(results.filter(isnull("failure")).drop("failure"), path)
        log.info("briefings: stored %d answers", stored_count)
        if failed_count := failure_metrics.get["count"]:
            log.warning(
                "briefings: %d calls failed and stay pending, such as %s",
                failed_count,
                failure_metrics.get["example"],
            )
    answers = read_table_or_empty(spark, path, briefings.ANSWERS).drop("company_name")
    company_briefings = prompts.join(answers, "prompt_hash", "left").drop("prompt_hash")
    return BriefingRun(
        company_briefings,
        briefings.briefing_states(prompts, cached_answers),
        stored_count + failed_count,
        failed_count,
    )


def brief_company(
    warehouse: Warehouse, company: str, folder: str, model: briefings.TextModel
) -> Briefing | None:
    """Return the briefing for an exact company name, or ``None`` if the company is not found or has no skills.

    Reuses the latest answer for the same inputs from ``stored_briefings`` in ``folder``. On a cache miss, calls the
    model once on the driver, so task retries cannot repeat the call, and appends the answer to that table.
    """
    spark = warehouse.spark
    schema = TABLE_SCHEMAS["stored_briefings"]
    path = get_table_path(folder, "stored_briefings")
    request = briefings.briefing_prompts(
        skill_gap_all(filter_to_company(warehouse, company))
    ).first()
    if request is None:
        return None
    inputs = [company, *(request[name] for name in briefings.GAP_LISTS)]

    matches_request = isnotnull("answer") & (col("company_name") == company)
    for name in briefings.GAP_LISTS:
        normalized_skills = sort_array(
            array_distinct(array_compact(coalesce_skills(name)))
        )
        matches_request &= normalized_skills == lit(request[name]).cast("array<string>")
    latest_answer = max_by("answer", when(matches_request, col("briefing_id")))
    cached_answer, max_id = (
        read_table_or_empty(spark, path, schema)
        .agg(latest_answer, F.max("briefing_id"))
        .first()
    )
    if cached_answer is not None:
        return Briefing(*inputs, cached_answer, model_called=False)

    try:
        answer = model(request.prompt).strip()
    except Exception as error:
        raise BriefingError(f"The briefing of {company!r} failed: {error}") from error
    append(
        create_literal_df(
            spark, [((max_id or 0) + 1, *inputs, datetime.now(UTC), answer)], schema
        ),
        path,
    )
    return Briefing(*inputs, answer, model_called=True)


def audit_stored_briefings(
    stored_briefings: DataFrame, vocabulary: Vocabulary, folder: str
) -> AuditResult:
    """Validate each stored answer against its skill lists and write ``briefing_findings`` to ``folder``."""
    with logged("briefing audit"):
        findings = write_version(
            briefing_findings(stored_briefings, vocabulary),
            f"{folder}/{FINDINGS_TABLE}",
        )
        audited_count, missing_count = stored_briefings.agg(
            count("answer"), count_if(isnull("answer"))
        ).first()
        flagged_count = findings.select("briefing_id").distinct().count()
        log.info(
            "briefing audit: %d answers audited, %d flagged, %d missing",
            audited_count,
            flagged_count,
            missing_count,
        )
    return AuditResult(findings, audited_count, flagged_count, missing_count)
