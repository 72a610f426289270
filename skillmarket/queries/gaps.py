"""Skill gap analysis for companies and cities, and briefing generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size
from pyspark.sql.types import ArrayType

from skillmarket.models.writers import load_configured_model, placeholder_model
from skillmarket.operators import briefings, gaps, peers
from skillmarket.operators.briefing_audit import (
    FINDINGS,
    audit_briefings,
    briefing_findings,
    daily_findings,
)
from skillmarket.plans.briefings import (
    audit_stored_briefings,
    brief_company,
    run_briefings,
)
from skillmarket.queries.common import flat, resolve_output_folder, read_taxonomy
from skillmarket.schemas import BOOLEAN, INT, STRING, TABLE_SCHEMAS, record
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import (
    append_new_rows,
    read_table,
    read_text_table,
    read_table_or_empty,
    create_literal_df,
    get_table_path,
)
from skillmarket.sources.warehouse import open_warehouse

DEFAULT_COMPANY = "Tannvik Datenwerk AG"
DEFAULT_REQUESTS = (
    DEFAULT_COMPANY,
    "Quellbrink Personal GmbH",
    "Nirgendwo AG",
    DEFAULT_COMPANY,
)

_SERVED_BRIEFINGS_SCHEMA = record(
    request_no=INT,
    company_name=STRING,
    **dict.fromkeys(briefings.GAP_LISTS, ArrayType(STRING)),
    briefing=STRING,
    model_called=BOOLEAN,
)


def market_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct skills detected across all jobs."""
    return gaps.market_skills(read_table(spark, data_dir, "job_skills"))


def companies_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies eligible for skill gap analysis."""
    return gaps.companies_with_skills(open_warehouse(spark, data_dir))


def company_skills(
    spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return the skills detected in the given company's jobs."""
    return gaps.company_skills(open_warehouse(spark, data_dir), company)


def skill_gap(
    spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return the market skills missing from the given company's jobs."""
    return gaps.skill_gap(open_warehouse(spark, data_dir), company)


def company_skill_gap(
    spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return every market skill and whether it appears in the given company's jobs."""
    return gaps.company_skill_gap(open_warehouse(spark, data_dir), company)


def skill_gap_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill gap for each eligible company."""
    all_gaps = gaps.skill_gap_all(open_warehouse(spark, data_dir))
    return flat(all_gaps.withColumn("missing_count", size("missing_skills")))


def city_missing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market skills missing from each city's jobs."""
    return flat(gaps.city_missing_skills(open_warehouse(spark, data_dir)))


def missing_skills(
    spark: SparkSession, data_dir: str, by: str = "category"
) -> DataFrame:
    """Group jobs on the ``by`` column and return the market skills missing from each group."""
    warehouse = open_warehouse(spark, data_dir)
    return flat(
        gaps.get_missing_skills_by_group(warehouse.jobs, warehouse.job_skills, by)
    )


def gap_priorities(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each company's top ``n`` missing skills, ranked by demand among similar companies."""
    return gaps.gap_priorities(open_warehouse(spark, data_dir), n)


def company_peers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each eligible company's top ``n`` peers by skill similarity."""
    return peers.company_peers(open_warehouse(spark, data_dir), n)


def _build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return briefings.briefing_prompts(
        gaps.skill_gap_all(open_warehouse(spark, data_dir))
    )


def briefing_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text model prompt for each eligible company."""
    return _build_prompts(spark, data_dir).select(
        "company_name", "prompt", "prompt_hash"
    )


def generate_briefings(
    spark: SparkSession, data_dir: str, model: briefings.TextModel | None = None
) -> DataFrame:
    """Generate a briefing for every prompt, bypassing the cache. ``model`` defaults to a placeholder."""
    responses = briefings.generate_briefings(
        _build_prompts(spark, data_dir), model or placeholder_model()
    )
    return materialize(responses, "answers").select("company_name", "briefing")


def company_briefings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: briefings.TextModel | None = None,
    company: str | None = None,
) -> DataFrame:
    """Return the prompt and stored briefing for each eligible company, optionally filtered to ``company``.

    ``model`` defaults to a placeholder.
    """
    warehouse = open_warehouse(spark, data_dir)
    filtered_warehouse = (
        warehouse if company is None else gaps.filter_to_company(warehouse, company)
    )
    result = run_briefings(
        filtered_warehouse,
        resolve_output_folder(spark, output),
        model or placeholder_model(),
    )
    return result.briefings.drop(*briefings.GAP_LISTS)


def briefing_on_demand(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] = DEFAULT_REQUESTS,
    output: str | None = None,
    model: briefings.TextModel | None = None,
) -> DataFrame:
    """Serve briefings for ``companies`` sequentially, calling the model only on a cache miss.

    New responses are appended to a copy of ``stored_briefings`` in ``output``. ``model`` defaults to a placeholder.
    """
    warehouse = open_warehouse(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    table = "stored_briefings"
    stored_briefings = read_table_or_empty(
        spark, get_table_path(data_dir, table), TABLE_SCHEMAS[table]
    )
    append_new_rows(
        stored_briefings, get_table_path(output_dir, table), ["briefing_id"]
    )
    results = (
        brief_company(warehouse, company, output_dir, model or placeholder_model())
        for company in companies
    )
    return flat(
        create_literal_df(
            spark,
            [
                (request_no, *result)
                for request_no, result in enumerate(results, 1)
                if result
            ],
            _SERVED_BRIEFINGS_SCHEMA,
        )
    )


def briefing_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the skills and numbers in stored briefings that are not grounded in their prompts."""
    stored_briefings = read_text_table(spark, data_dir, "stored_briefings")
    return audit_stored_briefings(
        stored_briefings,
        read_taxonomy(spark, data_dir),
        resolve_output_folder(spark, output),
    ).findings


def briefing_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored briefings with ungrounded claims per day to show the impact of model or prompt changes."""
    stored_briefings = read_text_table(spark, data_dir, "stored_briefings")
    return daily_findings(
        stored_briefings,
        briefing_findings(stored_briefings, read_taxonomy(spark, data_dir)),
    )


def briefing_narratives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a four-section briefing per eligible company, flagging claims that its skill gap does not support.

    Use the language model configured in ``spark.skillmarket.textModel``, falling back to a template if it is
    unset. The ``model`` column records which was used.
    """
    model_name, model = load_configured_model(spark)
    output_dir = (
        f"{resolve_output_folder(spark, output)}/{model_name.replace(':', '.')}"
    )
    stored_briefings = run_briefings(
        open_warehouse(spark, data_dir), output_dir, model
    ).briefings
    audited = audit_briefings(stored_briefings, read_taxonomy(spark, data_dir))
    audit_columns = ("word_count", "missing_sections", *FINDINGS.values(), "grounded")
    return flat(
        audited.select(
            "company_name", lit(model_name).alias("model"), "briefing", *audit_columns
        )
    )
