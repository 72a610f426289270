"""Executive briefing generation. A text model summarizes a precomputed skill gap and does no calculation itself."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, size, when

from skillmarket.functions.skill_lists import join_skills
from skillmarket.functions.text import fingerprint
from skillmarket.schemas import STRING, record

TextModel = Callable[[str], str]
"""A function from a prompt to its answer. It is sent to the executors, so it must be picklable."""

SECTIONS = ("Hiring Focus", "Market Comparison", "Recommendation", "Strategic Risk")
TARGET_WORDS = 180

INSTRUCTION = (
    "You are writing for the HR director of the company named below. Explain what its skill gap means, "
    f"in about {TARGET_WORDS} words under these four headings: {', '.join(SECTIONS)}. "
    "Work from the lists below alone. Do not invent facts: name no figure, employer or technology "
    "that they do not give."
)

# The label that precedes each of the four prompt fields.
PROMPT_LABELS = {
    "company_name": "\n\nCompany: ",
    "skills_text": "\nSkills in its postings: ",
    "market_text": "\nSkills in the whole market: ",
    "missing_text": "\nMarket skills it lacks: ",
}

# Placeholder text for empty lists in a prompt.
NO_SKILLS = "None detected"
NO_MARKET = "None available"
NO_GAP = "None — full coverage"

GAP_LISTS = ("company_skills", "market_skills", "missing_skills")

ANSWERS = record(prompt_hash=STRING, company_name=STRING, briefing=STRING)


def briefing_prompts(gaps: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Build one ``prompt`` per row of ``skill_gap_all``. Its ``prompt_hash`` changes whenever an input does."""

    def format_skills(column: str, placeholder: str) -> Column:
        return when(size(column) > 0, join_skills(column)).otherwise(placeholder)

    prompt_parts = [
        part
        for name, label in PROMPT_LABELS.items()
        for part in (lit(label), col(name))
    ]
    return (
        gaps.select(
            "company_name",
            *GAP_LISTS,
            format_skills("company_skills", NO_SKILLS).alias("skills_text"),
            format_skills("market_skills", NO_MARKET).alias("market_text"),
            format_skills("missing_skills", NO_GAP).alias("missing_text"),
        )
        .withColumn("prompt", concat(lit(instruction), *prompt_parts))
        .withColumn("prompt_hash", fingerprint("prompt"))
    )


def pending_briefings(prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the prompts that have no stored answer."""
    return prompts.join(answers, "prompt_hash", "left_anti")


def briefing_states(prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """Classify each company's briefing as ``cached``, ``changed`` since an earlier one, or ``new``."""
    cached_prompts = answers.select(
        "prompt_hash", lit("cached").alias("same_inputs")
    ).distinct()
    briefed_companies = answers.select(
        "company_name", lit("changed").alias("same_company")
    ).distinct()
    return (
        prompts.join(cached_prompts, "prompt_hash", "left")
        .join(briefed_companies, "company_name", "left")
        .select(
            "company_name",
            coalesce("same_inputs", "same_company", lit("new")).alias("state"),
        )
        .withColumn("needs_call", col("state") != "cached")
    )


def generate_briefings(
    prompts: DataFrame, model: TextModel, concurrency: int | None = None
) -> DataFrame:
    """Return the model's stripped answer to each prompt, making at most ``concurrency`` calls at a time.

    A failed call yields a null ``briefing`` and the error in ``failure`` without affecting other calls. Every action on
    the result calls the model again, so write it once and read it back.
    """

    def call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            return model(prompt).strip(), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            briefings, failures = zip(*map(call_model, batch.pop("prompt")))
            yield batch.assign(briefing=briefings, failure=failures)

    num_partitions = concurrency or prompts.sparkSession.sparkContext.defaultParallelism
    requests = prompts.select("prompt_hash", "company_name", "prompt")
    return requests.repartition(num_partitions, "prompt_hash").mapInPandas(
        process_batches, record(ANSWERS, failure=STRING)
    )
