"""Rule-based validation of a text model's answers against the three skill lists in its prompt. No model is called.

``unsupported_skill``   a vocabulary skill that is in none of the lists
``not_missing``         a skill that follows "lacks" or "missing" in its sentence but is not in the gap
``not_held``            any other skill under Hiring Focus that the company does not have
``unsupported_figure``  a number that is neither the length of a list nor a numbered-list marker

The company's own name is ignored. Skill names and numbers match only when not adjacent to a word character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_from_unix_date,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    instr,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unix_seconds,
    when,
)

from skillmarket.defaults import SKILLS
from skillmarket.functions.matching import WORD_CHARACTER, WORD_CHARACTER_BEHIND
from skillmarket.functions.skill_lists import coalesce_skills, collect_skill_set
from skillmarket.functions.stats import percent
from skillmarket.operators.briefings import GAP_LISTS, SECTIONS
from skillmarket.operators.tagging import Vocabulary, find_terms

# Maps each finding type to the ``audit_briefings`` output column that lists its items.
FINDINGS = {
    "unsupported_skill": "unsupported_skills",
    "not_held": "wrongly_held",
    "not_missing": "wrongly_missing",
    "unsupported_figure": "unsupported_figures",
}

_SECONDS_PER_DAY = 86_400
_MISSING_CLAIM_PATTERN = (
    f"(?<!{WORD_CHARACTER_BEHIND})(?:lacks|missing)(?!{WORD_CHARACTER})"
)
_NUMBER_PATTERN = rf"(?<!{WORD_CHARACTER_BEHIND})(?<![0-9][.,])[0-9]++(?:[.,][0-9]++)*+(?!{WORD_CHARACTER})"


def _skill_findings(
    answers: DataFrame, key: str, vocabulary: Vocabulary, match_case: bool
) -> DataFrame:
    def is_listed_in(column: str) -> Column:
        normalize = (lambda skill: skill) if match_case else lower
        return exists(
            coalesce_skills(column),
            lambda skill: normalize(skill).eqNullSafe(normalize(col("item"))),
        )

    matches = find_terms(answers.select(key, "description"), vocabulary).filter(
        "NOT (word_before OR word_after)"
    )
    prefix = substring(lower("description").cast("binary"), 1, col("offset")).cast(
        "string"
    )
    sentence = substring_index(replace("before", lit(". "), lit("\n")), "\n", -1)
    focus, comparison = (heading.lower() for heading in SECTIONS[:2])
    since_focus = substr("before", instr("before", focus))
    in_company, in_market, in_gap = map(is_listed_in, GAP_LISTS)
    finding = (
        when(~(in_company | in_market | in_gap), "unsupported_skill")
        .when(sentence.rlike(_MISSING_CLAIM_PATTERN), when(~in_gap, "not_missing"))
        .when(
            col("before").contains(focus)
            & ~since_focus.contains(comparison)
            & ~in_company,
            "not_held",
        )
    )
    mentions = matches.select(key, "offset", col("skill_name").alias("item")).join(
        answers, key
    )
    # The explode computes the prefix once; otherwise the filter on findings would recompute it for each condition.
    return mentions.withColumn("before", explode(array(prefix))).select(
        key, finding.alias("finding"), "item"
    )


def _figure_findings(answers: DataFrame, key: str) -> DataFrame:
    def extract_numbers(line: Column) -> Column:
        to_first_letter = regexp_extract(line, r"^\P{L}*+\p{L}?", 0)
        from_first_letter = regexp_replace(line, r"^\P{L}++", "")
        leading_numbers = regexp_extract_all(
            to_first_letter, lit(rf"{_NUMBER_PATTERN}(?!\.)"), 0
        )
        return concat(
            leading_numbers,
            regexp_extract_all(from_first_letter, lit(_NUMBER_PATTERN), 0),
        )

    numbers = flatten(transform(split(lower("description"), "\n"), extract_numbers))
    list_sizes = array(
        *[size(coalesce_skills(name)).cast("string") for name in GAP_LISTS]
    )
    return answers.select(
        key, lit("unsupported_figure"), explode_outer(array_except(numbers, list_sizes))
    )


def briefing_findings(
    briefings: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    key: str = "briefing_id",
    match_case: bool = True,
) -> DataFrame:
    """Validate each ``answer`` and return the distinct ``finding`` and ``item`` pairs per ``key``.

    Skills are detected case-insensitively. With ``match_case``, list entries must match the vocabulary's casing.
    """
    text = replace("answer", "company_name", lit(" ")).alias("description")
    answers = briefings.filter(isnotnull("answer")).select(key, *GAP_LISTS, text)
    findings = _skill_findings(answers, key, vocabulary, match_case).union(
        _figure_findings(answers, key)
    )
    return findings.dropna().distinct()


def daily_findings(briefings: DataFrame, findings: DataFrame) -> DataFrame:
    """Count stored calls, ``answers`` and flagged answers (by finding type and overall) per UTC ``day``."""
    finding_types = findings.groupBy("briefing_id").agg(
        collect_set("finding").alias("kinds")
    )
    day = date_from_unix_date(
        floor(unix_seconds("answered_at") / _SECONDS_PER_DAY).cast("int")
    )
    calls = briefings.select(
        "briefing_id", day.alias("day"), isnotnull("answer").alias("answered")
    )
    return (
        calls.join(finding_types, "briefing_id", "left")
        .groupBy("day")
        .agg(
            count("*").alias("calls"),
            count_if("answered").alias("answers"),
            *[count_if(array_contains("kinds", kind)).alias(kind) for kind in FINDINGS],
            count("kinds").alias("flagged"),
        )
        .withColumn("flagged_pct", percent("flagged", "answers"))
    )


def audit_briefings(briefings: DataFrame, vocabulary: Vocabulary = SKILLS) -> DataFrame:
    """Validate each company's ``briefing``, adding the ``FINDINGS`` array columns and ``missing_sections``.

    ``grounded`` is true when all of these arrays are empty.
    """
    answers = briefings.withColumn("answer", col("briefing"))
    findings = briefing_findings(answers, vocabulary, "company_name", match_case=False)
    aggs = [
        collect_skill_set(when(col("finding") == kind, col("item"))).alias(name)
        for kind, name in FINDINGS.items()
    ]
    text = lower(coalesce("briefing", lit("")))
    violations = {
        "missing_sections": F.filter(
            lit(list(SECTIONS)), lambda heading: ~text.contains(lower(heading))
        ),
        **{name: coalesce_skills(name) for name in FINDINGS.values()},
    }
    return (
        briefings.join(
            findings.groupBy("company_name").agg(*aggs), "company_name", "left"
        )
        .withColumns(
            {"word_count": regexp_count("briefing", lit(r"\S+")), **violations}
        )
        .withColumn("grounded", size(concat(*violations)) == 0)
    )
