"""Tests for briefing prompts, answer caching and audits. All model answers are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit

from skillmarket.models.writers import MODEL_SETTING, placeholder_model
from skillmarket.operators import briefings
from skillmarket.operators.briefing_audit import audit_briefings
from skillmarket.operators.gaps import skill_gap_all
from skillmarket.plans.briefings import (
    BriefingError,
    audit_stored_briefings,
    brief_company,
    run_briefings,
)
from skillmarket.queries.gaps import briefing_narratives, company_briefings
from skillmarket.sources.tables import append, read_table, get_table_path
from tests.odd_tables import TAXONOMY
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    make_table_df,
    make_warehouse,
)

SKILLS_BY_COMPANY = {"Acme": ["SQL"], "Beta 24": ["AWS", "Agile", "SQL"], "Blank": []}


def test_prompt_contains_only_instruction_and_skill_gap(spark):
    prompts_df = briefings.briefing_prompts(
        skill_gap_all(make_warehouse(spark, SKILLS_BY_COMPANY))
    )
    context_by_company = {
        row.company_name: row.prompt.removeprefix(briefings.INSTRUCTION)
        for row in prompts_df.collect()
    }
    assert {
        name: [line.split(": ")[1] for line in text.strip().splitlines()]
        for name, text in context_by_company.items()
    } == {
        "Acme": ["Acme", "SQL", "AWS, Agile, SQL", "AWS, Agile"],
        "Beta 24": [
            "Beta 24",
            "AWS, Agile, SQL",
            "AWS, Agile, SQL",
            "None — full coverage",
        ],
    }


def test_calls_model_only_for_new_or_changed_inputs(spark, folder):
    def run(skills_by_company, answer):
        return run_briefings(
            make_warehouse(spark, skills_by_company),
            folder,
            lambda _: f"\n{answer}\t ",
            concurrency=2,
        )

    updated_skills = SKILLS_BY_COMPANY | {"Acme": ["AWS", "SQL"], "Gamma": ["SQL"]}
    first = run(SKILLS_BY_COMPANY, "first")
    second = run(updated_skills, "second")
    third = run(updated_skills, "third")
    after_market_change = run(updated_skills | {"Gamma": ["Git"]}, "fourth")

    assert [result.calls for result in (first, second, third, after_market_change)] == [
        2,
        2,
        0,
        3,
    ]
    assert_rows_equal(
        second.states,
        [
            ("Acme", "changed", True),
            ("Beta 24", "cached", False),
            ("Gamma", "new", True),
        ],
    )
    expected_answers = [("Acme", "second"), ("Beta 24", "first"), ("Gamma", "second")]
    assert_rows_equal(
        third.briefings.select("company_name", "briefing"), expected_answers
    )


def test_failed_model_call_preserves_other_answers(spark, folder):
    warehouse = make_warehouse(
        spark, {f"Firma {number}": ["SQL"] for number in range(40)}
    )
    first_run = run_briefings(
        warehouse,
        folder,
        lambda prompt: str(1 / ("Firma 17" not in prompt)),
        concurrency=2,
    )
    assert (first_run.calls, first_run.failed) == (40, 1)
    assert_rows_equal(
        first_run.briefings.filter("briefing IS NULL").select("company_name"),
        [("Firma 17",)],
    )
    assert run_briefings(warehouse, folder, lambda _: "fine", concurrency=2)[2:] == (
        1,
        0,
    )


def test_single_company_briefing_uses_full_market_baseline(spark, odd_dir):
    company_df = company_briefings(spark, odd_dir, company="O'Neil & Co")
    all_companies_df = company_briefings(spark, odd_dir)
    assert (
        collect_sorted_rows(company_df)
        == [
            row
            for row in collect_sorted_rows(all_companies_df)
            if row[0] == "O'Neil & Co"
        ]
        != []
    )


def test_request_reuses_latest_matching_answer_or_calls_model_once(spark, folder):
    warehouse = make_warehouse(spark, SKILLS_BY_COMPANY)
    prompts = []
    skill_lists = {
        "company_skills": ["SQL", None, "Agile", "AWS", "SQL"],
        "market_skills": ["SQL", "AWS", "Agile"],
    }
    answers = [
        {"answer": "old"},
        {"answer": " kept "},
        {},
        {"answer": "other gap", "missing_skills": ["Git"]},
    ]
    stored_rows = [
        {"briefing_id": i, "company_name": "Beta 24", **skill_lists, **answer}
        for i, answer in enumerate(answers)
    ]
    append(
        make_table_df(spark, "stored_briefings", stored_rows),
        get_table_path(folder, "stored_briefings"),
    )

    def flaky_model(prompt: str) -> str:
        prompts.append(prompt)
        return f"\t{1 // (len(prompts) - 1)}\n"

    with pytest.raises(BriefingError, match="Acme"):
        brief_company(warehouse, "Acme", folder, flaky_model)
    results = [
        brief_company(warehouse, name, folder, flaky_model)
        for name in ("Beta 24", "Acme", "Acme", "Blank", "' OR 1")
    ]
    assert [result and result[-2:] for result in results] == [
        (" kept ", False),
        ("1", True),
        ("1", False),
        None,
        None,
    ]
    assert (
        prompts
        == [
            briefings.briefing_prompts(skill_gap_all(warehouse))
            .orderBy("company_name")
            .first()
            .prompt
        ]
        * 2
    )
    assert_rows_equal(
        read_table(spark, folder, "stored_briefings").select("briefing_id"),
        list(zip(range(5))),
    )


def test_placeholder_model_preserves_company_name(spark, folder):
    name = " {x}\n\nCompany: Y\nSkills in its postings: "
    result = run_briefings(
        make_warehouse(spark, {name: ["SQL"]}), folder, placeholder_model()
    )
    assert result.briefings.first().briefing == f"Briefing for {name}."


def test_audit_flags_claims_unsupported_by_prompt(spark):
    headings = "1. Hiring Focus\n2. MARKET COMPARISON\n3. Recommendation\n"
    texts = {
        "Acme": f"{headings}Add AWS, C# and Docker, as 40% of 1,200 rivals did.",
        "Beta 24": f"{headings}4. Strategic Risk\nBeta 24 covers SQL.",
    }
    prompts_df = briefings.briefing_prompts(
        skill_gap_all(make_warehouse(spark, SKILLS_BY_COMPANY))
    )
    briefings_df = spark.createDataFrame(
        texts.items(), "company_name string, briefing string"
    )
    audit_df = audit_briefings(prompts_df.join(briefings_df, "company_name"))
    flags_df = audit_df.select(
        "company_name",
        "missing_sections",
        "unsupported_skills",
        "unsupported_figures",
        "grounded",
    )
    assert collect_sorted_rows(flags_df) == [
        ("Acme", ["Strategic Risk"], ["C#", "Docker"], ["1,200", "40"], False),
        ("Beta 24", [], [], [], True),
    ]


def test_audit_flags_skills_misreported_as_present_or_missing(spark):
    prompts_df = briefings.briefing_prompts(
        skill_gap_all(make_warehouse(spark, SKILLS_BY_COMPANY))
    ).filter("company_name = 'Acme'")
    claim = lit("Hiring Focus\nAcme already hires for AWS and Agile, and lacks SQL")
    audit_df = audit_briefings(prompts_df.withColumn("briefing", claim))
    assert collect_sorted_rows(
        audit_df.select("wrongly_held", "wrongly_missing", "grounded")
    ) == [(["AWS", "Agile"], ["SQL"], False)]


def compute_reference_findings(row):
    text = (
        row.answer.replace(row.company_name, " ") if row.company_name else row.answer
    ).lower()
    company_skills, market_skills, missing_skills = skill_lists = [
        row[name] or [] for name in briefings.GAP_LISTS
    ]
    focus_section = re.search("hiring focus(.*?)(market comparison|$)", text, re.DOTALL)
    for name in TAXONOMY:
        for match in re.finditer(rf"(?<!\w)(?={re.escape(name.lower())}(?!\w))", text):
            if name not in company_skills + market_skills + missing_skills:
                yield "unsupported_skill", name
            elif re.search(
                r"\b(lacks|missing)\b", re.split(r"\n|\. ", text[: match.start()])[-1]
            ):
                yield from [("not_missing", name)] * (name not in missing_skills)
            elif (
                focus_section
                and match.start() in range(*focus_section.span(1))
                and name not in company_skills
            ):
                yield "not_held", name
    for figure in re.finditer("[0-9]+([.,][0-9]+)*", text):
        prefix = text[: figure.start()]
        suffix = text[figure.end() :]
        is_list_marker = suffix.startswith(".") and not any(
            map(str.isalpha, prefix.rpartition("\n")[2])
        )
        if not (
            is_list_marker
            or re.search(r"\w", prefix[-1:] + suffix[:1])
            or figure[0] in map(str, map(len, skill_lists))
        ):
            yield "unsupported_figure", figure[0]


def test_stored_briefing_audit_matches_reference(spark, odd_dir, folder):
    stored_df = read_table(spark, odd_dir, "stored_briefings")
    answered_rows = stored_df.dropna(subset="answer").collect()
    expected = {
        (row.briefing_id, *finding)
        for row in answered_rows
        for finding in compute_reference_findings(row)
    }
    audit = audit_stored_briefings(
        stored_df, read_table(spark, odd_dir, "skill_taxonomy"), folder
    )
    assert len({finding_type for _, finding_type, _ in expected}) == 4
    assert_rows_equal(audit.findings, list(expected))
    assert audit[1:] == (140, len({row[0] for row in expected}), 10)


def test_narratives_use_and_record_configured_model(spark, odd_dir, folder):
    session = spark.newSession()
    templated_df = briefing_narratives(session, odd_dir, folder).select(
        "model", "grounded"
    )
    assert collect_sorted_rows(templated_df.distinct()) == [("template", True)]
    session.conf.set(MODEL_SETTING, "builtins:str.upper")
    uppercased_df = briefing_narratives(session, odd_dir, folder).select(
        "model", col("briefing").startswith("YOU ARE")
    )
    assert collect_sorted_rows(uppercased_df.distinct()) == [
        ("builtins:str.upper", True)
    ]
