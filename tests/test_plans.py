"""Tests for shuffles, column pruning and predicate pushdown in physical plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, explode, row_number

from skillmarket.operators.tagging import extract_skills
from skillmarket.queries.catalog import QUERIES
from skillmarket.sources.tables import read_table
from tests.support import assert_scalable_plan, get_physical_plan


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extract_skills", 0),
        ("read_raw_csv", 0),
        ("clean_postings", 1),
        ("flatten_postings", 1),
        ("top_skills", 1),
    ],
)
def test_number_of_shuffles(spark, odd_dir, name, shuffles):
    assert (
        len(get_shuffled_columns(get_physical_plan(QUERIES[name](spark, odd_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_skills_from_raw",
        "resolve_ids",
        "skill_trend",
        "truncation_share",
        "dedup_skill_loss",
    ],
)
def test_descriptions_are_tagged_once_and_never_shuffled(
    spark, odd_dir, written_plans, name
):
    plan = "\n".join([get_physical_plan(QUERIES[name](spark, odd_dir)), *written_plans])
    assert plan.count("lower(description") == 1
    assert get_shuffled_columns(plan) and not any(
        "description" in columns for columns in get_shuffled_columns(plan)
    )


@pytest.mark.parametrize(
    "name",
    ["cleaning_stats", "posting_age", "load_companies", "approx_salary_quantiles"],
)
def test_unused_description_column_is_pruned(spark, odd_dir, name):
    assert "description" not in get_physical_plan(QUERIES[name](spark, odd_dir))


def test_clean_raw_files_parses_and_shuffles_records_once(
    spark, odd_dir, written_plans
):
    QUERIES["clean_raw_files"](spark, odd_dir)
    plan = "\n".join(written_plans)
    assert plan.count("from_csv(") == 1
    assert (
        len(
            [
                columns
                for columns in get_shuffled_columns(plan)
                if re.search(r"\btitle#", columns)
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "lookups"), [("build_warehouse", 0), ("load_clean_files", 1)]
)
def test_load_assigns_ids_only_to_new_jobs_and_limits_lookup_to_batch_companies(
    spark, odd_dir, written_plans, name, lookups
):
    QUERIES[name](spark, odd_dir)
    (id_assignment_plan,) = (
        plan for plan in written_plans if "row_number()" in plan and "title" in plan
    )
    lookup_plans = [plan for plan in written_plans if "min(job_id" in plan]
    assert ("LeftAnti" in id_assignment_plan, len(lookup_plans)) == (
        bool(lookups),
        lookups,
    )
    assert all(
        "BroadcastHashJoin" in plan and "batch-companies" in plan
        for plan in lookup_plans
    )


def test_city_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(location,Köln)" in get_physical_plan(
        QUERIES["jobs_by_city"](spark, odd_dir, "Köln")
    )


def test_assert_scalable_plan_rejects_known_antipatterns(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_postings")
    unscalable_dfs = [
        raw.join(spark.range(3), col("id") < col("ingest_seq")),
        raw.select(row_number().over(Window.orderBy("ingest_seq"))),
        extract_skills(raw).select(explode("extracted_skills")),
    ]
    for df in unscalable_dfs:
        with pytest.raises(AssertionError):
            assert_scalable_plan(df)
