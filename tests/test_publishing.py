"""Tests for database publishing, the BI extract, ad hoc SQL and dashboard lists."""

import pytest

from skillmarket.operators import dashboard, demand, gaps
from skillmarket.sources.warehouse import open_warehouse
from tests.support import assert_rows_equal, make_table_df, make_warehouse


@pytest.fixture
def stored(spark, odd_dir):
    return open_warehouse(spark, odd_dir)


def test_names_with_quotes_are_treated_as_literals(stored):
    name = "O'Neil & Co"
    injection_payload = "x' OR '1' = '1"
    statement = "SELECT * FROM companies WHERE company_name = :name"
    assert [
        stored.sql(statement, name=value).count() for value in (name, injection_payload)
    ] == [1, 0]
    assert not gaps.company_skill_gap(stored, name).isEmpty()
    assert gaps.company_skill_gap(stored, injection_payload).isEmpty()
    assert demand.jobs_by_city(stored, injection_payload).isEmpty()
    assert_rows_equal(demand.city_job_count(stored, injection_payload), [(0,)])


def test_skill_gap_is_empty_for_company_without_skills(spark):
    warehouse = make_warehouse(spark, {"Acme": ["SQL"], "Beta": ["Git"], "Blank": []})
    assert_rows_equal(gaps.skill_gap(warehouse, "Acme"), [("Git",)])
    assert gaps.skill_gap(warehouse, "Blank").isEmpty()


def test_dashboard_lists_are_sorted(stored):
    metrics = dashboard.dashboard_metrics(stored).collect()
    section_dfs = {
        "city": demand.list_cities(stored.jobs),
        "gap_company": gaps.companies_with_skills(stored),
        "market_skill": gaps.market_skills(stored.job_skills),
    }
    for section, names_df in section_dfs.items():
        labels = [row.label for row in metrics if row.section == section]
        assert labels == sorted(labels) == [row[0] for row in names_df.collect()]
    top_skill_counts = [row.figure for row in metrics if row.section == "top_skill"]
    assert top_skill_counts == sorted(top_skill_counts, reverse=True)
