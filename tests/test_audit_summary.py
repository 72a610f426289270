"""Tests for the daily summary of audit findings in stored answers."""

from datetime import UTC, date, datetime

from skillmarket.operators.briefing_audit import briefing_findings, daily_findings
from tests.support import assert_rows_equal, make_table_df

SKILL_LISTS = {
    "company_skills": ["SQL"],
    "market_skills": ["AWS", "SQL"],
    "missing_skills": ["AWS"],
}

# Synthetic model answers as (day in May, answer) pairs.
ANSWERS = [
    (1, "Acme lacks AWS."),
    (1, "Acme should try Docker and Linux, as 37% do."),
    (1, None),
    (2, "Hiring Focus: AWS. Acme lacks SQL."),
    (3, None),
]


def test_counts_each_answer_once_per_finding_type_by_utc_date(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    rows = [
        {
            "briefing_id": briefing_id,
            "answered_at": datetime(2025, 5, day, 23, tzinfo=UTC),
            "answer": answer,
        }
        for briefing_id, (day, answer) in enumerate(ANSWERS)
    ]
    stored_df = make_table_df(
        session,
        "stored_briefings",
        [{"company_name": "Acme", **SKILL_LISTS, **row} for row in rows],
    )
    assert_rows_equal(
        daily_findings(stored_df, briefing_findings(stored_df)),
        [
            (date(2025, 5, 1), 3, 2, 1, 0, 0, 1, 1, 50.0),
            (date(2025, 5, 2), 1, 1, 0, 1, 1, 0, 1, 100.0),
            (date(2025, 5, 3), 1, 0, 0, 0, 0, 0, 0, None),
        ],
    )
