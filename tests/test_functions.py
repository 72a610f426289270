"""Unit tests for scalar column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from skillmarket.functions import skill_lists, stats, text, values


def evaluate_expression(spark, expression, data_type, inputs) -> list:
    df = spark.createDataFrame(zip(inputs), f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def check(spark, expression, data_type, cases) -> None:
    assert evaluate_expression(spark, expression, data_type, cases) == list(
        cases.values()
    )


def test_parse_posting_date_preserves_local_date(spark):
    valid = {
        "2025-08-31T23:30:00-05:00": date(2025, 8, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "2025-09",
        "2025-9-1",
        "01.09.2025",
        "0000-01-01",
        " 2025-09-01",
        "",
        None,
    ]
    check(
        spark,
        values.parse_posting_date("value"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = ["ab 50k", "45.000,00", "NaN", "Infinity", "1d", " 1", "1\n", None]
    check(
        spark,
        values.parse_decimal(col("value")),
        "string",
        {"52000.0": 52000, "-1": -1} | dict.fromkeys(invalid),
    )


def test_missing_or_invalid_numeric_flag_parses_to_null(spark):
    cases = {"1": True, "1.0": True, "0.0": False, "ja": None, None: None}
    check(spark, values.parse_numeric_flag("value"), "string", cases)


def test_rounds_amounts_to_cents(spark):
    cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        1e16: None,
        float("nan"): None,
        float("inf"): None,
    }
    check(spark, values.round_to_cents("value"), "double", cases)


def test_normalizes_title_variants(spark):
    cases = {
        " DATA  Analyst (m/w/d)": "data analyst",
        "Dev(a (b) c)": "dev c",
        "Dev (offen": "dev offen",
        "(x) -": "",
    }
    check(spark, text.normalize_title("value"), "string", cases)


def test_normalize_company_name_strips_only_whole_word_legal_forms(spark):
    cases = {"Acme Bau GmbH & Co. KG": "acmebau", " AGENTUR AG": "agentur", "GmbH": ""}
    check(spark, text.normalize_company_name("value"), "string", cases)


@pytest.mark.parametrize(
    ("market", "held", "missing"),
    [
        (["SQL", "Agile", "Git", "AWS"], ["Git", "SQL"], ["AWS", "Agile"]),
        (["Git", "SQL"], ["SQL", "Linux", "Git"], []),
        (["SQL", "Git", "SQL"], [], ["Git", "SQL"]),
        (["SQL", "Git"], None, ["Git", "SQL"]),
    ],
)
def test_missing_skills(spark, market, held, missing):
    difference = skill_lists.missing_skills(lit(market), "value")
    assert evaluate_expression(spark, difference, "array<string>", [held]) == [missing]


def test_skill_lists_round_trip_through_csv_format(spark):
    inputs = [[], ["Power BI", "C#"], ["it's", "a\\", "x', 'y", "50%s"]]
    serialized = skill_lists.format_skill_list("value")
    assert evaluate_expression(spark, serialized, "array<string>", inputs[:2]) == [
        "[]",
        "['Power BI', 'C#']",
    ]
    assert (
        evaluate_expression(
            spark, skill_lists.parse_skill_list(serialized), "array<string>", inputs
        )
        == inputs
    )


def test_malformed_skill_lists_parse_to_null(spark):
    malformed = ["['SQL', 'Py", "SQL;Git", "[SQL]", "['SQL'] x", "", None]
    check(
        spark,
        skill_lists.parse_skill_list(col("value")),
        "string",
        dict.fromkeys(malformed),
    )


def test_wilson_interval(spark):
    interval = array(*stats.wilson_interval(col("value"), lit(10)))
    bounds_at_zero, bounds_at_half, bounds_at_one = evaluate_expression(
        spark, interval, "double", [0.0, 0.5, 1.0]
    )
    assert bounds_at_zero + bounds_at_half + bounds_at_one == pytest.approx(
        [0, 0.2775, 0.2366, 0.7634, 0.7225, 1], abs=1e-4
    )
