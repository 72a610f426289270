"""Tests for held-out model quality, behaviour on small training sets, and label leakage."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import explode, isnotnull, lit, sequence

from skillmarket.defaults import SKILLS
from skillmarket.models import job_attributes
from skillmarket.models.forecast import backtest_errors, forecast_shares
from skillmarket.models.related_terms import related_skill_terms
from skillmarket.models.segments import company_segments, describe_segments
from skillmarket.models.topics import description_topics
from skillmarket.operators.history import skill_trend
from skillmarket.sources.tables import read_table
from skillmarket.sources.warehouse import Warehouse, open_warehouse
from tests.support import (
    assert_rows_equal,
    postings,
    collect_sorted_rows,
    make_table_df,
    make_warehouse,
)


@pytest.fixture(scope="module")
def sample(spark, sample_data) -> Warehouse:
    return open_warehouse(spark, str(sample_data / "sf0.1"))


def make_warehouse_with_jobs(spark, *jobs: dict) -> Warehouse:
    rows = [
        {"job_id": job_id, "title": "Analyst", **job} for job_id, job in enumerate(jobs)
    ]
    return Warehouse(
        make_table_df(spark, "companies", []),
        make_table_df(spark, "jobs", rows),
        make_table_df(spark, "job_skills", []),
    )


def repartition_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(*(df.repartition(5) for df in warehouse))


def test_category_predictions_beat_majority_baseline_and_are_deterministic(sample):
    predictions = job_attributes.predict_category(sample)
    rows = predictions.collect()
    labelled = [row for row in rows if row.known_category is not None]
    accuracy = (
        100
        * sum(row.known_category == row.predicted_category for row in labelled)
        / len(labelled)
    )
    baseline = (
        100
        * max(Counter(row.known_category for row in labelled).values())
        / len(labelled)
    )
    assert accuracy > baseline + 25
    assert len(rows) == sample.jobs.count() and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert_rows_equal(
        job_attributes.category_accuracy(predictions),
        [(len(labelled), accuracy, baseline)],
    )
    assert collect_sorted_rows(
        job_attributes.predict_category(repartition_warehouse(sample))
    ) == collect_sorted_rows(predictions)


@pytest.mark.parametrize("categories", [8, 2500])
def test_category_model_handles_high_cardinality_titles_and_labels(
    spark, no_small_lookups, categories
):
    jobs = [
        {"title": f"t{number % 8000}", "category": f"c{number % 8000 % categories}"}
        for number in range(80_000)
    ]
    predictions = job_attributes.predict_category(
        make_warehouse_with_jobs(spark, *jobs)
    )
    assert job_attributes.category_accuracy(predictions).first().accuracy_pct > 95


def test_salary_model_handles_rare_titles(spark):
    jobs = [
        {"title": f"t{n % 5000}", "salary_min": Decimal(30_000 + n % 5000 % 9 * 8000)}
        for n in range(60_000)
    ]
    errors = job_attributes.salary_error(
        job_attributes.estimate_salary(make_warehouse_with_jobs(spark, *jobs))
    ).first()
    assert errors.mean_error < 0.2 * errors.baseline_error


def test_category_predictions_have_no_label_leakage(spark):
    def predict_categories(*categories):
        predictions = job_attributes.predict_category(
            make_warehouse_with_jobs(
                spark, *[{"category": name} for name in categories]
            )
        )
        return [
            row.predicted_category for row in predictions.orderBy("job_id").collect()
        ]

    assert predict_categories("IT", "Vertrieb") == ["Vertrieb", "IT"]
    assert predict_categories("IT", "Unknown", None) == [None, "IT", "IT"]


def test_salary_estimates_beat_median_baseline(sample):
    estimates = job_attributes.estimate_salary(sample)
    pdf = estimates.toPandas()
    mae = (pdf.estimated_salary - pdf.stated_salary).abs().mean()
    baseline_mae = (pdf.stated_salary.median() - pdf.stated_salary).abs().mean()
    assert mae < 0.7 * baseline_mae
    assert pdf.estimated_salary.between(*job_attributes.PLAUSIBLE_SALARY).all()
    metrics = job_attributes.salary_error(estimates).first()
    assert tuple(metrics) == pytest.approx(
        (pdf.stated_salary.count(), mae, baseline_mae), rel=1e-3
    )


def test_salary_model_trains_only_on_plausible_stated_salaries_of_other_jobs(spark):
    jobs = [{"salary_min": Decimal(amount)} for amount in (40_000, 90_000, 25)]
    predicted_salary_job = {"salary_min": Decimal(200_000), "salary_is_predicted": True}
    estimates = job_attributes.estimate_salary(
        make_warehouse_with_jobs(spark, *jobs, predicted_salary_job)
    )
    assert collect_sorted_rows(estimates) == [
        (0, 40_000, 90_000),
        (1, 90_000, 40_000),
        (2, None, 60_000),
        (3, None, 60_000),
    ]


def test_salary_model_feature_count_is_bounded_by_labelled_vocabulary(
    spark, monkeypatch
):
    feature_counts = []
    original_fit = LinearRegression.fit

    def fit_spy(estimator, dataset):
        model = original_fit(estimator, dataset)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    labelled = [
        {"title": f"t{n % 50}", "salary_min": Decimal(30_000 + n % 50 * 1000)}
        for n in range(200)
    ]
    unlabelled = [{"title": f"u{n}"} for n in range(100)]
    estimates = job_attributes.estimate_salary(
        make_warehouse_with_jobs(spark, *labelled, *unlabelled)
    )
    assert len(feature_counts) == 5 and all(
        45 <= count <= 50 for count in feature_counts
    )
    assert estimates.where(isnotnull("estimated_salary")).count() == 300


def test_salary_model_trains_on_jobs_without_tokens(spark):
    jobs = [{"title": "", "salary_min": Decimal(amount)} for amount in (40_000, 90_000)]
    estimates = job_attributes.estimate_salary(
        make_warehouse_with_jobs(spark, *jobs, {})
    )
    assert collect_sorted_rows(estimates) == [
        (0, 40_000, 90_000),
        (1, 90_000, 40_000),
        (2, None, 60_000),
    ]


def test_skill_suggestions_beat_popularity_baseline(sample):
    suggestions = job_attributes.predict_hidden_skills(sample)
    detected = defaultdict(set)
    suggested = defaultdict(dict)
    for job_id, skill in sample.job_skills.collect():
        detected[job_id].add(skill)
    for job_id, _, skill, score in sorted(suggestions.collect()):
        suggested[job_id][skill] = score
    top_skills = dict(
        Counter(skill for skills in detected.values() for skill in skills).most_common(
            3
        )
    )
    hit_rate = 100 * np.mean(
        [
            not skills.isdisjoint(suggested[job_id])
            for job_id, skills in detected.items()
        ]
    )
    baseline = 100 * np.mean(
        [not skills.isdisjoint(top_skills) for skills in detected.values()]
    )
    assert hit_rate > baseline + 10
    assert len(suggested) == sample.jobs.count()
    assert all(
        first >= second >= third
        for first, second, third in (s.values() for s in suggested.values())
    )
    metrics = job_attributes.suggestion_hit_rate(suggestions, sample.job_skills).first()
    assert tuple(metrics) == pytest.approx((len(detected), hit_rate, baseline))


def test_skill_suggestions_have_no_label_leakage(spark):
    suggestions = job_attributes.predict_hidden_skills(
        make_warehouse(spark, {"A": ["Git"], "B": ["SQL"]})
    )
    assert_rows_equal(
        suggestions,
        [
            (0, 1, "SQL", 1.0),
            (0, 2, "Git", 0.0),
            (1, 1, "Git", 1.0),
            (1, 2, "SQL", 0.0),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_skill_variance_and_are_deterministic(
    spark, sample_data, scale
):
    warehouse = open_warehouse(spark, str(sample_data / scale))
    assignments = company_segments(warehouse)
    pdf = assignments.toPandas()
    features = pdf.skills.str.join("|").str.get_dummies()
    within_cluster_sse = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.75 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert set(pdf.segment) <= set(range(8))
    assert (pdf.groupby("segment").segment.transform("size") == pdf.segment_size).all()
    assert collect_sorted_rows(
        company_segments(repartition_warehouse(warehouse))
    ) == collect_sorted_rows(assignments)


def test_segments_are_robust_to_one_company_dominating_skill_counts(spark):
    skills_by_company = {
        f"{group}{number}": [f"{group}{skill}" for skill in range(60)]
        for group in "AB"
        for number in range(20)
    }
    companies, jobs, job_skills = make_warehouse(
        spark, {"Q": [f"Q{skill}" for skill in range(256)]} | skills_by_company
    )
    skewed_skills = job_skills.where("job_id = 0").withColumn(
        "job_id", explode(sequence(lit(100), lit(150)))
    )
    assignments = company_segments(
        Warehouse(companies, jobs, job_skills.union(skewed_skills))
    ).collect()
    assert (
        len({row.segment for row in assignments})
        == len({(row.company_name[0], row.segment) for row in assignments})
        == 3
    )


def test_segments_with_fewer_skill_sets_than_segments(spark):
    assignments = company_segments(
        make_warehouse(spark, {"A": ["SQL"], "B": ["SQL"], "C": ["Git"], "D": []})
    )
    assert_rows_equal(
        describe_segments(assignments).drop("segment"), [(2, ["SQL"]), (1, ["Git"])]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_backtest_error_does_not_exceed_worst_naive_baseline(spark, sample_data, scale):
    forecasts = forecast_shares(
        skill_trend(read_table(spark, str(sample_data / scale), "raw_postings"))
    )
    errors = backtest_errors(forecasts).first()
    assert (
        errors.backtest_error <= max(errors.previous_error, errors.mean_error) + 1e-12
    )
    assert all(
        0 <= row.low_pct <= row.forecast_pct <= row.high_pct <= 100
        for row in forecasts.collect()
    )


def test_forecast_requires_eight_snapshots_and_backtest_has_no_lookahead(spark):
    def forecast(*shares):
        rows = [
            ("SQL", i, float(pct), float(shares[i - 1]) if i else None)
            for i, pct in enumerate(shares)
        ]
        trend = spark.createDataFrame(
            rows, "skill_name string, snapshot_id long, pct double, previous_pct double"
        )
        return forecast_shares(trend).first()

    history = (1, 3, 2, 4, 6, 3, 5)
    assert forecast(*history)[1:7] == (7, 5.0, None, None, None, None)
    low = forecast(*history, 0)
    high = forecast(*history, 90)
    assert low.backtest_pct == high.backtest_pct
    assert low.forecast_pct < high.forecast_pct


def test_topic_model_separates_categories_and_counts_all_documents(spark):
    rng = random.Random(0)
    categories = [f"thema{letter}" for letter in "abcdefghij"]
    rows = [
        {
            "category": category,
            "description": "Wir suchen "
            + " ".join(f"{category}{rng.randrange(12)}" for _ in range(20)),
        }
        for category in categories * 40
    ]
    topics = description_topics(
        postings(spark, *rows, rows[0], {"description": "..."}, {}), top_words=5
    ).collect()
    assert (sum(row.texts for row in topics), sum(row.postings for row in topics)) == (
        401,
        402,
    )
    assert [row.unknown_category_postings for row in topics if row.topic is None] == [1]
    pure_topics = [
        row
        for row in topics
        if row.texts == 40 and row.top_words.count(row.leading_category) == 5
    ]
    assert len(pure_topics) >= 5


def test_topic_model_trains_on_all_documents_and_informative_terms(spark, monkeypatch):
    fit_calls, original_fit = [], LDA.fit

    def fit_spy(estimator, dataset):
        fit_calls.append(
            (
                estimator.getSubsamplingRate(),
                dataset.count(),
                dataset.first().features.size,
            )
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(LDA, "fit", fit_spy)
    texts = [
        f"{n} " + " ".join(f"wort{(3 * n + step) % 6000}" for step in range(3))
        for n in range(4000)
    ]
    description_topics(
        postings(spark, *[{"description": text} for text in texts]),
        passes=1,
        text_share_range=(0, 1),
    )
    assert fit_calls == [(1.0, 4000, 6000)]


@pytest.mark.parametrize("further_terms", [0, 5000])
def test_related_terms_include_spelling_variants_and_synonyms(spark, further_terms):
    tools_by_template = {
        "Berichte mit {} bauen": ["Power BI", "PowerBI"],
        "Cluster unter {} betreiben": ["Kubernetes", "k8s"],
    }
    texts = [
        f"Stelle {n}: {template.format(tool)}"
        for template, tools in tools_by_template.items()
        for tool in tools
        for n in range(8)
    ]
    vocabulary = [*SKILLS, *(f"Werkzeug {number}" for number in range(further_terms))]
    related = related_skill_terms(
        postings(spark, *[{"description": text} for text in [*texts, None]]),
        vocabulary,
        n=1,
    )
    expected = [("Power BI", "powerbi", 8, True), ("Kubernetes", "k8s", 8, False)]
    assert_rows_equal(
        related.select("skill_name", "word", "occurrences", "similar_spelling"),
        expected,
    )
