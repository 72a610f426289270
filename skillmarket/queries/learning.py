"""Prediction and unsupervised learning queries. Holdout metrics are written to reports alongside a baseline."""

from pyspark.sql import DataFrame, SparkSession

from skillmarket.models import forecast, job_attributes, related_terms, segments, topics
from skillmarket.operators.history import skill_trend
from skillmarket.operators.tagging import with_missing_terms
from skillmarket.queries.common import (
    flat,
    resolve_output_folder,
    read_postings_and_vocabulary,
    read_vocabulary,
)
from skillmarket.reporting import write_report
from skillmarket.sources.tables import read_table
from skillmarket.sources.warehouse import open_warehouse


def predict_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each job's predicted category alongside its source category."""
    predictions = job_attributes.predict_category(open_warehouse(spark, data_dir))
    write_report(
        job_attributes.category_accuracy(predictions),
        resolve_output_folder(spark, output),
        "category_accuracy",
    )
    return predictions


def estimate_salary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each job's estimated salary alongside its advertised salary."""
    estimates = job_attributes.estimate_salary(open_warehouse(spark, data_dir))
    write_report(
        job_attributes.salary_error(estimates),
        resolve_output_folder(spark, output),
        "salary_error",
    )
    return estimates


def predict_hidden_skills(
    spark: SparkSession, data_dir: str, n: int = 3, output: str | None = None
) -> DataFrame:
    """Predict the skills each job requires, whether or not its possibly truncated description mentions them."""
    warehouse = open_warehouse(spark, data_dir)
    suggestions = job_attributes.predict_hidden_skills(warehouse, n)
    hit_rate = job_attributes.suggestion_hit_rate(suggestions, warehouse.job_skills, n)
    write_report(hit_rate, resolve_output_folder(spark, output), "skill_hit_rate")
    return suggestions


def company_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each eligible company to a hiring segment."""
    assignments = segments.company_segments(open_warehouse(spark, data_dir))
    write_report(
        segments.describe_segments(assignments),
        resolve_output_folder(spark, output),
        "segments",
    )
    return flat(assignments)


def forecast_skill_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each skill's share in the next snapshot. The forecast is null if there are too few snapshots."""
    raw_postings, vocabulary = read_postings_and_vocabulary(spark, data_dir)
    forecasts = forecast.forecast_shares(skill_trend(raw_postings, vocabulary))
    write_report(
        forecast.backtest_errors(forecasts),
        resolve_output_folder(spark, output),
        "forecast_backtest",
    )
    return with_missing_terms(
        forecasts.drop("previous_pct", "earlier_mean_pct"), vocabulary
    ).fillna({"snapshots": 0})


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the descriptions and count the postings per topic."""
    return topics.description_topics(read_table(spark, data_dir, "raw_postings"))


def related_skill_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each skill, return out-of-vocabulary words that appear in similar contexts in the descriptions."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    return related_terms.related_skill_terms(
        raw_postings, read_vocabulary(spark, data_dir), n
    )
