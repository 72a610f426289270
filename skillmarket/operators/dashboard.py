"""Metrics and filter options for the dashboard's initial view, combined into one table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from skillmarket.functions.stats import sum_or_zero
from skillmarket.operators.demand import (
    city_postings,
    kpi_totals,
    skill_mentions,
    top_skills,
)
from skillmarket.operators.gaps import company_skill_sets
from skillmarket.sources.warehouse import Warehouse


def dashboard_metrics(warehouse: Warehouse) -> DataFrame:
    """Return rows of ``section``, ``label`` and ``figure``. Top skills are sorted by rank, other sections by label.

    For a city, ``figure`` counts its jobs with a matching company; for a gap company, it counts distinct skills.
    """
    city_job_counts = (
        city_postings(warehouse.jobs)
        .groupBy("location", "company_id")
        .count()
        .join(
            warehouse.companies.select("company_id", lit(True).alias("known")),
            "company_id",
            "left",
        )
        .groupBy("location")
        .agg(sum_or_zero(when(col("known"), col("count"))))
    )
    sections = {
        "kpi": kpi_totals(warehouse).unpivot([], None, "label", "figure"),
        "top_skill": top_skills(warehouse.job_skills).drop("place"),
        "market_skill": skill_mentions(warehouse.job_skills),
        "city": city_job_counts,
        "gap_company": company_skill_sets(warehouse).select(
            "company_name", size("skills").cast("bigint")
        ),
    }
    section_dfs = [
        df.select(lit(name), "*").toDF("section", "label", "figure")
        for name, df in sections.items()
    ]
    rank = when(col("section") == "top_skill", -col("figure"))
    return reduce(DataFrame.union, section_dfs).orderBy("section", rank, "label")
