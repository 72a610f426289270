"""Skill gap analysis: market skills that are missing from a company's or city's jobs.

Market skills are all skills detected on any job. Companies with no detected skills are excluded: a gap
covering the whole market would only indicate that their descriptions were truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    desc,
    explode,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
)

from skillmarket.functions.skill_lists import missing_skills, collect_skill_set
from skillmarket.functions.stats import count_unexploded
from skillmarket.operators.demand import city_postings, skill_mentions
from skillmarket.operators.job_views import company_skill_sets, with_skills
from skillmarket.operators.profiles import skill_profiles, with_profile_id
from skillmarket.operators.relational import (
    broadcast_if_small,
    join_lookup,
    row_count,
    salted_join,
    collect_bounded_list,
    get_top_n_per_group,
)
from skillmarket.operators.skill_sets import count_pairs
from skillmarket.sources.scratch import materialize, materialize_with_metrics
from skillmarket.sources.warehouse import Warehouse


def market_skills(job_skills: DataFrame) -> DataFrame:
    """Return the distinct detected skills in ascending code point order."""
    return job_skills.select("skill_name").distinct().orderBy("skill_name")


def market_list(job_skills: DataFrame) -> Column:
    """Return all market skills as a sorted array column that can be added to another DataFrame."""
    return collect_bounded_list(
        job_skills.select("skill_name").distinct(), "skill_name"
    )


def eligible_companies(warehouse: Warehouse) -> DataFrame:
    """Filter ``companies`` to those with a detected skill on at least one job."""
    eligible_ids = (
        warehouse.jobs.join(warehouse.job_skills, "job_id", "left_semi")
        .select("company_id")
        .distinct()
    )
    return warehouse.companies.join(eligible_ids, "company_id", "left_semi")


def companies_with_skills(warehouse: Warehouse) -> DataFrame:
    """Return the distinct names of companies eligible for gap analysis, in ascending code point order."""
    return (
        eligible_companies(warehouse)
        .select("company_name")
        .distinct()
        .orderBy("company_name")
    )


def filter_to_company(warehouse: Warehouse, company_name: str) -> Warehouse:
    """Filter ``companies`` and ``jobs`` by exact company name, leaving ``job_skills`` unfiltered."""
    companies = warehouse.companies.filter(col("company_name") == company_name)
    jobs = warehouse.jobs.join(
        broadcast_if_small(companies.select("company_id")), "company_id", "left_semi"
    )
    return Warehouse(companies, jobs, warehouse.job_skills)


def company_skills(warehouse: Warehouse, company_name: str) -> DataFrame:
    """Return the sorted, distinct skills on a company's jobs. The company name must match exactly."""
    return market_skills(
        warehouse.job_skills.join(
            filter_to_company(warehouse, company_name).jobs, "job_id", "left_semi"
        )
    )


def company_skill_gap(warehouse: Warehouse, company_name: str) -> DataFrame:
    """Flag whether each market skill is ``held`` by the company. Return no rows if the company has no skills."""
    held_skills = company_skills(warehouse, company_name).withColumn("held", lit(True))
    all_skills = warehouse.job_skills.select("skill_name").distinct()
    return (
        all_skills.join(held_skills, "skill_name", "left")
        .fillna({"held": False})
        .filter(row_count(held_skills) > 0)
    )


def skill_gap(warehouse: Warehouse, company_name: str) -> DataFrame:
    """Return the market skills that the company lacks, in ascending order."""
    return (
        company_skill_gap(warehouse, company_name)
        .filter(~col("held"))
        .select("skill_name")
        .orderBy("skill_name")
    )


def skill_gap_all(warehouse: Warehouse) -> DataFrame:
    """Return the ``company_skills``, ``market_skills`` and ``missing_skills`` arrays for each eligible company."""
    return (
        company_skill_sets(warehouse)
        .withColumnRenamed("skills", "company_skills")
        .withColumn("market_skills", market_list(warehouse.job_skills))
        .withColumn("missing_skills", missing_skills("market_skills", "company_skills"))
    )


def get_missing_skills_by_group(
    jobs: DataFrame, job_skills: DataFrame, group_column: str
) -> DataFrame:
    """Return the ``job_count``, ``skills`` and ``missing_skills`` for each value of ``group_column``.

    This is a plain set difference: a group with no skills is reported as missing every market skill.
    """
    return (
        with_skills(jobs, job_skills)
        .select(
            group_column, posexplode_outer("skills").alias("position", "skill_name")
        )
        .groupBy(group_column)
        .agg(
            count_unexploded("position").alias("job_count"),
            collect_skill_set().alias("skills"),
        )
        .withColumn("missing_skills", missing_skills(market_list(job_skills), "skills"))
    )


def city_missing_skills(warehouse: Warehouse) -> DataFrame:
    """Return the ``job_count``, ``city_skills`` and ``missing_skills`` for each city."""
    city_gaps = get_missing_skills_by_group(
        city_postings(warehouse.jobs), warehouse.job_skills, "location"
    )
    return city_gaps.withColumnRenamed("skills", "city_skills")


def gap_priorities(warehouse: Warehouse, n: int = 3) -> DataFrame:
    """Return each company's top ``n`` missing skills, ranked by co-occurrence with its existing skills.

    A missing skill's ``score`` sums, over the company's skills, the number of companies that have both. Ties go to
    the skill with more ``mentions``. Scores are computed once per distinct skill set, and only for skills that
    co-occur with a skill in that set. Remaining ranks are filled with the most mentioned skills, with a score of 0.
    """
    companies, max_counts = materialize_with_metrics(
        with_profile_id(company_skill_sets(warehouse)),
        "company-skills",
        skills=F.max(size("skills")),
    )
    profiles = skill_profiles(companies)
    mentions = materialize(skill_mentions(warehouse.job_skills), "mentions")
    pair_counts = count_pairs(profiles, "members").toDF("held", "skill_name", "score")
    cooccurrences = materialize(
        join_lookup(pair_counts, mentions, "skill_name", "held"), "skill-pairs"
    )
    scores = join_lookup(
        profiles.withColumn("held", explode("skills")),
        cooccurrences,
        "held",
        "profile_id",
    )

    top_skills = mentions.orderBy(desc("mentions"), "skill_name").limit(
        n + (max_counts["skills"] or 0)
    )
    top_skills_array = collect_bounded_list(
        top_skills, struct((-col("mentions")).alias("rank"), "skill_name", "mentions")
    )
    fallback_pool = F.slice("favourites", 1, size("skills") + n)
    top_missing = F.slice(
        F.filter(
            fallback_pool, lambda skill: ~array_contains("skills", skill.skill_name)
        ),
        1,
        n,
    )
    fallback_skills = profiles.withColumn("favourites", top_skills_array).select(
        "profile_id", inline(top_missing)
    )

    candidates = (
        scores.filter(~array_contains("skills", col("skill_name")))
        .unionByName(
            fallback_skills.withColumn("score", lit(0)), allowMissingColumns=True
        )
        .groupBy("profile_id", "skill_name")
        .agg(F.sum("score").alias("score"), F.max("mentions").alias("mentions"))
    )
    top_gaps = get_top_n_per_group(
        candidates, ["profile_id"], n, desc("score"), desc("mentions"), "skill_name"
    )
    company_gaps = salted_join(companies, top_gaps, "profile_id", "company_name")
    return company_gaps.select(
        "company_name", "place", "skill_name", "score", "mentions"
    )
