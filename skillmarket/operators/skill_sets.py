"""Skill co-occurrence analysis: pairs, frequent itemsets and greedy set cover."""

from collections import Counter

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    explode,
    lit,
    size,
    sort_array,
)

from skillmarket.functions.stats import percent
from skillmarket.operators.demand import skill_mentions
from skillmarket.operators.job_views import (
    deduplicate_job_skills,
    collect_skills_per_job,
)
from skillmarket.operators.profiles import skill_profiles
from skillmarket.operators.relational import row_count
from skillmarket.schemas import BIGINT, INT, STRING, record
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import create_literal_df

# Number of skills evaluated per set cover pass. Each pass collects at most 2 ** CANDIDATES_PER_PASS counts.
CANDIDATES_PER_PASS = 12


def count_pairs(profiles: DataFrame, weight_col: str) -> DataFrame:
    """Sum ``weight_col`` over the profiles containing both ``skill_a`` and ``skill_b``, for each ordered pair."""
    return (
        profiles.withColumn("skill_a", explode("skills"))
        .withColumn("skill_b", explode("skills"))
        .filter(col("skill_a") != col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum(weight_col).alias("both"))
    )


def skill_pairs(job_skills: DataFrame) -> DataFrame:
    """Return each skill pair that co-occurs in a job, with its ``lift`` (observed over expected frequency)."""
    mentions = skill_mentions(deduplicate_job_skills(job_skills))
    num_tagged_jobs = row_count(job_skills.select("job_id").distinct())
    lift = (
        col("jobs_both").cast("double")
        * num_tagged_jobs
        / (col("jobs_a").cast("double") * col("jobs_b"))
    )
    return (
        count_pairs(skill_profiles(collect_skills_per_job(job_skills)), "members")
        .filter(col("skill_a") < col("skill_b"))
        .withColumnRenamed("both", "jobs_both")
        .join(mentions.toDF("skill_a", "jobs_a"), "skill_a")
        .join(mentions.toDF("skill_b", "jobs_b"), "skill_b")
        .select(
            "skill_a", "skill_b", "jobs_both", "jobs_a", "jobs_b", lift.alias("lift")
        )
    )


def frequent_skill_sets(
    job_skills: DataFrame, min_support: float = 0.005, min_jobs: int = 3
) -> DataFrame:
    """Find sets of two or more skills that occur in at least ``min_jobs`` jobs and ``min_support`` of tagged jobs."""
    jobs = materialize(
        collect_skills_per_job(job_skills).select("skills"), "job-skill-sets"
    )
    num_tagged_jobs = max(jobs.count(), 1)
    # Lower the minimum count by 0.5 so floating-point error cannot drop an itemset exactly on the threshold.
    support_threshold = min(
        (max(min_jobs, min_support * num_tagged_jobs) - 0.5) / num_tagged_jobs, 1.0
    )
    return (
        FPGrowth(itemsCol="skills", minSupport=support_threshold)
        .fit(jobs)
        .freqItemsets.select(
            sort_array("items").alias("skills"),
            size("items").alias("set_size"),
            col("freq").alias("job_count"),
            (col("freq") / num_tagged_jobs).alias("support"),
        )
        .filter(
            (col("set_size") >= 2)
            & (col("job_count") >= min_jobs)
            & (col("support") >= min_support)
        )
    )


def skill_cover_order(
    job_skills: DataFrame, candidates_per_pass: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Rank skills by greedy set cover: each skill covers the most jobs not covered by an earlier one.

    Each pass over the data selects several skills by counting uncovered jobs per combination of the top
    ``candidates_per_pass`` skills. Marginal gains never increase, so the best candidate is the correct greedy
    choice as long as it beats the gain of the best non-candidate at the start of the pass.
    """
    profiles = materialize(
        skill_profiles(collect_skills_per_job(job_skills)).drop("profile_id"),
        "job-profiles",
    )
    selected: dict[str, int] = {}
    while True:
        uncovered = profiles.filter(
            ~arrays_overlap("skills", lit(list(selected)).cast("array<string>"))
        )
        candidates = _get_top_marginal_gains(uncovered, candidates_per_pass + 1)
        best_excluded = (
            candidates.pop() if len(candidates) > candidates_per_pass else None
        )
        selected |= _choose_greedily(
            _count_jobs_by_subset(uncovered, [skill for _, skill in candidates]),
            best_excluded,
        )
        if best_excluded is None:
            break
    rows, num_covered = [], 0
    for rank, (skill, gain) in enumerate(selected.items(), 1):
        num_covered += gain
        rows.append((rank, skill, gain, num_covered))
    schema = record(place=INT, skill_name=STRING, new_jobs=BIGINT, reached_jobs=BIGINT)
    ranking = create_literal_df(job_skills.sparkSession, rows, schema)
    return ranking.withColumn("reached_pct", percent("reached_jobs", lit(num_covered)))


def _get_top_marginal_gains(profiles: DataFrame, n: int) -> list[tuple[int, str]]:
    """Return the top ``n`` skills by job count as (negated count, name) tuples, so the best sorts first."""
    gains = (
        profiles.select("members", explode("skills").alias("skill"))
        .groupBy("skill")
        .sum("members")
    )
    negated_gains = gains.select((-col("sum(members)")).alias("rank"), "skill")
    return [
        tuple(row) for row in negated_gains.orderBy("rank", "skill").limit(n).collect()
    ]


def _count_jobs_by_subset(
    profiles: DataFrame, skills: list[str]
) -> dict[frozenset[str], int]:
    """Count the jobs for each observed combination of ``skills``."""
    subset = array_intersect("skills", lit(skills).cast("array<string>"))
    return {
        frozenset(combination): count
        for combination, count in profiles.groupBy(subset).sum("members").collect()
    }


def _choose_greedily(
    job_counts: dict[frozenset[str], int], best_excluded: tuple[int, str] | None
) -> dict[str, int]:
    """Greedily select candidates while they outrank ``best_excluded``, returning their marginal gains in order."""
    selected: dict[str, int] = {}
    while True:
        gains: Counter[str] = Counter()
        for subset, count in job_counts.items():
            if subset.isdisjoint(selected):
                gains.update(dict.fromkeys(subset, count))
        best = min(((-gain, skill) for skill, gain in gains.items()), default=None)
        if best is None or (best_excluded is not None and best_excluded < best):
            return selected
        selected[best[1]] = -best[0]
