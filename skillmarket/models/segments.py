"""Cluster companies into hiring segments by the skills they require.

All companies start in one segment. Each step splits one segment on whether its companies require a given
skill, choosing the split that most reduces the within-segment sum of squares (Chavent, "A monothetic
clustering method", 1998). The objective is the same as in k-means, but no random initialization is needed
and every segment has an interpretable rule, such as "SQL, but not Python".
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from skillmarket.operators.job_views import company_skill_sets
from skillmarket.operators.profiles import skill_profiles
from skillmarket.operators.relational import get_top_n_per_group
from skillmarket.sources.scratch import materialize
from skillmarket.sources.warehouse import Warehouse


def company_segments(warehouse: Warehouse, max_segments: int = 8) -> DataFrame:
    """Return each eligible company's ``skills``, ``segment`` and ``segment_size``, using up to ``max_segments`` segments."""
    companies = materialize(company_skill_sets(warehouse), "company-skills")
    profiles = materialize(skill_profiles(companies), "profiles")

    predicates, splits = [lit(True)], _find_best_splits(
        profiles.withColumn("segment", lit(0))
    )
    sizes = [split.size for split in splits.values()]
    while splits and len(predicates) < max_segments:
        best = max(splits.values(), key=lambda split: (split.gain, -split.segment))
        if best.gain <= 0:
            break
        in_parent = predicates[best.segment]
        has_skill = array_contains("skills", best.skill)
        children = profiles.filter(in_parent).withColumn(
            "segment", when(has_skill, len(predicates)).otherwise(best.segment)
        )
        predicates[best.segment], sizes[best.segment] = (
            in_parent & ~has_skill,
            best.size - best.inside,
        )
        predicates.append(in_parent & has_skill)
        sizes.append(best.inside)
        splits |= _find_best_splits(children) if len(predicates) < max_segments else {}

    segment_id = coalesce(
        *[when(predicate, index) for index, predicate in enumerate(predicates)]
    )
    segment_size = get(lit(sizes).cast("array<bigint>"), "segment")
    return companies.withColumn("segment", segment_id).withColumn(
        "segment_size", segment_size
    )


def _find_best_splits(profiles: DataFrame) -> dict[int, Row]:
    """Find the ``skill`` to split each ``segment`` on for the highest ``gain``.

    In each row, ``size`` is the segment's company count and ``inside`` is the number that require the skill.

    The gain is the sum over all other skills of (size * both - inside * holders)^2, divided by inside * outside *
    size. In expanded form it needs only co-occurring skill pairs. A null skill is a sentinel matching every company.
    """
    exploded_skill = explode(array_append("skills", lit(None)))
    pairs = (
        profiles.withColumn("skill", exploded_skill)
        .withColumn("other", exploded_skill)
        .groupBy("segment", "skill", "other")
    )
    pair_counts = pairs.agg(F.sum("members").cast("decimal(12)").alias("both"))
    other_skill_count = F.max("both").over(Window.partitionBy("segment", "other"))
    skill_stats = (
        pair_counts.withColumn("holders", other_skill_count)
        .groupBy("segment", "skill")
        .agg(
            F.max("both").cast("bigint").alias("inside"),
            F.sum(col("both") * col("both")).cast("double").alias("squares"),
            F.sum(col("both") * col("holders")).cast("double").alias("products"),
        )
    )
    window = Window.partitionBy("segment")
    with_totals = skill_stats.withColumns(
        {"size": F.max("inside").over(window), "whole": F.max("squares").over(window)}
    )
    share = col("inside") / col("size")
    sum_squares = (
        col("squares") - 2 * share * col("products") + share * share * col("whole")
    )
    gains = with_totals.withColumn(
        "gain", coalesce(try_divide(sum_squares, col("inside") * (1 - share)), lit(0.0))
    )
    return {
        row.segment: row
        for row in get_top_n_per_group(
            gains, ["segment"], 1, desc("gain"), "skill"
        ).collect()
    }


def describe_segments(assignments: DataFrame, n: int = 3) -> DataFrame:
    """Return each segment's size and its top ``n`` skills by company count."""
    skill_counts = (
        assignments.withColumn("skill", explode("skills"))
        .groupBy("segment", "segment_size", "skill")
        .count()
    )
    top_skills = get_top_n_per_group(
        skill_counts, ["segment"], n, desc("count"), "skill"
    ).groupBy("segment", "segment_size")
    ranked_skills = sort_array(collect_list(struct("place", "skill")))["skill"]
    return top_skills.agg(ranked_skills.alias("leading_skills")).orderBy("segment")
