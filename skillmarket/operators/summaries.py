"""Compact per-snapshot summaries: market reach, salary quartiles and high-volume employers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from skillmarket.operators.cleaning import dedup_postings, fill_company, flag_salary
from skillmarket.operators.relational import collect_bounded_list
from skillmarket.schemas import LISTING_KEY

# 2 ** 15 HyperLogLog registers: 32 KB at most, and a standard error of 0.6%.
SKETCH_PRECISION = 15

# A quartile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def build_reach_sketches(raw: DataFrame) -> DataFrame:
    """Compute each snapshot's ``hits`` and mergeable HLL sketches of its distinct ``companies`` and ``listings``."""
    # Sketches ignore empty strings and hashing ignores nulls, so values are hashed together with their null flags.
    company_hash = when(col("company").isNotNull(), xxhash64("company"))
    listing_hash = xxhash64(
        *[part for name in LISTING_KEY for part in (isnull(name), col(name))]
    )
    return raw.groupBy("snapshot_id").agg(
        count("*").alias("hits"),
        hll_sketch_agg(company_hash, SKETCH_PRECISION).alias("companies"),
        hll_sketch_agg(listing_hash, SKETCH_PRECISION).alias("listings"),
    )


def estimate_market_reach(sketches: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct companies and listings from ``build_reach_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy("snapshot_id")
    )
    return (
        sketches.unpivot(
            ["snapshot_id", "hits"], ["companies", "listings"], "measure", "sketch"
        )
        .withColumns(
            {
                "now": hll_sketch_estimate("sketch"),
                "to_date": hll_sketch_estimate(cumulative_sketch),
            }
        )
        .groupBy("snapshot_id", "hits")
        .pivot("measure", ["companies", "listings"])
        .agg(F.max("now").alias("now"), F.max("to_date").alias("to_date"))
        .withColumnsRenamed(
            {"companies_now": "company_count", "listings_now": "listing_count"}
        )
        .select(
            "snapshot_id",
            "hits",
            "company_count",
            "listing_count",
            "companies_to_date",
            "listings_to_date",
        )
    )


def salary_quartiles(raw: DataFrame) -> DataFrame:
    """Compute approximate quartiles of ``salary_min`` per snapshot and category, with exact sample sizes."""
    quartiles = percentile_approx("salary_min", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        flag_salary(dedup_postings(raw))
        .groupBy("snapshot_id", "category")
        .agg(
            count("*").alias("postings"),
            count("salary_min").alias("n"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )


def frequent_employers(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the companies that account for at least ``min_share`` of a snapshot's hits.

    Partial aggregation before the shuffle makes exact counts cheap enough that no sketch is needed.
    """
    snapshot_counts = raw.groupBy("snapshot_id").count()
    totals_by_snapshot = map_from_entries(
        collect_bounded_list(snapshot_counts, struct("snapshot_id", "count"))
    )
    return (
        fill_company(raw)
        .groupBy("snapshot_id", "company")
        .agg(count("*").alias("hits"))
        .withColumn("total", try_element_at(totals_by_snapshot, "snapshot_id"))
        .filter(col("hits") / col("total") >= min_share)
    )
