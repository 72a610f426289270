"""Change tracking across snapshots.

Time is measured in fetches, because posting dates record when an ad was first published, sometimes years ago.
A fetch with no rows is treated as an outage and skipped, never interpreted as an empty market.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_min,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from skillmarket.defaults import SKILLS
from skillmarket.functions.stats import percent
from skillmarket.functions.values import parse_posting_date
from skillmarket.operators.cleaning import clean_postings, dedup_postings, flag_salary
from skillmarket.operators.relational import collect_bounded_list
from skillmarket.operators.tagging import Vocabulary, build_term_table
from skillmarket.operators.validation import with_fetch_date
from skillmarket.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    LISTING_KEY,
    POSTING_SCHEMA,
    record,
)

# Listing columns whose values may change between snapshots.
TRACKED_COLUMNS = ("salary_min", "salary_max", "category", "description")

LISTINGS_SCHEMA = record(
    **{
        name: POSTING_SCHEMA[name].dataType for name in (*LISTING_KEY, *TRACKED_COLUMNS)
    },
    first_snapshot_id=BIGINT,
    last_snapshot_id=BIGINT,
    changes=INT,
    active=BOOLEAN,
)

# Each age bucket's label and exclusive upper bound in days.
AGE_BUCKETS = (("future", 0), ("0-9", 10), ("10-29", 30), ("30-364", 365))
OLDEST_AGE_BUCKET = "365+"


def _collect_snapshot_ids(raw: DataFrame) -> Column:
    """Return the ids of non-empty snapshots as an ascending array column with one entry per fetch."""
    return collect_bounded_list(raw.select("snapshot_id").distinct(), "snapshot_id")


def _get_listing_snapshot_positions(raw: DataFrame) -> DataFrame:
    """Return each listing with ``seen``, the sorted 1-based positions of the snapshots that contain it."""
    position = array_position(_collect_snapshot_ids(raw), col("snapshot_id")).cast(
        "int"
    )
    return (
        raw.withColumn("place", position)
        .groupBy(*LISTING_KEY)
        .agg(sort_array(collect_set("place")).alias("seen"))
    )


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Count the first-seen, continued, returned and removed listings in each snapshot versus the previous one."""
    position = col("place")
    in_current = array_contains("seen", position)
    in_previous = array_contains("seen", position - 1)
    is_first_seen = position == array_min("seen")
    return (
        _get_listing_snapshot_positions(raw)
        .select(
            "seen",
            explode(array_union("seen", transform("seen", lambda pos: pos + 1))).alias(
                "place"
            ),
        )
        .groupBy("place")
        .agg(
            count_if(in_current).alias("listings"),
            count_if(is_first_seen).alias("first_seen"),
            count_if(in_current & in_previous).alias("continued"),
            count_if(in_current & ~in_previous & ~is_first_seen).alias("returned"),
            count_if(in_previous & ~in_current).alias("gone"),
        )
        .filter(col("listings") > 0)
        .select(get(_collect_snapshot_ids(raw), position - 1).alias("snapshot_id"), "*")
        .drop("place")
    )


def listing_spells(raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Return one row per listing and run of consecutive snapshots that contain it (gaps and islands)."""
    starts = F.filter("seen", lambda pos: ~array_contains("seen", pos - 1))
    ends = F.filter("seen", lambda pos: ~array_contains("seen", pos + 1))
    spells = (
        _get_listing_snapshot_positions(raw)
        .select(*LISTING_KEY, inline(arrays_zip(starts, ends)).alias("start", "end"))
        .select(
            *LISTING_KEY,
            get(_collect_snapshot_ids(raw), col("start") - 1).alias(
                "first_snapshot_id"
            ),
            get(_collect_snapshot_ids(raw), col("end") - 1).alias("last_snapshot_id"),
            (col("end") - col("start") + 1).alias("snapshots"),
            (col("end") == size(_collect_snapshot_ids(raw))).alias("still_open"),
        )
    )
    dated_spells = with_fetch_date(
        spells, fetch_runs, "first_snapshot_id"
    ).withColumnRenamed("fetch_date", "first_date")
    return with_fetch_date(dated_spells, fetch_runs, "last_snapshot_id").select(
        *LISTING_KEY,
        "first_snapshot_id",
        "last_snapshot_id",
        "snapshots",
        datediff("fetch_date", "first_date").alias("days_listed"),
        "still_open",
    )


def posting_age(raw: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Count deduplicated postings per snapshot and age bucket, using their age at fetch time."""
    age_days = datediff("fetch_date", parse_posting_date())
    age_bucket = when(col("age").isNull(), "unknown")
    for label, upper_bound in AGE_BUCKETS:
        age_bucket = age_bucket.when(col("age") < upper_bound, label)
    return (
        with_fetch_date(dedup_postings(raw), fetch_runs)
        .withColumn("age", age_days)
        .groupBy(
            "snapshot_id", age_bucket.otherwise(OLDEST_AGE_BUCKET).alias("age_band")
        )
        .agg(count("*").alias("postings"))
        .withColumn(
            "pct",
            percent(
                "postings", F.sum("postings").over(Window.partitionBy("snapshot_id"))
            ),
        )
    )


def skill_trend(raw: DataFrame, vocabulary: Vocabulary = SKILLS) -> DataFrame:
    """Return each term's mention count and percentage per snapshot, along with the previous snapshot's values."""
    terms = collect_bounded_list(
        build_term_table(raw.sparkSession, vocabulary), "skill_name"
    )
    skill = col("skill_name")
    skill_window = Window.partitionBy("skill_name").orderBy("snapshot_id")
    # Append a null skill as a sentinel for each posting, so that postings and mentions are counted in one pass.
    return (
        clean_postings(raw, vocabulary)
        .select(
            "snapshot_id",
            explode(array_append("extracted_skills", lit(None))).alias("skill_name"),
        )
        .groupBy("snapshot_id", "skill_name")
        .count()
        .groupBy("snapshot_id")
        .agg(
            F.max(when(skill.isNull(), col("count"))).alias("postings"),
            map_from_entries(
                collect_list(when(skill.isNotNull(), struct(skill, "count")))
            ).alias("found"),
        )
        .withColumn("skill_name", explode(terms))
        .withColumn("mentions", coalesce(try_element_at("found", skill), lit(0)))
        .select("snapshot_id", "skill_name", "postings", "mentions")
        .withColumn("pct", percent("mentions", "postings"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(skill_window)
                for name in ("mentions", "pct")
            }
        )
    )


def merge_listings(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert into ``listings`` the snapshots of ``raw`` that are newer than its latest snapshot.

    New listings are inserted. Existing listings take their latest values, and ``changes`` is incremented for
    each snapshot that changed a tracked column. Only listings in the latest snapshot are ``active``.
    The result has the columns of ``LISTINGS_SCHEMA``.
    """
    watermark = listings.agg(F.max("last_snapshot_id")).scalar()
    latest_snapshot_id = greatest(watermark, raw.agg(F.max("snapshot_id")).scalar())
    tracked_values = struct(*TRACKED_COLUMNS).alias("values")
    existing = listings.select(
        *LISTING_KEY, tracked_values, "first_snapshot_id", "last_snapshot_id", "changes"
    )
    incoming = dedup_postings(
        flag_salary(raw).filter(watermark.isNull() | (col("snapshot_id") > watermark))
    )
    versions = existing.union(
        incoming.select(
            *LISTING_KEY, tracked_values, "snapshot_id", "snapshot_id", lit(0)
        )
    )
    # Postings are already deduplicated, so each listing has at most one row per snapshot.
    previous_values = lag("values").over(
        Window.partitionBy(*LISTING_KEY).orderBy("last_snapshot_id")
    )
    return (
        versions.withColumn("changed", previous_values != col("values"))
        .groupBy(*LISTING_KEY)
        .agg(
            max_by("values", "last_snapshot_id").alias("values"),
            F.min("first_snapshot_id").alias("first_snapshot_id"),
            F.max("last_snapshot_id").alias("last_snapshot_id"),
            (F.sum("changes") + count_if("changed")).cast("int").alias("changes"),
        )
        .select(
            "*",
            "values.*",
            (col("last_snapshot_id") == latest_snapshot_id).alias("active"),
        )
        .select(*LISTINGS_SCHEMA.names)
    )
