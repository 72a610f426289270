"""Clean raw postings into one row per listing and snapshot, with a company, a salary flag and skills."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skillmarket.defaults import SKILLS, UNKNOWN
from skillmarket.functions.values import nan_to_null
from skillmarket.operators.relational import (
    broadcast_if_small,
    deduplicate_keep_first,
    get_top_n_per_group,
)
from skillmarket.operators.tagging import Vocabulary, extract_skills
from skillmarket.schemas import INGEST_ORDER, LISTING_KEY
from skillmarket.sources.scratch import materialize


def dedup_postings(
    raw: DataFrame, order: StructType = INGEST_ORDER, keys: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Keep each snapshot's first row per exact value of ``keys``. Values found only in later duplicates are lost."""
    return deduplicate_keep_first(raw, ["snapshot_id", *keys], order.names)


def fill_company(postings: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Fill null company names with ``value``."""
    return postings.withColumn("company", coalesce("company", lit(value)))


def flag_salary(postings: DataFrame) -> DataFrame:
    """Convert NaN salaries to null and add ``has_salary_data``, which is false if only ``salary_max`` is set."""
    normalized = postings.withColumns(
        {name: nan_to_null(name) for name in ("salary_min", "salary_max")}
    )
    return normalized.withColumn("has_salary_data", col("salary_min").isNotNull())


def clean_postings(
    raw: DataFrame, vocabulary: Vocabulary = SKILLS, order: StructType = INGEST_ORDER
) -> DataFrame:
    """Tag skills, drop duplicates, fill companies and flag salaries.

    Companies are filled after deduplication, so a filled row and a literal ``Unknown`` are both kept.
    Tagging comes first so that descriptions are shuffled only if the caller reads them downstream.
    """
    tagged = extract_skills(raw, vocabulary)
    cleaned = (
        tagged.transform(dedup_postings, order)
        .transform(fill_company)
        .transform(flag_salary)
    )
    return cleaned.select(*raw.columns, "has_salary_data", "extracted_skills")


def preview_skills(
    raw: DataFrame, vocabulary: Vocabulary = SKILLS, n: int = 10
) -> DataFrame:
    """Return the title and skills of each snapshot's first ``n`` deduplicated postings, tagging only those rows."""
    preview_keys = get_top_n_per_group(
        dedup_postings(raw), ["snapshot_id"], n, "ingest_seq"
    ).select("ingest_seq")
    preview = raw.join(
        broadcast_if_small(materialize(preview_keys, "preview")),
        "ingest_seq",
        "left_semi",
    )
    return extract_skills(preview, vocabulary).select(
        "ingest_seq", "snapshot_id", "title", "extracted_skills"
    )


def merge_feeds(
    feeds: Mapping[str, DataFrame], vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Merge named feeds into one row per listing, with its source ``feeds`` and longest description.

    Tagging the longest description recovers skills that are lost in feeds that truncate the text.
    """
    aligned = [
        df.select(*LISTING_KEY, "description", lit(name).alias("feed"))
        for name, df in feeds.items()
    ]
    longest_first = struct((-length("description")).alias("rank"), "description")
    source_feeds = [F.max(when(col("feed") == name, name)) for name in feeds]
    listings = (
        reduce(DataFrame.unionByName, aligned)
        .withColumn("candidate", when(col("description").isNotNull(), longest_first))
        .groupBy(*LISTING_KEY)
        .agg(
            array_compact(array(*source_feeds)).alias("feeds"),
            F.min("candidate")["description"].alias("description"),
        )
    )
    return extract_skills(listings, vocabulary)
