"""Extract postings from landed, paginated search responses.

For each snapshot and search term, pages are read in order until one is absent, failed, unreadable or empty.
Only the latest attempt at each page is used. Responses may arrive out of order or more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from skillmarket.defaults import MAX_PAGES
from skillmarket.schemas import LISTING_KEY, POSTING_SCHEMA
from skillmarket.sources.pages import get_hit_field, parse_pages
from skillmarket.sources.scratch import materialize

SEARCH_KEY = ("snapshot_id", "query_idx")
RESPONSE_KEY = (*SEARCH_KEY, "page", "attempt")


def _aggregate_search_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Aggregate to one row per search, with each page's latest attempt in ``slots`` and a ``pages_kept`` count.

    The fixed-length array bounds the row size regardless of duplicate deliveries, and means the hits
    are shuffled only once.
    """
    latest_attempts = [
        expr(f"max_by(struct(failure, hits), IF(page = {page_number}, attempt, NULL))")
        for page_number in range(1, max_pages + 1)
    ]
    valid_flags = transform(
        "slots", lambda slot: slot.isNotNull() & slot["failure"].isNull()
    )
    return (
        pages.groupBy(*SEARCH_KEY)
        .agg(
            array(*latest_attempts).alias("slots"),
            count("*").alias("responses"),
            count_if(col("attempt") > 1).alias("retries"),
        )
        .withColumn(
            "pages_kept",
            array_position(array_append(valid_flags, False), False).cast("int") - 1,
        )
    )


def valid_pages(
    responses: DataFrame,
    max_pages: int = MAX_PAGES,
    fields: Sequence[str] = tuple(POSTING_SCHEMA.names),
) -> DataFrame:
    """Return the pages before each search's first invalid page, with the given ``fields`` of their parsed ``hits``."""
    pages = parse_pages(responses.filter(col("page").between(1, max_pages)), fields)
    exploded_pages = posexplode(F.slice("slots", 1, col("pages_kept")))
    return (
        _aggregate_search_pages(pages, max_pages)
        .select(*SEARCH_KEY, exploded_pages)
        .select(*SEARCH_KEY, (col("pos") + 1).alias("page"), "col.hits")
    )


def flatten_postings(pages: DataFrame) -> DataFrame:
    """Explode ``valid_pages`` to one row per hit. ``query_idx``, ``page`` and ``hit_no`` define the fetch order."""
    fields = pages.schema["hits"].dataType.elementType.names
    return pages.select(*SEARCH_KEY, "page", posexplode("hits")).select(
        *SEARCH_KEY,
        "page",
        (col("pos") + 1).alias("hit_no"),
        *[get_hit_field(col("col"), name) for name in fields],
    )


def fetch_outcomes(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return each search's ``stop_reason``, retained page and hit counts, and response and retry counts."""
    pages = parse_pages(responses, ["title"])
    attempts = pages.select(
        *RESPONSE_KEY, "failure", array_size("hits").alias("hits")
    ).distinct()
    pages_kept = col("pages_kept")
    failure_reason = coalesce(get("slots", pages_kept)["failure"], lit("absent"))
    total_hits = aggregate(
        F.slice("slots.hits", 1, pages_kept),
        lit(0).cast("bigint"),
        lambda acc, n: acc + n,
    )
    return _aggregate_search_pages(attempts, max_pages).select(
        *SEARCH_KEY,
        when(pages_kept == max_pages, "page_limit")
        .otherwise(failure_reason)
        .alias("stop_reason"),
        "pages_kept",
        total_hits.alias("hits"),
        "responses",
        "retries",
    )


def search_term_yield(responses: DataFrame) -> DataFrame:
    """Count each search's hits, distinct listings, listings it found first, and listings no other term found."""
    hits = flatten_postings(valid_pages(responses, fields=LISTING_KEY))
    listing_hits = materialize(
        hits.groupBy(*SEARCH_KEY, *LISTING_KEY).agg(count("*").alias("hits")),
        "found-listings",
    )
    search_totals = listing_hits.groupBy(*SEARCH_KEY).agg(
        F.sum("hits").alias("hits"), count("*").alias("listings")
    )
    attribution = (
        listing_hits.groupBy("snapshot_id", *LISTING_KEY)
        .agg(F.min("query_idx").alias("query_idx"), count("*").alias("finders"))
        .groupBy(*SEARCH_KEY)
        .agg(
            count("*").alias("first_found"),
            count_if(col("finders") == 1).alias("only_here"),
        )
    )
    return search_totals.join(attribution, list(SEARCH_KEY), "left").fillna(
        0, ["first_found", "only_here"]
    )
