"""Reconciliation report for the cleaning job: every CSV record is quarantined, removed as a duplicate, or kept."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skillmarket.functions.stats import percent, sum_or_zero
from skillmarket.functions.values import nan_to_null
from skillmarket.operators.relational import deduplicate_keep_first
from skillmarket.schemas import LISTING_KEY, POSTING_SCHEMA

MISSING = {f"missing_{name}": name for name in POSTING_SCHEMA.names}
COUNTS = ("copies", *MISSING)


def deduplicate_with_counts(records: DataFrame, order: StructType) -> DataFrame:
    """Keep all rejected records and the first valid one per snapshot and listing, with ``COUNTS`` for each group.

    The counts are aggregated during deduplication, so the report needs no separate scan of the records.
    """
    record_id = concat_ws("/", *order.names, "record")
    keyed = records.withColumn("flawed_at", when(isnotnull("reject_reason"), record_id))
    counts = {"copies": count("*")} | {
        metric: count_if(isnull(column)) for metric, column in MISSING.items()
    }
    # Starting with snapshot_id keeps the sort key non-null even for a corrupt record with null ordering columns.
    keys = ["snapshot_id", *LISTING_KEY, "flawed_at"]
    order_by = ["snapshot_id", *order.names]
    return deduplicate_keep_first(keyed, keys, order_by, **counts).drop("flawed_at")


def cleaning_report(deduped: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each ``metric`` of ``deduplicate_with_counts`` as ``n`` of ``total``, per snapshot in either input."""
    is_valid = isnotnull("copies") & isnull("reject_reason")
    n_records = sum_or_zero("copies")
    n_valid = sum_or_zero(when(is_valid, col("copies")))
    n_kept = count_if(is_valid)
    metrics = {
        "quarantined": (n_records - n_valid, n_records),
        "duplicates_removed": (n_valid - n_kept, n_valid),
        "kept": (n_kept, n_valid),
        **{
            metric: (sum_or_zero(when(is_valid, col(metric))), n_valid)
            for metric in MISSING
        },
        "companies_filled": (count_if(is_valid & isnull("company")), n_kept),
        "with_salary": (
            count_if(is_valid & nan_to_null("salary_min").isNotNull()),
            n_kept,
        ),
    }
    rows = [
        struct(lit(name).alias("metric"), n.alias("n"), total.alias("total"))
        for name, (n, total) in metrics.items()
    ]
    by_snapshot = deduped.unionByName(
        snapshots.select("snapshot_id"), allowMissingColumns=True
    ).groupBy("snapshot_id")
    report = by_snapshot.agg(array(*rows).alias("rows")).select(
        "snapshot_id", inline("rows")
    )
    return report.withColumn("pct", percent("n", "total"))
