"""Update history tables incrementally, without rereading earlier snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillmarket.operators.history import LISTINGS_SCHEMA, merge_listings
from skillmarket.operators.summaries import estimate_market_reach, build_reach_sketches
from skillmarket.reporting import log, logged
from skillmarket.schemas import BIGINT, record
from skillmarket.sources.tables import (
    get_partition_overwrite_writer,
    read_table_or_empty,
    create_literal_df,
)
from skillmarket.sources.versions import (
    get_latest_version_path,
    new_version,
    read_current_version,
)

LISTINGS_TABLE = "listings"
REACH_SKETCHES_TABLE = "reach_sketches"

# Subdirectory of each listings version that stores its merged snapshot ids. Readers skip underscore-prefixed paths.
_MERGED_SNAPSHOTS_DIR = "_snapshots"
_SNAPSHOT_IDS_SCHEMA = record(snapshot_id=BIGINT)


class LateSnapshotError(ValueError):
    """Raised when an unmerged snapshot is older than the latest merged snapshot."""


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current listings table in ``folder``. The result is empty before the first merge."""
    return read_current_version(spark, f"{folder}/{LISTINGS_TABLE}", LISTINGS_SCHEMA)


def upsert_listings(raw: DataFrame, folder: str) -> None:
    """Upsert the snapshots in ``raw`` into a new version of the listings table, skipping those already merged.

    History cannot be rewritten, so an out-of-order snapshot raises ``LateSnapshotError``.
    """
    spark = raw.sparkSession
    path = f"{folder}/{LISTINGS_TABLE}"
    with logged("listings"):
        current_path = get_latest_version_path(spark, path)
        merged_ids = (
            get_snapshot_ids(
                read_table_or_empty(
                    spark,
                    f"{current_path}/{_MERGED_SNAPSHOTS_DIR}/ids",
                    _SNAPSHOT_IDS_SCHEMA,
                )
            )
            if current_path
            else []
        )
        new_ids = sorted(set(get_snapshot_ids(raw)).difference(merged_ids))
        if not new_ids:
            log.info("listings: no new snapshot")
            return
        if merged_ids and new_ids[0] < merged_ids[-1]:
            raise LateSnapshotError(
                f"Snapshot {new_ids[0]} came after {merged_ids[-1]}: build the listings again in a new folder."
            )
        with new_version(spark, path) as version_path:
            merge_listings(read_listings(spark, folder), raw).write.parquet(
                version_path
            )
            create_literal_df(
                spark, list(zip(merged_ids + new_ids)), _SNAPSHOT_IDS_SCHEMA
            ).write.parquet(f"{version_path}/{_MERGED_SNAPSHOTS_DIR}/ids")


def get_snapshot_ids(df: DataFrame) -> list[int]:
    """Return the distinct snapshot ids in ascending order. Safe to collect, as there is only one per fetch."""
    return sorted(
        row.snapshot_id for row in df.select("snapshot_id").distinct().collect()
    )


def get_latest_snapshot_id(raw: DataFrame) -> int | None:
    """Return the maximum ``snapshot_id``, or ``None`` if ``raw`` is empty."""
    return raw.agg(F.max("snapshot_id")).first()[0]


def update_market_reach(raw: DataFrame, folder: str) -> DataFrame:
    """Write a sketch for each snapshot in ``raw`` and return the market reach estimated from all stored sketches."""
    sketches = build_reach_sketches(raw)
    path = f"{folder}/{REACH_SKETCHES_TABLE}"
    with logged("market reach"):
        get_partition_overwrite_writer(sketches).parquet(path)
    return estimate_market_reach(
        read_table_or_empty(raw.sparkSession, path, sketches.schema)
    )
