"""Compact the small files produced by incremental loads, preserving all rows and ids."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from skillmarket.plans.load import WarehouseIntegrityError
from skillmarket.reporting import logged
from skillmarket.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from skillmarket.session import run_concurrently
from skillmarket.sources.filesystem import iter_file_sizes
from skillmarket.sources.tables import (
    BUILDS_DIR,
    read_table_or_empty,
    get_table_path,
    resolve_warehouse_folder,
)
from skillmarket.sources.versions import new_version
from skillmarket.sources.warehouse import WAREHOUSE_TABLES

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionResult(NamedTuple):
    """A table's row count and its file counts before and after compaction."""

    table_name: str
    row_count: int
    files_before: int
    files_after: int


def _get_file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    sizes = list(filter(None, iter_file_sizes(spark, path)))
    return len(sizes), sum(sizes)


def _count_and_checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(
            count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
        ).first()
    )


def _in_key_ranges(rows: DataFrame, name: str, file_count: int) -> DataFrame:
    return rows.repartitionByRange(
        file_count, *PRIMARY_KEYS[name]
    ).sortWithinPartitions(*PRIMARY_KEYS[name])


def compact_warehouse(
    spark: SparkSession, source: str, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact the ``source`` tables into files of about ``file_bytes`` and publish them as a new build of ``folder``.

    The two folders may be the same if no load runs concurrently. Files are range-partitioned and sorted by primary
    key, so an id lookup can skip all other files. The build is published only if every table's row count and checksum
    match the source. The old files are retained.
    """
    source_build = resolve_warehouse_folder(spark, source)

    def compact_table(name: str, build_path: str) -> CompactionResult:
        source_path = get_table_path(source_build, name)
        target_path = get_table_path(build_path, name)
        df, (file_count, total_bytes) = read_table_or_empty(
            spark, source_path, TABLE_SCHEMAS[name]
        ), _get_file_stats(spark, source_path)
        _in_key_ranges(
            df, name, max(1, math.ceil(total_bytes / file_bytes))
        ).write.parquet(target_path)
        before, after = map(
            _count_and_checksum,
            (df, read_table_or_empty(spark, target_path, TABLE_SCHEMAS[name])),
        )
        if before != after:
            raise WarehouseIntegrityError(
                f"rows and checksum of {name} are {after} instead of {before}"
            )
        return CompactionResult(
            name, after[0], file_count, _get_file_stats(spark, target_path)[0]
        )

    with logged("compaction"), new_version(
        spark, f"{folder}/{BUILDS_DIR}"
    ) as build_path:
        return run_concurrently(
            spark,
            *(partial(compact_table, name, build_path) for name in WAREHOUSE_TABLES),
        )
