"""Versioned tables that are replaced atomically, so readers never see a missing or partially written table.

Each version is a new subfolder and becomes current when its commit marker is written. Nothing is overwritten
or removed, so a failed write leaves the previous version current. Older versions may be deleted at any time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skillmarket.sources.filesystem import glob_paths, touch

_COMMIT_MARKER = "_COMPLETE"


def _list_versions(spark: SparkSession, path: str) -> dict[int, str]:
    folders = sorted(
        marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in glob_paths(spark, f"{path}/v*/{_COMMIT_MARKER}")
    )
    return {
        int(folder.rpartition("/v")[2].partition("_")[0]): folder for folder in folders
    }


def get_latest_version_path(
    spark: SparkSession, path: str, before: int | None = None
) -> str | None:
    """Return the folder of the latest committed version (numbered below ``before``, if given), or ``None``."""
    versions = _list_versions(spark, path)
    return versions.get(
        max(
            (number for number in versions if before is None or number < before),
            default=None,
        )
    )


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield the folder for a new version, and commit the version if the block exits without an error."""
    number = (
        max(_list_versions(spark, path), default=0) + 1 if number is None else number
    )
    folder = f"{path}/v{number:08d}_{uuid.uuid4().hex}"
    yield folder
    touch(spark, f"{folder}/{_COMMIT_MARKER}")


def write_version(df: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Commit ``df`` as a new version of the table at ``path``, and read it back."""
    with new_version(df.sparkSession, path, number) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_current_version(
    spark: SparkSession, path: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """Read the version found by ``get_latest_version_path``, or return an empty DataFrame if there is none."""
    folder = get_latest_version_path(spark, path, before)
    return spark.read.schema(schema).parquet(*([folder] if folder else []))
