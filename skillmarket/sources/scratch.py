"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skillmarket.sources.filesystem import make_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working tables")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skillmarket-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, label: str) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    folder = _generate_unique_path(spark, label)
    make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, gives the optimizer accurate size statistics and
    lets each reader prune columns.
    """
    spark = rows.sparkSession
    folder = _generate_unique_path(spark, label)
    cleanup = make_temporary_folder(spark, folder)
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[materialized_df] = cleanup
    _working_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        label,
    )
    return materialized_df, observation.get


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, drop all tables materialized in the block, except those passed to the yielded function."""
    scope_tables = []
    parent_tables = _working_tables.get([])

    def keep(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        parent_tables.append(table)
        return table

    token = _working_tables.set(scope_tables)
    try:
        yield keep
    finally:
        _working_tables.reset(token)
        drop_materialized(*scope_tables)
