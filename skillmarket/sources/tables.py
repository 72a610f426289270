"""Read and write Parquet tables: the named inputs in a data folder, and job outputs."""

import math
import secrets
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillmarket.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from skillmarket.sources.filesystem import exists, iter_file_sizes
from skillmarket.sources.versions import get_latest_version_path

# The subfolder that holds a version of the warehouse tables for each full build.
BUILDS_DIR = "builds"

# Spark's minimum split size is the default of spark.sql.files.openCostInBytes.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Processing this much compressed text takes longer than shuffling it to another task.
_TEXT_BYTES_PER_TASK = 160 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def resolve_warehouse_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed warehouse build in ``folder``, falling back to ``folder`` itself."""
    return get_latest_version_path(spark, f"{folder}/{BUILDS_DIR}") or folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    folder = (
        resolve_warehouse_folder(spark, data_dir) if name in PRIMARY_KEYS else data_dir
    )
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(get_table_path(folder, name))
        .select(*TABLE_SCHEMAS[name].names)
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for text scanning or parsing, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        read_table(spark, data_dir, name), get_table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source files at ``path`` are so small that most cores would be idle.

    Larger tables keep their input partitioning to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(
        islice(filter(None, iter_file_sizes(df.sparkSession, path)), num_cores)
    )
    num_splits = sum(math.ceil(size / _MIN_SPLIT_BYTES) for size in file_sizes)
    num_partitions = min(num_cores, sum(file_sizes) // _TEXT_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow embeds them in the plan, so no task is launched."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty."""
    return create_literal_df(spark, [], schema)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist. Later writes are not visible."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append(df: DataFrame, path: str) -> int:
    """Append ``df`` to a table and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.mode("append")
    # With the default attempt ID, the commit would also publish files that a killed append left in ``_temporary``.
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    ).parquet(path)
    return observation.get["rows"]


def append_new_rows(df: DataFrame, path: str, key_columns: Sequence[str]) -> int:
    """Append the rows whose key is not yet in the table and return their count. Reruns are idempotent."""
    existing_keys = read_table_or_empty(
        df.sparkSession, path, df.select(*key_columns).schema
    )
    return append(df.join(existing_keys, list(key_columns), "left_anti"), path)


def get_partition_overwrite_writer(
    df: DataFrame, partition_column: str = "snapshot_id"
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df`` (dynamic partition overwrite).

    The data is not repartitioned by ``partition_column`` first, so a large snapshot is written by many tasks.
    """
    return (
        df.write.partitionBy(partition_column)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def overwrite_snapshots(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Overwrite the snapshot partitions present in ``df``, and return those partitions as read back with their row count."""
    observation = Observation()
    observed_df = df.observe(
        observation, collect_set("snapshot_id").alias("ids"), count("*").alias("rows")
    )
    get_partition_overwrite_writer(observed_df).parquet(path)
    table_df = read_table_or_empty(df.sparkSession, path, df.schema)
    return (
        table_df.where(col("snapshot_id").isin(observation.get["ids"])),
        observation.get["rows"],
    )
