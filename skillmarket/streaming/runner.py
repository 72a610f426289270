"""Helpers to stream files from a landing directory and run queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skillmarket.reporting import logged
from skillmarket.schemas import TABLE_SCHEMAS
from skillmarket.session import session_settings
from skillmarket.sources.filesystem import is_file
from skillmarket.sources.tables import get_partition_overwrite_writer

# Postings can arrive years late and duplicates after any delay, so no stream sets a watermark and state is
# never evicted. Use RocksDB to keep that state on disk rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def land_snapshots(df: DataFrame, landing_path: str) -> None:
    """Write complete snapshots to a landing directory. Each is staged and then renamed into place."""
    get_partition_overwrite_writer(df).parquet(landing_path)


def read_landing_stream(
    spark: SparkSession, landing_path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``landing_path`` as a stream with the declared schema of ``table``.

    ``max_files`` limits the number of files per batch. Omit it for jobs that need complete snapshots.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, landing_path):
        # The streaming file source accepts a single file only as a glob pattern.
        landing_path = f"{landing_path[:-1]}[{landing_path[-1]}]"
    return reader.parquet(landing_path).select(*TABLE_SCHEMAS[table].names)


def catch_up(
    stream: DataFrame,
    folder: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data added since the last run with ``write_batch``, then stop.

    Checkpoints are stored under ``folder``. The last batch is replayed after a failure, so ``write_batch`` must
    be idempotent.
    """
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress/{name}")
        .trigger(availableNow=True)
    )
    with logged(f"{name} stream"), session_settings(
        stream.sparkSession, STATE_STORE_CONFIG
    ):
        writer.start().awaitTermination()
