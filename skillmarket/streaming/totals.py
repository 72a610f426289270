"""Running totals over distinct rows, which Spark cannot compute as two chained streaming aggregations.

The state store identifies the new rows in each batch. Their deltas are added to the previous batch's totals,
and the result is published with the batch ID as its version. This makes batch replays idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from skillmarket.sources.versions import read_current_version, write_version


def batch_time() -> Column:
    """Return the micro-batch timestamp, which differs between batches and is stable across replays."""
    return current_timestamp()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears (update mode).

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines them map-side first.
    """
    grouped = stream.withColumn("batch", batch_time()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def update_totals(
    deltas: DataFrame,
    path: str,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's ``deltas`` into the totals at ``path`` and publish the result as version ``batch_id``."""
    previous_totals = read_current_version(
        deltas.sparkSession, path, deltas.schema, before=batch_id
    )
    write_version(aggregate(deltas.union(previous_totals)), path, batch_id)
