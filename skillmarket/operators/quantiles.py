"""Exact medians computed without collecting all of a group's values in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit


def compute_exact_median(
    df: DataFrame, key: str, value_col: str, band_width: float
) -> DataFrame:
    """Compute the ``median`` of non-null ``value_col`` per ``key``, averaging the middle two for an even count.

    A histogram with bins of width ``band_width`` locates the one or two bins that contain the median ranks.
    Only the distinct values in those bins are then sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", floor(col(value_col) / band_width))
    )
    group_size = F.sum("n").over(Window.partitionBy(key))
    histogram = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "lower": floor((group_size + 1) / 2),
                "upper": floor(group_size / 2) + 1,
                "below": lit(0),
            }
        )
    )
    median_bins = _filter_median_rows(histogram, [key], "band").drop("n")
    median_values = _filter_median_rows(
        value_counts.join(median_bins, [key, "band"]), [key, "band"], value_col
    )
    return median_values.groupBy(key).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).cast("double").alias("median")
    )


def _filter_median_rows(
    counts: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Keep rows whose rank range (cumulative ``n``, offset by ``below``) contains ``lower`` or ``upper``."""
    preceding_count = F.sum("n").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - col("n")
    with_offsets = counts.withColumn("below", col("below") + preceding_count)
    return with_offsets.filter(
        (col("below") < col("upper")) & (col("below") + col("n") >= col("lower"))
    )
