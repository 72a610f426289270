"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skillmarket.sources.filesystem import iter_file_sizes
from skillmarket.sources.tables import get_table_path

# Spark's minimum file split size, given by the default of spark.sql.files.openCostInBytes.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` or ``pages``, repartitioning if the table has too few input splits to use all cores."""
    path = get_table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    has_enough_splits = any(
        size >= parallelism * _MIN_SPLIT_BYTES
        for size in accumulate(iter_file_sizes(spark, path))
    )
    return df if has_enough_splits else df.repartition(parallelism)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not leak into the training data."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
