"""Shared helpers for reading query inputs and preparing outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DecimalType

from skillmarket.defaults import SKILLS
from skillmarket.functions.skill_lists import join_skills
from skillmarket.operators.tagging import MAX_INLINE_TERMS, Vocabulary, get_first_terms
from skillmarket.plans.ingest import CLEAN_CSV_DIR, RAW_CSV_DIR
from skillmarket.sources.csv_files import scan_csv_files
from skillmarket.sources.filesystem import exists
from skillmarket.sources.pages import scan_pages
from skillmarket.sources.scratch import create_scratch_folder
from skillmarket.sources.tables import read_table, read_text_table, get_table_path
from skillmarket.sources.warehouse import (
    Warehouse,
    copy_warehouse,
    open_warehouse_or_empty,
)

# Readers for feeds that may be stored in the data directory as raw files instead of Parquet.
_FEED_READERS = {
    "search_pages": scan_pages,
    "raw_csv_files": scan_csv_files,
    "clean_csv_files": scan_csv_files,
}
# Directories that upstream jobs export these feeds to.
_FEED_EXPORT_DIRS = {"raw_csv_files": RAW_CSV_DIR, "clean_csv_files": CLEAN_CSV_DIR}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed from Parquet, falling back to raw files in the ``name`` directory, then to the upstream export."""
    if exists(spark, get_table_path(data_dir, name)):
        return read_text_table(spark, data_dir, name)
    feed_dir = (
        name
        if exists(spark, f"{data_dir}/{name}")
        else _FEED_EXPORT_DIRS.get(name, name)
    )
    return _FEED_READERS[name](spark, f"{data_dir}/{feed_dir}")


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Read ``skill_terms``, collecting it to a list if small. Use the default vocabulary if the table is missing."""
    if not exists(spark, get_table_path(data_dir, "skill_terms")):
        return SKILLS
    terms_df = read_table(spark, data_dir, "skill_terms")
    terms = get_first_terms(terms_df, MAX_INLINE_TERMS + 1)
    return terms if len(terms) <= MAX_INLINE_TERMS else terms_df


def read_taxonomy(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Read the extended skill list from ``skill_taxonomy``, falling back to the vocabulary if the table is missing."""
    has_taxonomy = exists(spark, get_table_path(data_dir, "skill_taxonomy"))
    return (
        read_table(spark, data_dir, "skill_taxonomy")
        if has_taxonomy
        else read_vocabulary(spark, data_dir)
    )


def read_postings_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    """Return ``raw_postings``, partitioned for text processing, and the skill vocabulary to match against."""
    return read_text_table(spark, data_dir, "raw_postings"), read_vocabulary(
        spark, data_dir
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch directory."""
    return output or create_scratch_folder(spark, "output")


def create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Warehouse, str]:
    """Copy the stored warehouse to the output directory for use as a load target.

    Return the source warehouse, which is empty before the first load, and the output directory.
    """
    warehouse = open_warehouse_or_empty(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    copy_warehouse(warehouse, output_dir)
    return warehouse, output_dir


def flat(df: DataFrame) -> DataFrame:
    """Convert arrays to comma-separated strings and decimals to doubles so that any tool can display the result."""
    array_exprs = {
        f.name: join_skills(f.name)
        for f in df.schema
        if isinstance(f.dataType, ArrayType)
    }
    decimal_exprs = {
        f.name: col(f.name).cast("double")
        for f in df.schema
        if isinstance(f.dataType, DecimalType)
    }
    return df.withColumns(array_exprs | decimal_exprs)
