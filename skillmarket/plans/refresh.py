"""End-to-end warehouse refresh: run landed responses through the fetch, clean and load stages."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skillmarket.defaults import SKILLS
from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.paging import flatten_postings, valid_pages
from skillmarket.operators.tagging import Vocabulary
from skillmarket.plans.ingest import (
    CLEAN_CSV_DIR,
    RAW_CSV_DIR,
    CleanSummary,
    run_clean,
    run_fetch,
)
from skillmarket.plans.load import LoadSummary, load_csv_files, load_postings
from skillmarket.reporting import log, logged
from skillmarket.schemas import HIT_ORDER
from skillmarket.sources.csv_files import scan_csv_files
from skillmarket.sources.tables import overwrite_snapshots

FETCHED_POSTINGS_TABLE = "fetched_postings"
CLEAN_POSTINGS_TABLE = "clean_postings"


class StageCounts(NamedTuple):
    """Metrics from the fetch, clean and load stages."""

    fetched: int
    cleaned: CleanSummary
    loaded: LoadSummary


def run_refresh(
    responses: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> LoadSummary:
    """Run fetch, clean and load in order against the warehouse in ``folder``.

    The run stops at the first failed stage and propagates its error. Each stage writes its output to the
    folder as Parquet, which unlike CSV lets the load prune the description column.
    """
    with logged("refresh"):
        with logged("fetch"):
            raw, hit_count = overwrite_snapshots(
                flatten_postings(valid_pages(responses)),
                f"{folder}/{FETCHED_POSTINGS_TABLE}",
            )
            log.info("fetch: collected %d hits", hit_count)
        with logged("clean"):
            cleaned, _ = overwrite_snapshots(
                clean_postings(raw, vocabulary, HIT_ORDER),
                f"{folder}/{CLEAN_POSTINGS_TABLE}",
            )
        return load_postings(cleaned, folder, ["snapshot_id", *HIT_ORDER.names])


def run_file_stages(
    responses: DataFrame, folder: str, vocabulary: Vocabulary = SKILLS
) -> StageCounts:
    """Run fetch, clean and load, passing data between stages only through CSV files in ``folder``.

    This matches how the stages run when scheduled separately. Unlike in ``run_refresh``, strings such as ``NA``
    become null in the CSV round trip. The run stops at the first failed stage.
    """
    spark = responses.sparkSession
    with logged("file stages"):
        hit_count = run_fetch(responses, folder)
        clean_summary = run_clean(
            scan_csv_files(spark, f"{folder}/{RAW_CSV_DIR}"), folder, vocabulary
        )
        return StageCounts(
            hit_count,
            clean_summary,
            load_csv_files(scan_csv_files(spark, f"{folder}/{CLEAN_CSV_DIR}"), folder),
        )
