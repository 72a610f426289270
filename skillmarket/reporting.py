"""Job reporting: run logs on the ``skillmarket`` logger, and versioned report tables."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skillmarket.sources.versions import get_latest_version_path, write_version

log = logging.getLogger("skillmarket")

REPORTS_DIR = "reports"


@contextmanager
def logged(name: str) -> Iterator[None]:
    """Log the start, outcome and duration of a run or stage. Exceptions are logged and re-raised."""
    log.info("%s: started", name)
    start = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: failed after %.1f s: %s", name, time.monotonic() - start, error)
        raise
    log.info("%s: succeeded in %.1f s", name, time.monotonic() - start)


def log_metrics(name: str, metrics: DataFrame) -> None:
    """Log one line per row of ``metrics``. The DataFrame is evaluated only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for row in metrics.toLocalIterator():
            log.info(
                "%s: %s",
                name,
                ", ".join(
                    f"{column}={value}" for column, value in row.asDict().items()
                ),
            )


def write_report(metrics: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``metrics`` as the latest version of ``reports/<name>`` in ``folder``, then log and return the report."""
    report = write_version(metrics, f"{folder}/{REPORTS_DIR}/{name}")
    log_metrics(name, report)
    return report


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of the report ``name`` from ``folder``."""
    version_path = get_latest_version_path(spark, f"{folder}/{REPORTS_DIR}/{name}")
    if version_path is None:
        raise FileNotFoundError(f"No job has written the report {name} to {folder}.")
    return spark.read.parquet(version_path)
