"""Shared test fixtures, including the Spark session and data directories."""

import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from skillmarket.operators import relational
from skillmarket.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_scalable_plan, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_keys_count_as_hot():
    """Lower the hot-key threshold so that small test datasets exercise the salting code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(relational, "MIN_HOT_ROWS", 10)
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_log(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "skillmarket")
    return caplog


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test. Each must pass ``assert_scalable_plan``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return plans


@pytest.fixture
def no_small_lookups(monkeypatch):
    """Force the code path for lookup tables that are too large to broadcast."""
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
