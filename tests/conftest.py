"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook import Warehouse, prepare
from daybook.operators.joins import BROADCAST_ROWS_SETTING
from daybook.operators.relay import TASK_ROWS_SETTING
from daybook.operators.slices import SLICE_ROWS_SETTING
from tests import ledgers
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield prepare(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return ledgers.write_ledger_tables(
        tmp_path_factory.mktemp("awkward"), ledgers.generate_edge_case_ledger()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return ledgers.write_ledger_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small(spark):
    """Return the small ledger used by tests with hand-computed expected results."""
    return ledgers.ledger(spark, ledgers.SMALL_LEDGER)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths by disabling account broadcasts and using 12-row slices."""
    overrides = {
        BROADCAST_ROWS_SETTING: "0",
        SLICE_ROWS_SETTING: "12",
        TASK_ROWS_SETTING: "60",
    }
    with settings(spark, overrides):
        yield
