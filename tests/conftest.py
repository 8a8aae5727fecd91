"""Fixtures for the Spark session and the datasets used in end-to-end query tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.dataset import Dataset

IN_MEMORY_DATASETS = ("awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=",".join(IN_MEMORY_DATASETS),
        help="data sets to check whole queries on: awkward, empty or folders in $TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Repeated fixture setup reuses the active session, so the shared folder must stay the same.
    shared_folder = tmp_path_factory.getbasetemp() / "shared"
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.checkpoint.dir", str(shared_folder))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, tables_root, tmp_path_factory):
    if request.param not in IN_MEMORY_DATASETS:
        return Dataset(tables_root / request.param)
    base_dataset = Dataset(tables_root / "sf0.001")
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return base_dataset.emptied(folder)
    return base_dataset.extended(folder, awkward.ROWS)


@pytest.fixture(scope="session")
def typical(tables_root):
    """Return a representative dataset large enough to evaluate a model or an estimate."""
    return Dataset(tables_root / "sf0.01")
