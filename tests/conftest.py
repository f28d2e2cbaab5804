"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators import skew
from tests.made_up import write_edge_case_folder, write_data_folder


def get_data_dir(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Return a data directory with 30,000 events."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return a data directory with 300,000 events, enough to evaluate estimates and models."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    """Create a data directory with nulls, duplicates, ties and boundary values for the jobs."""
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Create a data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["no_hot_keys", "some_hot_keys", "all_hot_keys"])
def any_skew(request, monkeypatch):
    """Parametrize a test to treat none, some or all of the keys as hot keys."""
    if request.param != "no_hot_keys":
        monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 8)
    if request.param == "all_hot_keys":
        monkeypatch.setattr(skew, "MOST_HOT_KEYS", 0)
