"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillroll.session import STARTUP_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(samples) -> str:
    """Return the path to the smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop(samples) -> str:
    """Return the path to a sample dataset with enough customers for model evaluation."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_shop(tmp_path_factory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("planted"), **shops.make_segmented_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in shops.SCHEMAS}
    )
