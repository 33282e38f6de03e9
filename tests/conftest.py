"""Shared pytest fixtures for the Spark session and input table folders."""

import os

import pytest

from fleetlens.session import build_session
from tests import awkward_city
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a DST transition within the test data to expose time-zone-dependent results.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_tables_dir(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {dataset_name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_city.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
