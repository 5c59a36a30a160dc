"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tests import awkward_tables
from tests.support import write_tables
from threshmill.session import build_session

# Disable deadlines: property tests check values, and loading libraries can slow the first example.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a time zone with daylight saving: results must not depend on the time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the generated dataset with 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    """Return the path to the generated dataset with 10,000 documents, used for accuracy tests."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset with edge cases and hot keys, and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty, and return its path."""
    return write_tables(tmp_path_factory.mktemp("empty"))
