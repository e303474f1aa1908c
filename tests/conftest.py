"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from rotunda.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone far from UTC, since results must not depend on the time zone."""
    session = build_session(
        "rotunda-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Boise",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to the sample dataset with about 10,000 transactions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    """Return the path to the sample dataset with about 1,000 transactions."""
    return str(data_root / "sf0.001")
