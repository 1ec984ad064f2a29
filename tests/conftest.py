"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from feedmill.session import build_session
from tests.awkward import write_edge_case_tables
from tests.models import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC SparkSession, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the sample tables at the smallest scale factor."""
    return Tables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory):
    """Generate small tables of edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, data_root / "sf0.001")
    return Tables(output_dir)
