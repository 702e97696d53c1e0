"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest

from clausegrid.session import build_session
from tests.support.dataset import Dataset

# Query planning dominates runtime on tiny inputs, so C1-only JIT compilation and small memory pages are faster.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
}
EDGE_CASE_SEED = 7


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty input dataset for a test to populate."""
    return Dataset(tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
