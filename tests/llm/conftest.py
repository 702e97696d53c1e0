"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def table(corpus_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
