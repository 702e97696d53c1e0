"""Helpers for comparing results as multisets of rows."""

import inspect
from collections import Counter
from pathlib import Path

import duckdb

from tests.brute_force import (
    catalog,
    chats,
    documents,
    drafts,
    evidence,
    feeds,
    redlines,
    reviews,
    search,
)
from tests.support.dataset import INPUT_TABLES


def find_brute_force_functions(query_names):
    """Map each query name to its brute-force implementation, if it has one."""
    modules = (
        catalog,
        chats,
        documents,
        drafts,
        evidence,
        feeds,
        redlines,
        reviews,
        search,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module)
        if name in query_names
    }


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df, *columns):
    """Collect the given columns (all by default) as row tuples in a deterministic order."""
    return sorted(to_tuples(df.select(*columns or df.columns).toArrow()), key=repr)


def assert_same_rows(actual, expected):
    def to_multiset(rows):
        return Counter(
            tuple(
                repr(value) if isinstance(value, list | dict) else value
                for value in row
            )
            for row in rows
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"
