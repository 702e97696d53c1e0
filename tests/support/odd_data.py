"""Small tables of edge cases: nulls, ties, duplicates, cycles, type mismatches, and corrupt files and text.

All data, including the addresses, chat turns and corruption, is synthetic and generated from a seed.
"""

from tests.support.dataset import LOG_TABLES, Dataset
from tests.support.odd_logs import (
    add_changes,
    add_list_searches,
    add_requests,
    add_streams,
    add_tool_results,
)
from tests.support.odd_tables import add_stored_tables
from tests.support.odd_values import RandomValueGenerator


def build_edge_case_data(data_dir, seed):
    rng = RandomValueGenerator(seed)
    data = Dataset(data_dir)
    for add_rows in (
        add_stored_tables,
        add_requests,
        add_streams,
        add_changes,
        add_tool_results,
        add_list_searches,
    ):
        add_rows(rng, data)
    for log in LOG_TABLES:
        rows = data.rows[log]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return data.write()
