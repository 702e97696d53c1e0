"""Parse, deduplicate and sort the column configs of reviews and templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.json_values import (
    json_int,
    json_list,
    json_string,
    json_strings,
)
from clausegrid.functions.lists import build_struct
from clausegrid.functions.text import ColumnOrName, as_column


def deduplicate_columns(config: ColumnOrName) -> Column:
    """Keep the first entry for each non-null index, preserving order. A null config returns an empty array."""
    indexes = as_column(config)["index"]
    deduplicated = F.filter(
        config, lambda column, i: F.array_position(indexes, column["index"]) == i + 1
    )
    return F.coalesce(deduplicated, F.array())


def sort_columns(config: ColumnOrName) -> Column:
    """Return the deduplicated columns in grid display order (ascending index)."""
    return F.sort_array(deduplicate_columns(config))


def parse_columns_config(body: ColumnOrName) -> Column:
    """Convert a parsed request body's `columns_config` list to the storage schema. Return null if it is missing."""
    return F.transform(
        json_list(body, "columns_config"),
        lambda column: build_struct(
            index=json_int(column, "index"),
            name=json_string(column, "name"),
            prompt=json_string(column, "prompt"),
            format=json_string(column, "format"),
            tags=json_strings(column, "tags"),
        ),
    )
