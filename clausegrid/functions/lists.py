"""Helpers for array, map and struct columns, and for aggregating rows into arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def lookup(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up a key in a small literal map. Return null if the key is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry)), key
    )


def size_or_zero(items: ColumnOrName) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def find_first_index(
    items: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the zero-based index of the first item matching the predicate, or null if none matches."""
    return (
        F.nullif(F.array_position(F.transform(items, predicate), True), F.lit(0)) - 1
    ).cast("int")


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by `order_by`, independent of shuffle order."""
    return F.sort_array(
        F.collect_list(build_struct(order=F.struct(*order_by), value=value))
    )["value"]
