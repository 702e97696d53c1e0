"""Deduplicate, join and upsert rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName

_ALL_PARTITIONS = 1_000_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to `order_by`, which must have no ties."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key according to `order_by`, which must have no ties."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregate: Callable[..., Column],
) -> DataFrame:
    """Keep one row per key. Pass only the columns you need.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(aggregate(value_struct, F.struct(*order_by)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare a per-key result to be joined back to a DataFrame that may have hot keys.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, which an aggregate on
    the join key does not. This hides its partitioning from the planner, at the cost of reshuffling the small side.
    """
    return df.coalesce(_ALL_PARTITIONS)


def with_match_flag(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean flag for rows with a match in `keys_df`, which must be distinct and use `df`'s column names."""
    flagged_keys = prepare_for_skew_join(keys_df).withColumn(output_col, F.lit(True))
    return df.join(flagged_keys, keys_df.columns, "left").withColumn(
        output_col, F.isnotnull(output_col)
    )


def semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `left` whose join key occurs in `right`, which may contain duplicate keys."""
    return left.join(
        prepare_for_skew_join(right.select(join_key).distinct()), join_key, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target`, replacing rows with a matching key and inserting the rest."""
    return (
        target.join(updates.select(*key_cols), list(key_cols), "left_anti")
        .select(*target.columns)
        .unionByName(updates)
    )


def get_updated_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return only the target rows that match `updates` by key, overwriting the columns that `updates` supplies."""
    return target.drop(
        *(name for name in updates.columns if name not in key_cols)
    ).join(updates, list(key_cols))
