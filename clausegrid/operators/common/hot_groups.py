"""Skew-aware row numbering, running aggregates and joins that stay parallel on hot keys.

A window sends each group to one task. These operators count the groups first, use a plain window or join
if all are small, and otherwise split the large ones. The result is the same either way.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName
from clausegrid.operators.common.parallelism import repartition_by_key, get_task_count
from clausegrid.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.clausegrid.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# More salt buckets than this per task would only replicate more rows.
_MAX_BUCKETS_PER_TASK = 4
_MATCHES_PER_TASK = 100_000


def get_max_group_rows(spark: SparkSession, at_most: int | None = None) -> int:
    """Return the maximum rows of one group that a task should handle. Expensive work can lower it with `at_most`."""
    configured = int(
        spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    return min(configured, at_most or configured)


def has_skewed_group(
    df: DataFrame, group_by: Sequence[str], at_most: int | None = None
) -> bool:
    limit = get_max_group_rows(df.sparkSession, at_most)
    return not df.groupBy(*group_by).count().filter(f"count > {limit}").isEmpty()


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a one-based row number within each group. `order_by` must have no ties."""
    return with_running_sum(df, output_col, F.lit(1), group_by, order_by).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the running sum of a non-null `value` within each group, including the current row."""
    return _with_running_aggregate(
        df,
        output_col,
        F.sum,
        lambda x, acc: x + F.zeroifnull(acc),
        value,
        group_by,
        order_by,
    )


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the running maximum of `value` within each group, including the current row and ignoring nulls."""
    return _with_running_aggregate(
        df, output_col, F.max, F.greatest, value, group_by, order_by
    )


def with_forward_fill(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the last non-null `value` within each group, up to and including the current row."""
    sortable_value = F.when(
        value.isNotNull(), F.struct(*order_by, value.alias("value"))
    )
    return with_running_max(
        df, output_col, sortable_value, group_by, order_by
    ).withColumn(output_col, F.col(output_col)["value"])


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not has_skewed_group(df, group_by):
        return df.withColumn(
            output_col, aggregate(value).over(running_window.partitionBy(*group_by))
        )

    # Range boundaries are sampled, so materialize the partition IDs before anything depends on them.
    repartitioned = df.repartitionByRange(
        get_task_count(df.sparkSession), *group_by, *order_by
    )
    materialized = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    ).withColumn("_group", F.struct(*group_by))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        materialized.groupBy("_group", "_slice")
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_window))
        .filter(F.isnotnull("_carried"))
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    with_prefix = materialized.join(
        F.broadcast(prefix_aggregates), ["_group", "_slice"], "left"
    )
    local_aggregate = aggregate(value).over(
        running_window.partitionBy(*group_by, "_slice")
    )
    return with_prefix.withColumn(
        output_col, combine(local_aggregate, F.col("_carried"))
    ).drop("_group", "_slice", "_carried")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    *,
    item_id: Sequence[str],
    items_per_task: int,
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join with hot keys salted, for joins with high fan-out or expensive work per match.

    Adaptive execution detects skew by input bytes and would not split these. A hot key's left rows are hashed by
    `item_id` into buckets of about `items_per_task`, and its right rows are replicated to every bucket.
    `load` is an optional cheaper DataFrame to count instead of `left`.
    """
    spark = left.sparkSession
    load = left if load is None else load
    if has_skewed_group(load, join_keys, items_per_task):
        required_buckets = F.ceil(
            F.count("*") / get_max_group_rows(spark, items_per_task)
        )
        max_buckets = F.lit(get_task_count(spark) * _MAX_BUCKETS_PER_TASK)
        bucket_counts = load.groupBy(*join_keys).agg(
            F.least(required_buckets, max_buckets).alias("_buckets")
        )
        hot_keys = materialize(bucket_counts.filter("_buckets > 1"))
        num_buckets = F.coalesce("_buckets", F.lit(1))
        left = left.join(hot_keys, join_keys, "left").withColumn(
            "_bucket", F.pmod(F.xxhash64(*item_id), num_buckets)
        )
        right = right.join(hot_keys, join_keys, "left").withColumn(
            "_bucket", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_keys = [*join_keys, "_bucket"]
    return (
        repartition_by_key(left, *join_keys)
        .join(right.hint("merge"), join_keys, how)
        .drop("_bucket", "_buckets")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    loads: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Run an inner join where a key can be frequent on both sides, producing far more matches than input rows.

    For a key with too many matches, the larger side is salted and the smaller side is replicated to every bucket.
    Both sides are counted first, so pass DataFrames that are materialized or cheap to compute, or supply cheaper
    proxies in `loads` with roughly as many rows per key or more.
    """
    spark, (left_load, right_load) = left.sparkSession, loads or (left, right)
    tagged_keys = left_load.selectExpr(*join_keys, "true AS on_left").union(
        right_load.selectExpr(*join_keys, "false")
    )
    by_key = tagged_keys.dropna().groupBy(*join_keys)
    left_count = F.count_if("on_left")
    right_count = F.count_if(~F.col("on_left"))
    num_tasks = F.ceil(
        left_count / get_max_group_rows(spark, _MATCHES_PER_TASK) * right_count
    )
    # Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
    buckets_per_key = F.when(
        num_tasks > 1,
        F.least(num_tasks, F.lit(get_task_count(spark))) * _MAX_BUCKETS_PER_TASK,
    )
    hot_keys = by_key.agg(
        buckets_per_key.alias("_buckets"),
        (left_count >= right_count).alias("_left_is_dealt"),
    ).filter("_buckets > 1")
    if hot_keys.isEmpty():
        return left.join(right, join_keys)
    hot_keys = materialize(hot_keys)

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        num_buckets = F.coalesce("_buckets", F.lit(1))
        hash_bucket = F.array(F.pmod(F.xxhash64(*df.columns), num_buckets))
        all_buckets = F.sequence(F.lit(0), num_buckets - 1)
        target_buckets = F.when(
            F.col("_left_is_dealt") == is_left, hash_bucket
        ).otherwise(all_buckets)
        return df.join(hot_keys, join_keys, "left").select(
            *df.columns, F.explode(target_buckets).alias("_bucket")
        )

    salted_left = repartition_by_key(add_salt(left, True), *join_keys, "_bucket")
    return salted_left.join(
        add_salt(right, False).hint("merge"), [*join_keys, "_bucket"]
    ).drop("_bucket")
