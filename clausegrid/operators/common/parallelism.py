"""Partitioning helpers for compute-intensive work whose cost Spark cannot estimate from input size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausegrid.sources.filesystem import total_bytes

_ROWS_PER_BATCH = 10_000
_SMALL_INPUT_MAX_FILES = 32
# Spark's minimum split size for a scan task, and the input size that is enough to keep a file-parsing task busy.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_HEAVY_TASK_BYTES = 512 * 1024


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-intensive work on a small input."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so adaptive query execution (AQE) does not coalesce it.

    A join on the same key reuses the partitioning. However, if the input was already shuffled on that key, Spark
    skips this repartition and may still coalesce the partitions.
    """
    return df.repartition(get_task_count(df.sparkSession), *key_cols)


def repartition_by_key_hash(df: DataFrame, *key_cols: str) -> DataFrame:
    """Like `repartition_by_key`, but on a hash of the key so Spark never skips it. Use for expensive non-join work."""
    return df.repartition(get_task_count(df.sparkSession), F.xxhash64(*key_cols))


def is_small_input(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input is a few files totaling at most `max_bytes`. Does not trigger a Spark job."""
    files = df.inputFiles()
    return (
        len(files) <= _SMALL_INPUT_MAX_FILES
        and total_bytes(df.sparkSession, files) <= max_bytes
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files before expensive per-row work. Larger inputs are left unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) > _SMALL_INPUT_MAX_FILES:
        return df
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = total_bytes(spark, files)
    num_tasks = min(num_cores, input_bytes // _HEAVY_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and input_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def map_groups(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through `func`. The caller must split skewed groups first.

    Rows are sent to Python in Arrow batches, which is far cheaper than one UDF call per group for many small groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(group_col),
        )
        results = (result for _, group_rows in groups for result in func(group_rows))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        repartition_by_key_hash(df, group_col)
        .sortWithinPartitions(group_col, *order_cols)
        .mapInArrow(map_batches, schema)
    )
