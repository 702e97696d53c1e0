"""DataFrame helpers for materializing intermediate results, assigning unique row keys and joining on skewed keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clausegrid.llm.common.columns import text_of, unique_column_name
from clausegrid.session import apply_runtime_defaults
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.scratch import scratch_folder

MAX_HOT_KEYS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back to truncate its lineage."""
    return write_table(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def saved_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame in a temporary directory that is deleted when the context exits."""
    with Folder(rows.sparkSession, scratch_folder(rows.sparkSession)).temporary(
        "table"
    ) as temp_dir:
        yield write_table(rows, f"{temp_dir}/rows")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back, cleaning up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def total(rows: DataFrame, value: Column | str) -> int:
    """Return the sum of `value` over all rows, or 0 if the DataFrame is empty."""
    return rows.agg(F.sum(value)).first()[0] or 0


def lookup(
    rows: DataFrame, table: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Join `rows` to a materialized lookup table, broadcasting hot keys to avoid skew.

    `table` must have exactly one row for each join key in `rows`, with the number of referencing rows in `uses`.
    A key is hot if it repeats and accounts for more than 1 / `max_hot_keys` of all uses, so fewer than
    `max_hot_keys` keys are broadcast. Only rows with the remaining keys are shuffled.
    """
    hot_lookup = table.filter(
        F.col("uses") > max(total(table, "uses") / max_hot_keys, 1)
    ).drop("uses")
    cold_rows = rows.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot_lookup), key).unionByName(
        cold_rows.join(table.drop("uses"), key)
    )


class KeyedRows:
    """Documents with a unique numeric key `row`, so that processing can run on narrow projections.

    Unique integer IDs are used directly, and unique IDs of other types are hashed. If there are null IDs, duplicate
    IDs or hash collisions, the documents get surrogate keys and are materialized once. Each row is then treated as a
    separate document, and null IDs sort last. Rows with the same ID are ordered by a hash of `content`, which
    defaults to the text.
    """

    def __init__(self, docs: DataFrame, content: Column | None = None):
        apply_runtime_defaults(docs.sparkSession)
        self._key = key = unique_column_name(docs, "_row")
        is_integer = isinstance(docs.select("doc_id").schema[0].dataType, IntegralType)
        numeric_id = (
            F.col("doc_id").cast("long")
            if is_integer
            else F.when(F.isnotnull("doc_id"), F.xxhash64("doc_id"))
        )
        is_unique = (
            docs.groupBy(numeric_id.alias("row"))
            .count()
            .filter("row IS NULL OR count > 1")
            .isEmpty()
        )
        self._is_hashed = is_unique and not is_integer
        if is_unique:
            self._rows = docs.withColumn(key, numeric_id)
        else:
            # Break ties by input partition ID so that a heavily duplicated row can span several range partitions.
            sort_keys = (
                F.asc_nulls_last("doc_id"),
                F.xxhash64(text_of() if content is None else content),
                key,
            )
            sorted_docs = docs.withColumn(key, F.spark_partition_id()).orderBy(
                *sort_keys
            )
            self._rows = save(
                sorted_docs.withColumn(key, F.monotonically_increasing_id())
            )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the `row` key and the given columns."""
        return self._rows.select(F.col(self._key).alias("row"), *columns)

    def with_order(self, df: DataFrame, name: str) -> DataFrame:
        """Add a unique numeric column that follows `doc_id` order to a materialized DataFrame (row, doc_id, ...)."""
        if not self._is_hashed:
            return df.withColumn(name, F.col("row"))
        return save(
            df.orderBy("doc_id").withColumn(name, F.monotonically_increasing_id())
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join `results`, which must be unique on `row`, to the documents. Unmatched documents get nulls."""
        results = results.withColumnRenamed("row", self._key)
        result_columns = [column for column in results.columns if column != self._key]
        return (
            self._rows.drop(*result_columns)
            .join(results, self._key, "left")
            .drop(self._key)
        )

    def without(self, rejected: DataFrame) -> DataFrame:
        """Return the documents whose `row` key is not in `rejected`, with their columns unchanged."""
        return self._rows.join(
            rejected.select(F.col("row").alias(self._key)), self._key, "left_anti"
        ).drop(self._key)
