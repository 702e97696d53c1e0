"""Static lookup tables, partitioned so that a micro-batch reads only the partitions containing its keys."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.sources.filesystem import Folder

PARTITIONS_SETTING = "spark.clausegrid.documentPartitions"
DEFAULT_PARTITIONS = 32


class PartitionedLookup:
    """A table hash-partitioned by `key`, persisted under `folder` and reused while it is valid.

    `source_states` identifies the state of all source data. When it changes, the table is rebuilt alongside the
    old version, which can then be removed.

    A job that modifies the sources itself passes its commit count as `step` and calls `advance` after each commit.
    If it stops between the two, no table has the new step's marker, so a stale table is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        source_states: object,
        step: int = 0,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._schema = schema
        self._key, self._step = list(key), step
        self._partitions = int(
            spark.conf.get(PARTITIONS_SETTING, str(DEFAULT_PARTITIONS))
        )
        self._state = uuid.uuid5(
            uuid.NAMESPACE_OID,
            repr((source_states, schema, self._key, self._partitions)),
        ).hex

    @property
    def is_built(self) -> bool:
        return self._name is not None

    def build(self, df: DataFrame) -> None:
        self._name = f"{self._state}-{uuid.uuid4().hex}"
        self._write(df)

    def advance(self, df: DataFrame) -> None:
        """Increment the step and append the rows derived from the new commit."""
        if not self.is_built:
            raise RuntimeError("A lookup must be built before it can advance.")
        self._step += 1
        self._write(df)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in a materialized DataFrame, reading only their partitions."""
        partitions = keys_df.agg(F.collect_set(self._partition())).first()[0]
        df = self._spark.read.schema(f"{self._schema}, partition int").parquet(
            f"{self._folder.path}/{self._name}"
        )
        pruned_df = df.filter(F.col("partition").isin(partitions)).drop("partition")
        return pruned_df.join(
            keys_df.select(*self._key).distinct(), self._key, "left_semi"
        )

    def _write(self, df: DataFrame) -> None:
        partitioned_df = df.withColumn("partition", self._partition()).hint(
            "rebalance", "partition"
        )
        # Sorting by key within each partition improves Parquet data skipping.
        sorted_df = partitioned_df.sortWithinPartitions("partition", *self._key)
        sorted_df.write.partitionBy("partition").parquet(
            f"{self._folder.path}/{self._name}", mode="append"
        )
        self._folder.create_marker(f"{self._name}/{self._marker}")

    @property
    def _marker(self) -> str:
        return f"_STEP-{self._step}"

    @cached_property
    def _name(self) -> str | None:
        return next(
            (
                path.partition("/")[0]
                for path in self._folder.find(f"{self._state}-*/{self._marker}")
            ),
            None,
        )

    def _partition(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(self._partitions))
