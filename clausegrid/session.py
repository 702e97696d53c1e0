"""Spark session setup with the recommended settings for these jobs. Any other classic session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rows can contain entire files, so keep scan batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording a Python call site for every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs many small plans that share most of their generated code. Cache it to avoid recompiling.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
# Applied to any session that reads tables, unless already set on that session.
RUNTIME_DEFAULTS = {
    # A single project or review can dominate a table, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Applied when a streaming job runs, unless already set. RocksDB keeps state on disk rather than on the heap.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_runtime_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> None:
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("clausegrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
