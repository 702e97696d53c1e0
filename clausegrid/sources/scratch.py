"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clausegrid.sources.filesystem import Folder

LOCAL_SCRATCH_VARIABLE = "CLAUSEGRID_LOCAL_SCRATCH"
# Thread-local Spark property that `run_concurrently` propagates to its worker threads.
_SCOPE_PROPERTY = "clausegrid.scratchScope"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    return _get_scratch_root(spark).create_temporary(f"clausegrid-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. They must not be read afterwards."""
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with _get_scratch_root(spark).temporary(f"clausegrid-{uuid.uuid4().hex}") as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope)


def _get_scratch_root(spark: SparkSession) -> Folder:
    """Return the current scope's folder or the checkpoint directory.

    Only a local session may have neither; it falls back to `CLAUSEGRID_LOCAL_SCRATCH`, then the warehouse directory.
    """
    sc = spark.sparkContext
    root = sc.getLocalProperty(_SCOPE_PROPERTY) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    root = root or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Folder(
        spark,
        root
        or os.environ.get(LOCAL_SCRATCH_VARIABLE)
        or spark.conf.get("spark.sql.warehouse.dir"),
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics,
    so the result is broadcast only when it really is small. To keep the result beyond the current scope, pass an
    unused scratch `folder` created outside it.
    """
    path = f"{folder or scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get.get("matches", 0)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so stragglers do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
