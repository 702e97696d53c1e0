"""Checkpointing for pipeline stages, so that a failed application can resume without losing completed work."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.llm.common.frames import write_table
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.scratch import scratch_scope

_FINISHED = "_FINISHED"


class StageStore:
    """Checkpoints of consecutive stages, stored in `<work_dir>/<stage>/<input id>-<output id>`.

    A checkpoint is reused only if it is complete and was computed from the same input. Changing a file in `inputs`
    therefore reruns every stage, and deleting a stage's directory reruns that stage and all downstream stages.
    Changes to stage code are not detected. Nothing in the directory is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, work_dir: str, *inputs: DataFrame):
        self._spark = spark
        self._folder = Folder(spark, work_dir)
        self._input_id = uuid.uuid5(
            uuid.NAMESPACE_OID, repr([_table_checksum(table) for table in inputs])
        ).hex

    def next_result(
        self, stage_name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load the next stage's checkpoint, computing and writing it first if none exists."""
        markers = self._folder.find(f"{stage_name}/{self._input_id}-*/{_FINISHED}")
        checkpoint_dir = (
            markers[0].removesuffix(f"/{_FINISHED}")
            if markers
            else self._store(stage_name, compute)
        )
        self._input_id = checkpoint_dir.rpartition("-")[2]
        result = self._spark.read.parquet(f"{self._folder.path}/{checkpoint_dir}")
        logging.getLogger(__name__).info(
            "%s %s: %d rows",
            "Reused" if markers else "Wrote",
            checkpoint_dir,
            result.count(),
        )
        return result

    def _store(self, stage_name: str, compute: Callable[[], DataFrame]) -> str:
        checkpoint_dir = f"{stage_name}/{self._input_id}-{uuid.uuid4().hex}"
        with scratch_scope(self._spark):
            write_table(compute(), f"{self._folder.path}/{checkpoint_dir}")
        self._folder.create_marker(f"{checkpoint_dir}/{_FINISHED}")
        return checkpoint_dir


def _table_checksum(table: DataFrame) -> int | None:
    """Return a checksum of the paths, sizes and modification times of the files containing a table's rows."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
