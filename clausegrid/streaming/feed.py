"""Sources, sinks and checkpointing for file-based streaming jobs."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clausegrid.operators.common.keyed import union_all
from clausegrid.session import STREAMING_DEFAULTS, apply_runtime_defaults
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import Table
from clausegrid.sources.scratch import scratch_folder, scratch_scope
from clausegrid.sources.tables import LAYER_COLUMN, WHOLE, Tables
from clausegrid.streaming.lookups import PartitionedLookup

FILES_PER_BATCH_SETTING = "spark.clausegrid.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1_000


class Feed:
    """A single run of a streaming job that processes all available files, then stops.

    Progress and state are checkpointed in the output location, so the next run resumes where this one ended
    or failed, without losing or duplicating output.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None = None,
    ):
        apply_runtime_defaults(spark, STREAMING_DEFAULTS)
        self.spark, self.name = spark, name
        self.input_dir = Folder(spark, input_dir).path
        self.output_dir = Folder(spark, output_dir or scratch_folder(spark)).path

    def source(self, table: Table) -> DataFrame:
        """Read a log table as a stream. The path is a glob so that it matches either a directory or a single file."""
        return self._files(table, f"{self.input_dir}/{{{table.name}.parquet}}")

    def arrivals(self, table: Table) -> DataFrame:
        """Stream a stored table's loaded rows and the rows that jobs write to the input or output location.

        Each row is tagged with its layer. Rows may be stale or uncommitted: see `Tables.still_current`.
        """
        streams = [
            self.source(table).withColumn(
                LAYER_COLUMN, F.lit(f"{self.input_dir}/{table.name}.parquet")
            )
        ]
        layer_suffix = F.regexp_extract(
            "_metadata.file_path", r"(/commits/[^/]+/[^/]+)/[^/]+\z", 1
        )
        for location in dict.fromkeys((self.input_dir, self.output_dir)):
            commit_stream = self._files(
                table, f"{location}/commits/*/{table.name}.*parquet/*.parquet"
            )
            streams.append(
                commit_stream.withColumn(
                    LAYER_COLUMN, F.concat(F.lit(location), layer_suffix)
                )
            )
        return union_all(streams)

    def lookup(
        self,
        job: Job,
        name: str,
        schema: str,
        key: Sequence[str],
        sources: Sequence[Table],
        advancing: bool = False,
    ) -> PartitionedLookup:
        """Return a lookup that stays valid until a source table is reloaded or modified by another job.

        If `advancing` is true, the caller must also advance the lookup after each commit of this job.
        """
        own_commit_tag = f"-{self.name}-batch-"
        source_states = []
        for location, table in product(job.locations, sources):
            external_commits = [
                commit
                for commit in location.commits_to(table)
                if own_commit_tag not in commit
            ]
            source_states.append(
                (location.footprint(table.name + WHOLE), external_commits)
            )
        step = (
            sum(own_commit_tag in commit for commit in job.output.commits)
            if advancing
            else 0
        )
        return PartitionedLookup(
            job.spark,
            f"{self.output_dir}/lookups/{self.name}/{name}",
            schema,
            key,
            source_states,
            step,
        )

    def append(self, df: DataFrame, table: Table) -> DataFrame:
        """Append the stream's rows to a table and return the full table."""
        writer = table.conform(df).writeStream.format("parquet")
        self._run(writer.option("path", f"{self.output_dir}/{table.name}.parquet"))
        return self.written(table)

    def upsert(self, df: DataFrame, table: Table) -> DataFrame:
        """Upsert the stream's rows into a table by key and return the full table."""
        self.for_each_batch(df, lambda job, batch: job.commit(upsert={table: batch}))
        return self.written(table)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[Job, DataFrame], object]
    ) -> None:
        """Run a job on each micro-batch, skipping `handler` for replayed batches that have already committed."""

        def run_job(batch: DataFrame, batch_id: int) -> None:
            job = Job(
                batch.sparkSession,
                f"{self.name}-batch-{batch_id}",
                self.input_dir,
                self.output_dir,
            )
            if job.finished_runs:
                # Force evaluation: stateful operators save their state only when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                with scratch_scope(batch.sparkSession):
                    handler(job, batch)

        self._run(df.writeStream.outputMode("update").foreachBatch(run_job))

    def written(self, table: Table) -> DataFrame:
        return Tables(self.spark, self.output_dir).read_or_empty(table)

    def _files(self, table: Table, pattern: str) -> DataFrame:
        files_per_batch = self.spark.conf.get(
            FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
        )
        # By default Spark would skip a file that arrives with a modification time over a week old.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(table.schema).parquet(pattern)

    def _run(self, writer: DataStreamWriter) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoints/{self.name}"
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
