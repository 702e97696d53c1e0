"""A single job run: reads input tables and commits its results atomically."""

import logging
from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import union_all, upsert_rows
from clausegrid.operators.models.calls import Model, ModelCalls
from clausegrid.sources.contents import TableChanges, split_version_changes
from clausegrid.sources.files import write_files
from clausegrid.sources.schemas import REQUEST_OUTCOMES, VERSIONS, Table
from clausegrid.sources.scratch import run_concurrently, scratch_folder
from clausegrid.sources.tables import (
    ADDED,
    CHANGED,
    COMMIT_MARKER,
    MERGED,
    REMOVED_COLUMN,
    WHOLE,
    Location,
    Tables,
    drop_tombstones,
)

# Compact change layers at this threshold to keep reads cheap. The base snapshot is not rewritten.
MAX_CHANGE_LAYERS = 16
# Per-commit manifest of versions whose files must be written to the file store, and its completion marker.
_FILES_OWED = "files_to_store.parquet"
_FILES_DELIVERED = "_FILES_STORED"

# The layer type (a path suffix) and the rows to write.
Layer = tuple[str, DataFrame]


class Job(Tables):
    """Table access for a job that writes to `output_dir`, which may be the same as the input location.

    Reads include earlier commits to the same output location. Without `output_dir`, the job is a dry run that
    writes to a scratch folder kept for the lifetime of the application. Run one job at a time per output
    location: the commit fails if it detects a concurrent commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir or scratch_folder(spark), input_dir)
        self.name = name
        self.output, self.input = self.locations
        for folder in set(self.output.commits_with(_FILES_OWED)) - set(
            self.output.commits_with(_FILES_DELIVERED)
        ):
            pending_ids = spark.read.parquet(
                f"{self.output.path}/{folder}/{_FILES_OWED}"
            )
            self._store_files(
                folder, self.versions.join(pending_ids, "version_id", "left_semi"), self
            )

    @cached_property
    def new_requests(self) -> DataFrame:
        """Logged requests not processed by an earlier run, so that each is applied exactly once."""
        return self._unhandled(self.request_log)

    @cached_property
    def new_changes(self) -> DataFrame:
        """Logged catalog changes not processed by an earlier run."""
        return self._unhandled(self.change_log)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in the output location and can be written incrementally."""
        return bool(self.output.layers(table))

    @property
    def finished_runs(self) -> int:
        """The number of runs with this job name that have committed to the output location."""
        return sum(
            folder.partition("-")[2] == self.name for folder in self.output.commits
        )

    def model_calls(self, model: Model, lasting: bool = False) -> ModelCalls:
        """Return a client that caches responses for restarts of this run only, so the next run can retry bad ones.

        If `lasting` is true and the model has an id, all later runs reuse the cached responses.
        """
        cache_dir = f"{self.output.path}/replies/{self.name}"
        return ModelCalls(
            model, f"{cache_dir}-{self.finished_runs}", cache_dir if lasting else None
        )

    def commit(
        self,
        *,
        insert: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
        remove: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        handled: DataFrame | None = None,
        files: DataFrame | None = None,
        exports: DataFrame | None = None,
    ) -> Tables:
        """Write all results concurrently, commit them atomically, and return the updated tables.

        `insert` adds rows whose key does not exist yet. `upsert` inserts or replaces rows by key. `remove` deletes
        other rows by key, and `replace` overwrites whole tables. Missing columns are filled with nulls.
        `append` avoids scanning the table: the caller guarantees that the rows have new keys and no file content.

        `handled` (request_id, outcome) records the outcome of each request. `exports` (storage_path, content) are
        written to the commit folder. `files` holds materialized rows of the committed versions whose files are also
        written to the file store. That write runs after the commit; if interrupted, the next job completes it.
        """
        folder = self._next_folder()
        changes = TableChanges(
            *(
                dict(by_table or {})
                for by_table in (insert, append, upsert, remove, replace)
            )
        )
        split_version_changes(
            changes, self, is_first_copy=self.has(VERSIONS) and not self.holds(VERSIONS)
        )
        if handled is not None:
            changes.insert[REQUEST_OUTCOMES] = handled.select(
                "request_id", F.lit(self.name).alias("job"), "outcome"
            )
        change_rows = {
            table: _to_change_rows(rows, table, False)
            for table, rows in changes.upsert.items()
        }
        for table, keys in changes.remove.items():
            tombstones = _to_change_rows(keys.select(*table.key), table, True)
            change_rows[table] = (
                union_all([change_rows[table], tombstones])
                if table in change_rows
                else tombstones
            )
        ops = (
            (self._inserted, changes.insert),
            (self._changed, change_rows),
            (self._replaced, changes.replace),
        )
        writes = [
            partial(self._write, folder, op, *change)
            for op, by_table in ops
            for change in by_table.items()
        ]
        writes += [
            partial(self._write, folder, self._appended, *change)
            for change in changes.append.items()
        ]
        if files is not None:
            pending_ids = files.select("version_id")
            writes.append(
                partial(
                    pending_ids.write.parquet,
                    f"{self.output.path}/{folder}/{_FILES_OWED}",
                )
            )
        if exports is not None:
            writes.append(partial(write_files, exports, f"{self.output.uri}/{folder}"))
        run_concurrently(self.spark, *writes)
        if Location(self.spark, self.output.path).commits != self.output.commits:
            raise RuntimeError(
                f"Another job committed to {self.output.path} while {self.name} ran. Run it again."
            )
        self.output.create_marker(f"{folder}/{COMMIT_MARKER}")
        logging.getLogger(__name__).info("Committed %s/%s", self.output.path, folder)
        committed_tables = Tables(self.spark, self.output.path, self.input.path)
        if files is not None:
            self._store_files(folder, files, committed_tables)
        return committed_tables

    def _unhandled(self, log: DataFrame) -> DataFrame:
        return (
            log.join(self.read(REQUEST_OUTCOMES), "request_id", "left_anti")
            if self.has(REQUEST_OUTCOMES)
            else log
        )

    def _store_files(self, folder: str, files: DataFrame, tables: Tables) -> None:
        if "content" not in files.columns:
            files = tables.files.of(
                files.select("version_id", "storage_path"), "content"
            )
        write_files(files, f"{self.output.uri}/files")
        self.output.create_marker(f"{folder}/{_FILES_DELIVERED}")

    def _next_folder(self) -> str:
        used_ids = [
            int(path.removeprefix("commits/").partition("-")[0])
            for path in self.output.find("commits/*-*")
        ]
        return f"commits/{max(used_ids, default=0) + 1:08d}-{self.name}"

    def _write(
        self,
        folder: str,
        build_layer: Callable[[Table, DataFrame], Layer],
        table: Table,
        rows: DataFrame,
    ) -> None:
        suffix, layer_df = build_layer(table, rows)
        layer_df.write.parquet(f"{self.output.path}/{folder}/{table.name}{suffix}")

    def _inserted(self, table: Table, rows: DataFrame) -> Layer:
        if not self.has(table):
            return self._replaced(table, rows)
        existing_rows = self.read(table)
        new_rows = table.conform(
            table.conform(rows).join(
                existing_rows.select(*table.key), list(table.key), "left_anti"
            )
        )
        if not self.holds(table):
            return WHOLE, existing_rows.unionByName(new_rows)
        # Reinserting a deleted key requires a newer change row to supersede its tombstone.
        if (
            self._change_layers(table)
            and not new_rows.join(
                self._changes(table), list(table.key), "left_semi"
            ).isEmpty()
        ):
            return self._changed(table, _to_change_rows(new_rows, table, False))
        return ADDED, new_rows

    def _appended(self, table: Table, rows: DataFrame) -> Layer:
        if self.holds(table) and not self._change_layers(table):
            return ADDED, table.conform(rows)
        return self._inserted(table, rows)

    def _changed(self, table: Table, changes: DataFrame) -> Layer:
        if not self.has(table):
            return WHOLE, drop_tombstones(changes)
        if not self.holds(table):
            return WHOLE, drop_tombstones(
                upsert_rows(
                    _to_change_rows(self.read(table), table, False), changes, table.key
                )
            )
        if len(self._change_layers(table)) < MAX_CHANGE_LAYERS:
            return CHANGED, changes
        return MERGED, upsert_rows(self._changes(table), changes, table.key)

    def _replaced(self, table: Table, rows: DataFrame) -> Layer:
        return WHOLE, table.conform(rows)


def _to_change_rows(rows: DataFrame, table: Table, removed: bool) -> DataFrame:
    return table.conform(rows).withColumn(REMOVED_COLUMN, F.lit(removed))
