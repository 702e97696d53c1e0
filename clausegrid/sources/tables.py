"""Read tables from a storage location.

A location is a folder of initially loaded Parquet tables plus all subsequent job commits:

    <table>.parquet                                 initial load
    commits/<number>-<job>/<table>.parquet          new base snapshot
    commits/<number>-<job>/<table>.added.parquet    inserted rows with new keys
    commits/<number>-<job>/<table>.changed.parquet  upserts and tombstones, applied by key
    commits/<number>-<job>/<table>.merged.parquet   upserts and tombstones, compacted with all earlier changes
    commits/<number>-<job>/_COMMITTED               written after the tables; a folder without it is ignored
    files/<storage key>                             stored files, written after their versions are committed

Tables are never overwritten in place, so a job that fails midway leaves every table unchanged. Jobs and snapshots
write version metadata separately from the files, which are stored in the file_contents table (see `contents`).
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.session import apply_runtime_defaults
from clausegrid.sources import schemas
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.schemas import Table

COMMIT_MARKER = "_COMMITTED"
WHOLE = ".parquet"
ADDED = ".added.parquet"
CHANGED = ".changed.parquet"
MERGED = ".merged.parquet"
# Tombstone flag that marks a change row's key as deleted.
REMOVED_COLUMN = "_removed"
# Column holding the source layer of a streamed row.
LAYER_COLUMN = "_layer"
# Broadcast up to this many changed keys to avoid shuffling the base table.
MAX_BROADCAST_KEYS = 1_000_000


class Location(Folder):
    """A point-in-time view of a location's table files, taken when it is opened."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        entries = [entry.rpartition("/") for entry in self.find("commits/*/*")]
        self.commits = {folder for folder, _, name in entries if name == COMMIT_MARKER}
        self._committed = [
            (folder, name) for folder, _, name in entries if folder in self.commits
        ]

    def commits_with(self, name: str) -> list[str]:
        """Return the commit folders containing an entry with this name, oldest first."""
        return [folder for folder, entry in self._committed if entry == name]

    def commits_to(self, table: Table) -> list[str]:
        """Return the commit folders containing any layer of the table."""
        return [
            folder
            for folder, entry in self._committed
            if entry.partition(".")[0] == table.name
        ]

    def layers(self, table: Table) -> list[str]:
        """Return the paths of the latest base snapshot and then its delta layers; empty if the table is missing."""
        delta_paths = []
        suffixes = [ADDED, CHANGED, MERGED]
        for folder, name in reversed(self._committed):
            if name == table.name + WHOLE:
                return [f"{self.path}/{folder}/{name}", *delta_paths]
            if name.removeprefix(table.name) in suffixes:
                delta_paths.append(f"{self.path}/{folder}/{name}")
                suffixes = [ADDED] if name.endswith(MERGED) else suffixes
        return (
            [self.loaded_path(table), *delta_paths]
            if self.find(table.name + WHOLE)
            else []
        )

    def loaded_path(self, table: Table) -> str:
        return f"{self.path}/{table.name}{WHOLE}"


def _table_property(table: Table) -> cached_property:
    return cached_property(lambda tables: tables.read(table))


class Tables:
    """Tables across one or more locations. Each table is read from the first location that contains it.

    `versions` holds version metadata only, `files` gives access to file contents, and `read(VERSIONS)` combines both.
    """

    profiles = _table_property(schemas.PROFILES)
    projects = _table_property(schemas.PROJECTS)
    folders = _table_property(schemas.FOLDERS)
    documents = _table_property(schemas.DOCUMENTS)
    versions = _table_property(schemas.VERSION_RECORDS)
    edits = _table_property(schemas.EDITS)
    workflows = _table_property(schemas.WORKFLOWS)
    reviews = _table_property(schemas.REVIEWS)
    cells = _table_property(schemas.CELLS)
    messages = _table_property(schemas.MESSAGES)
    request_log = _table_property(schemas.REQUEST_LOG)
    change_log = _table_property(schemas.CHANGE_LOG)
    list_searches = _table_property(schemas.LIST_SEARCHES)
    stream_events = _table_property(schemas.STREAM_EVENTS)

    def __init__(self, spark: SparkSession, *locations: str):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.locations = [Location(spark, path) for path in locations]

    @cached_property
    def rights(self) -> AccessControl:
        return AccessControl(self.projects, self.profiles)

    @cached_property
    def files(self) -> StoredFiles:
        cached_texts = (
            self.read(schemas.DOCUMENT_TEXTS)
            if self.has(schemas.DOCUMENT_TEXTS)
            else None
        )
        location = self._home(schemas.VERSIONS)
        content_dfs = []
        base_path, *delta_paths = location.layers(schemas.VERSIONS)
        if base_path == location.loaded_path(schemas.VERSIONS) and not location.find(
            schemas.FILE_CONTENTS.name + WHOLE
        ):
            initial_files = StoredFiles(
                self._scan(schemas.VERSIONS, [base_path]), texts=cached_texts
            )
            if not delta_paths:
                return initial_files
            content_dfs.append(
                schemas.FILE_CONTENTS.conform(initial_files.all_contents)
            )
        if layers := location.layers(schemas.FILE_CONTENTS):
            content_dfs.append(self._scan(schemas.FILE_CONTENTS, layers))
        return StoredFiles(self.versions, union_all(content_dfs), cached_texts)

    def has(self, table: Table) -> bool:
        return bool(self._layers(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema and apply all committed changes."""
        if table is schemas.VERSIONS:
            return self.files.whole
        change_paths = self._change_layers(table)
        rows = self._scan(
            table,
            [
                path
                for path in self._home(table).layers(table)
                if path not in change_paths
            ],
        )
        if change_paths:
            keys = _broadcast_if_small(
                self._scan(table, change_paths).select(*table.key)
            )
            rows = drop_tombstones(self._changes(table)).unionByName(
                rows.join(keys, list(table.key), "left_anti")
            )
        if table is schemas.VERSION_RECORDS:
            return rows.withColumn("file_id", F.coalesce("file_id", "version_id"))
        return rows

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else self.spark.createDataFrame([], table.schema).limit(0)
        )

    def still_current(self, table: Table, streamed_rows: DataFrame) -> DataFrame:
        """Return the table's current rows for the keys in `streamed_rows`, reading only its change layers."""
        change_paths = self._change_layers(table)
        key_cols = list(table.key)
        active_paths = [
            path for path in self._layers(table) if path not in change_paths
        ]
        rows = streamed_rows.filter(F.col(LAYER_COLUMN).isin(active_paths)).drop(
            LAYER_COLUMN
        )
        if not change_paths:
            return rows
        changes = self._changes(table).join(
            streamed_rows.select(*key_cols), key_cols, "left_semi"
        )
        return drop_tombstones(changes).unionByName(
            rows.join(changes.select(*key_cols), key_cols, "left_anti")
        )

    def _home(self, table: Table) -> Location:
        for location in self.locations:
            if location.layers(table):
                return location
        raise FileNotFoundError(
            f"No table {table.name} in {', '.join(location.path for location in self.locations)}"
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _changes(self, table: Table) -> DataFrame:
        """Return the latest change for each key since the base snapshot."""
        paths = self._change_layers(table)
        changes = self.spark.read.schema(
            f"{table.schema}, {REMOVED_COLUMN} boolean"
        ).parquet(*paths)
        if len(paths) == 1:
            return changes
        # Keys are unique within a commit and commit folders are numbered, so the file path determines recency.
        latest_first = Window.partitionBy(*table.key).orderBy(
            F.desc("_metadata.file_path")
        )
        return (
            changes.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _change_layers(self, table: Table) -> list[str]:
        return [
            path for path in self._layers(table) if path.endswith((CHANGED, MERGED))
        ]

    def _layers(self, table: Table) -> list[str]:
        return next(
            filter(None, (location.layers(table) for location in self.locations)), []
        )


def drop_tombstones(changes: DataFrame) -> DataFrame:
    """Filter out rows marked as deleted and drop the tombstone column."""
    return changes.filter(f"{REMOVED_COLUMN} IS NOT TRUE").drop(REMOVED_COLUMN)


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_KEYS else rows
