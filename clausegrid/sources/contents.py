"""Split a job's version writes into version records and content-addressed file contents.

A record references its file by `file_id`. A new file's ID is its digest, so identical files are deduplicated, a copy
only adds a record, and content rows are immutable. Renaming or deleting versions is therefore metadata-only. Files
loaded inline in a version row stay there, keyed by that version's ID, until a snapshot is taken.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.common.sieve import KeyPrefilter, should_prefilter
from clausegrid.operators.documents.stored import (
    FILE_COLUMNS,
    StoredFiles,
    file_digest,
    with_file_metadata,
)
from clausegrid.sources.schemas import FILE_CONTENTS, VERSION_RECORDS, VERSIONS, Table
from clausegrid.sources.scratch import materialize
from clausegrid.sources.tables import Tables

_CONTENT_COLUMNS = ("file_id", "digest", "file_bytes", *FILE_COLUMNS)


@dataclass(frozen=True)
class TableChanges:
    """The per-table changes in a single commit, grouped by write operation."""

    insert: dict[Table, DataFrame]
    append: dict[Table, DataFrame]
    upsert: dict[Table, DataFrame]
    remove: dict[Table, DataFrame]
    replace: dict[Table, DataFrame]


def split_version_changes(
    changes: TableChanges, tables: Tables, is_first_copy: bool
) -> None:
    """Rewrite version changes in place as changes to version records and additions to the file contents table.

    A written version keeps its `file_id` reference unless it has its own `content`. When versions are first copied
    to an output location, the files they still reference are copied too.
    """
    new_files = []
    new_records = []
    stale_versions = []
    for changes_by_table in (changes.insert, changes.upsert, changes.replace):
        if (versions := changes_by_table.pop(VERSIONS, None)) is None:
            continue
        if "content" in versions.columns or "file_id" not in versions.columns:
            versions = with_file_metadata(VERSIONS.conform(versions), file_digest())
            new_files.append(versions.select("version_id", *_CONTENT_COLUMNS))
            stale_versions += [versions] if changes_by_table is changes.upsert else []
        changes_by_table[VERSION_RECORDS] = versions
        new_records.append(versions)
    if VERSIONS in changes.remove:
        stale_versions.append(
            changes.remove.setdefault(VERSION_RECORDS, changes.remove.pop(VERSIONS))
        )

    added_files = [union_all(new_files)] if new_files else []
    if VERSION_RECORDS in changes.replace and added_files:
        changes.replace[FILE_CONTENTS] = _get_new_contents(
            added_files[0], added_files[0].limit(0)
        )
    elif is_first_copy and (new_records or stale_versions):
        retained_files = _drop_orphaned_files(tables, stale_versions, new_records)
        changes.replace[FILE_CONTENTS] = union_all(
            [
                retained_files,
                *(_get_new_contents(df, retained_files) for df in added_files),
            ]
        )
    elif added_files:
        changes.append[FILE_CONTENTS] = _get_new_contents(
            added_files[0], tables.read_or_empty(FILE_CONTENTS)
        )


def build_content_addressed_tables(files: StoredFiles) -> tuple[DataFrame, DataFrame]:
    """Build version records and contents for a new location, with referenced files deduplicated and keyed by digest.

    Files to drop are identified from IDs and digests alone, so the rest go from scan to write without a shuffle.
    """
    metadata = materialize(files.described)
    contents = files.all_contents
    canonical_ids = metadata.groupBy("digest").agg(F.min("file_id").alias("file_id"))
    redundant_ids = materialize(
        contents.select("file_id").join(canonical_ids, "file_id", "left_anti")
    )
    unique_files = KeyPrefilter(redundant_ids, "file_id").without(contents)
    digest_as_id = {"file_id": F.col("digest")}
    return VERSION_RECORDS.conform(
        metadata.withColumns(digest_as_id)
    ), FILE_CONTENTS.conform(unique_files.withColumns(digest_as_id))


def _get_new_contents(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Deduplicate `files` by `file_id` and return those not already in `contents`."""
    existing_ids = contents.select("file_id")
    if not should_prefilter(files):
        return (
            files.drop("version_id")
            .dropDuplicates(["file_id"])
            .join(existing_ids, "file_id", "left_anti")
        )
    file_refs = materialize(files.select("version_id", "file_id"))
    canonical_refs = file_refs.groupBy("file_id").agg(
        F.min("version_id").alias("version_id")
    )
    redundant_refs = materialize(
        file_refs.join(
            canonical_refs.join(existing_ids, "file_id", "left_anti"),
            "version_id",
            "left_anti",
        )
    )
    return KeyPrefilter(redundant_refs, "version_id").without(files).drop("version_id")


def _drop_orphaned_files(
    tables: Tables, stale_versions: list[DataFrame], new_records: list[DataFrame]
) -> DataFrame:
    """Return the stored files, excluding those referenced only by `stale_versions` (overwritten or deleted)."""
    contents = tables.files.all_contents.select(*_CONTENT_COLUMNS)
    if not stale_versions:
        return contents
    stale_keys = union_all(df.select("version_id") for df in stale_versions)
    remaining_versions = [
        tables.versions.join(stale_keys, "version_id", "left_anti"),
        *new_records,
    ]
    candidate_ids = tables.versions.join(stale_keys, "version_id", "left_semi").select(
        "file_id"
    )
    orphaned_ids = candidate_ids.join(
        union_all(df.select("file_id") for df in remaining_versions),
        "file_id",
        "left_anti",
    )
    return KeyPrefilter(materialize(orphaned_ids), "file_id").without(contents)
