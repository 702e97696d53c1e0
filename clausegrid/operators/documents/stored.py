"""Access the files of document versions while shuffling as little binary content as possible."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName
from clausegrid.operators.common.parallelism import repartition_if_small
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.sieve import KeyPrefilter, should_prefilter
from clausegrid.operators.documents.versions import VERSION_KEY
from clausegrid.sources.scratch import materialize

# A file consists of its binary content and, for a PDF, the extracted page items and bookmarks.
FILE_COLUMNS = ("content", "page_items", "bookmarks")


def file_digest() -> Column:
    """Return a SHA-256 digest that is equal for two rows if and only if their FILE_COLUMNS are."""
    return F.sha2(
        F.to_json(F.struct(F.sha2("content", 256).alias("content"), *FILE_COLUMNS[1:])),
        256,
    )


def with_file_metadata(df: DataFrame, file_id: Column) -> DataFrame:
    """Add `file_id`, `digest` and the size `file_bytes` (null if the content is missing) to rows with FILE_COLUMNS."""
    size = F.length("content").cast("long")
    return df.withColumns(
        {"file_id": file_id, "digest": file_digest(), "file_bytes": size}
    )


@dataclass(frozen=True)
class StoredFiles:
    """Versions, their files and an optional `texts` table that caches the extracted text.

    Versions either store their FILE_COLUMNS inline or reference a row of `contents` by `file_id`, which any number
    of versions may share. `StoredFiles(versions)` therefore works for any plain versions table.
    """

    versions: DataFrame
    contents: DataFrame | None = None
    texts: DataFrame | None = None

    @property
    def all_contents(self) -> DataFrame:
        """All files with their metadata. An inline file uses its `version_id` as its `file_id`."""
        return (
            with_file_metadata(self.versions, F.col("version_id"))
            if self.contents is None
            else self.contents
        )

    @property
    def described(self) -> DataFrame:
        """The versions with file metadata but without FILE_COLUMNS."""
        return self._with_contents().drop(*FILE_COLUMNS)

    @property
    def whole(self) -> DataFrame:
        """The versions with their files inline. This may shuffle all file content, so it is meant for exports."""
        return self._with_contents().drop("file_id", "digest", "file_bytes")

    def of(self, requested: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Inner-join file columns to the requested rows on `version_id` and, if present, `document_id`."""
        join_keys = [name for name in VERSION_KEY if name in requested.columns]
        if self.contents is None:
            versions = self.versions
            if should_prefilter(versions):
                requested = materialize(requested)
                versions = KeyPrefilter(requested, "version_id").candidates(versions)
            return (
                StoredFiles(versions)
                .all_contents.select(*join_keys, *columns)
                .join(requested, join_keys)
            )
        # Materializing gives Spark size statistics, so it can broadcast the requested rows if they are small.
        file_refs = materialize(
            requested.join(
                self.versions.selectExpr(*join_keys, "file_id AS _file"), join_keys
            )
        )
        files = self.contents.select(F.col("file_id").alias("_file"), *columns)
        # Otherwise the files are shuffled, but the prefilter first drops almost all that were not requested.
        return (
            KeyPrefilter(file_refs, "_file")
            .candidates(files)
            .join(file_refs, "_file")
            .drop("_file")
        )

    def reduced(self, condition: Column | str = "true", **columns: Column) -> DataFrame:
        """Return `version_id` and columns computed from the file for each version that matches `condition`.

        The columns are computed before the join, once per shared file, so only the results are joined to the versions.
        """
        if self.contents is None:
            return with_columns_computed_once(
                repartition_if_small(self.versions.filter(condition)), **columns
            ).select("version_id", *columns)
        results = with_columns_computed_once(
            repartition_if_small(self.contents), **columns
        ).select("file_id", *columns)
        return (
            self.versions.filter(condition)
            .join(results, "file_id")
            .select("version_id", *columns)
        )

    def _with_contents(self) -> DataFrame:
        return (
            self.all_contents
            if self.contents is None
            else self.versions.join(self.contents, "file_id")
        )
