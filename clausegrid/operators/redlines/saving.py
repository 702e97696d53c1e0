"""Save planned edits as tracked changes in a new version and as pending rows in the edit table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import storage_key
from clausegrid.functions.ids import stable_id
from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.text import joined
from clausegrid.operators.common.keyed import get_updated_rows
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.documents.versions import (
    as_new_versions,
    with_last_version_number,
)
from clausegrid.operators.redlines.pieces import split_edited_runs
from clausegrid.sources.word.rewriting import write_pieces

DEFAULT_AUTHOR = "Assistant"


def build_next_versions(
    applied_edits: DataFrame, documents: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build one new version record per edited document, with the latest display name and no file content."""
    batches = applied_edits.groupBy("document_id").agg(
        F.count("*").cast("int").alias("applied"),
        F.max("ts").alias("ts"),
        F.min("request_id").alias("request_id"),
    )
    latest_display_name = F.max_by(
        "display_name", F.struct("created_at", "version_id")
    ).alias("last_name")
    with_display_name = batches.join(
        versions.groupBy("document_id").agg(latest_display_name), "document_id"
    )
    with_owner = with_display_name.join(
        documents.select("document_id", "user_id", "filename"), "document_id"
    )
    version_metadata = with_last_version_number(with_owner, versions).withColumns(
        {
            "version_id": stable_id("redlined version", "request_id"),
            "version_number": F.col("last_number") + 1,
            "display_name": F.coalesce("last_name", "filename"),
            "source": F.lit("assistant_edit"),
        }
    )
    return as_new_versions(
        version_metadata,
        storage_key("documents", joined("edits/", F.col("version_id")), F.lit(".docx")),
    )


def build_file_rewrites(applied_edits: DataFrame, views: DataFrame) -> DataFrame:
    """Return (document_id, pieces), the replacements for the runs affected by applied edits, in reading order."""
    piece = F.expr(
        """struct(para_idx, IF(detached, NULL, child_idx) AS child_idx, IF(detached, NULL, run_idx) AS run_idx,
                  kind, w_id, text)"""
    )
    pieces_by_document = (
        split_edited_runs(applied_edits, views)
        .filter("rebuilt OR detached")
        .groupBy("document_id")
    )
    return pieces_by_document.agg(
        collect_in_order(piece, "para_idx", "run_idx", "piece_idx").alias("pieces")
    )


def with_redlined_files(
    new_versions: DataFrame, rewrites: DataFrame, files: DataFrame, author: str
) -> DataFrame:
    """Add each version's `content`, with the rewrites applied as tracked changes, and its `new_text`.

    Versions whose file cannot be rewritten are dropped.
    """
    rewrite_tasks = new_versions.join(rewrites.hint("merge"), "document_id", "left")
    revision_timestamp = F.date_format(
        F.convert_timezone(None, F.lit("UTC"), "ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    rewritten_files = with_columns_computed_once(
        repartition_by_key(files, "document_id").join(
            rewrite_tasks.hint("merge"), "document_id"
        ),
        file=write_pieces(
            "content",
            F.coalesce("pieces", F.array()),
            F.lit(author),
            revision_timestamp,
        ),
    )
    redlined_versions = rewritten_files.selectExpr(
        *new_versions.columns, "file.content", "file.text AS new_text"
    )
    return redlined_versions.filter(F.isnotnull("content"))


def update_current_versions(documents: DataFrame, new_versions: DataFrame) -> DataFrame:
    document_updates = new_versions.select(
        "document_id", "current_version_id", "updated_at"
    )
    return get_updated_rows(documents, document_updates, ["document_id"])


def build_edit_records(planned_edits: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Build a pending record for each planned edit. Applied edits whose file was not written become write_failed."""
    return planned_edits.join(
        new_versions.select("document_id", "version_id"), "document_id", "left"
    ).withColumns(
        {
            "outcome": F.expr(
                "IF(outcome = 'applied' AND version_id IS NULL, 'write_failed', outcome)"
            ),
            "edit_id": stable_id("edit", "request_id", "edit_no"),
            "change_id": F.concat_ws("-", "request_id", "edit_no"),
            "status": F.lit("pending"),
            "created_at": F.col("ts"),
        }
    )


def get_edit_request_outcomes(edits: DataFrame) -> DataFrame:
    """Return (request_id, outcome): applied if any of the request's edits was applied, otherwise refused."""
    return edits.groupBy("request_id").agg(
        F.expr("IF(bool_or(outcome = 'applied'), 'applied', 'refused') AS outcome")
    )
