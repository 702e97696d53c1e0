"""Resolve current document versions, build version history and register new files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import storage_key
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import null_if_empty
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.requests import parse_requests

VERSION_KEY = ["document_id", "version_id"]
# Only versions from these sources determine the next version number.
NUMBERED_SOURCES = ("upload", "user_upload", "assistant_edit")


def get_current_version_ids(documents: DataFrame, *columns: str) -> DataFrame:
    """Return (document_id, version_id) for each document's current version, with the given document columns."""
    return documents.selectExpr(
        "document_id", "current_version_id AS version_id", *columns
    )


def get_current_versions(
    documents: DataFrame, versions: DataFrame, *document_columns: str
) -> DataFrame:
    """Return each document's current version, provided the version belongs to that document."""
    return versions.join(
        get_current_version_ids(documents, *document_columns), VERSION_KEY
    )


def with_last_version_number(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `last_number`, the document's highest version number from NUMBERED_SOURCES, defaulting to 1."""
    numbered = versions.filter(F.col("source").isin(*NUMBERED_SOURCES))
    max_numbers = numbered.groupBy("document_id").agg(
        F.max("version_number").alias("last_number")
    )
    return df.join(prepare_for_skew_join(max_numbers), "document_id", "left").fillna(
        1, ["last_number"]
    )


def as_new_versions(files: DataFrame, storage_path: Column) -> DataFrame:
    """Add storage paths, `current_version_id` and timestamps to (version_id, ts, content, ...) rows."""
    return files.withColumn("storage_path", storage_path).withColumns(
        {
            "pdf_storage_path": F.when(
                F.col("storage_path").endswith(".pdf"), F.col("storage_path")
            ),
            "current_version_id": F.col("version_id"),
            "created_at": F.col("ts"),
            "updated_at": F.col("ts"),
        }
    )


def as_new_documents(
    files: DataFrame, source: str = "upload", size: str = "length(content)"
) -> DataFrame:
    """Convert (document_id, user_id, filename, ts, content, ...) rows to documents at version 1 with status ready.

    Each resulting row has the columns of both the document and its version.
    """
    first_versions = files.withColumns(
        {
            "version_id": stable_id("first version", "document_id"),
            "version_number": F.lit(1),
            "source": F.lit(source),
            "display_name": F.col("filename"),
            "size_bytes": F.expr(size).cast("bigint"),
            "status": F.lit("ready"),
        }
    )
    storage_path = (
        storage_key("generated", "generated")
        if source == "generated"
        else storage_key("documents", "source")
    )
    return as_new_versions(first_versions, storage_path)


def build_version_history(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Rank each document's versions by creation time, since version numbers may be null or duplicated."""
    edits_by_document = versions.filter("source = 'assistant_edit'").groupBy(
        "document_id"
    )
    document_state = documents.select("document_id", "current_version_id").join(
        edits_by_document.agg(F.max("version_number").alias("latest_edit_number")),
        "document_id",
        "left",
    )
    version_metadata = versions.select(*VERSION_KEY, "version_number", "created_at")
    ranked = with_row_number(
        version_metadata, "history_rank", ["document_id"], ["created_at", "version_id"]
    )
    return ranked.join(prepare_for_skew_join(document_state), "document_id").selectExpr(
        "version_id",
        "document_id",
        "history_rank",
        "version_number",
        "version_id <=> current_version_id AS is_current",
        "latest_edit_number",
    )


def resolve_open_requests(
    log: DataFrame,
    documents: DataFrame,
    versions: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Resolve each open_document request to a file.

    An invalid pinned version results in no_file; it never falls back to the current version.
    """
    requests = parse_requests(log, "open_document", target="document_id").select(
        "request_id",
        "user_id",
        "document_id",
        null_if_empty(json_string("body", "version_id")).alias("pin"),
    )
    requested_versions = (
        access_control.mark_document_readers(requests, documents)
        .join(
            documents.select("document_id", "current_version_id", "file_type"),
            "document_id",
            "left",
        )
        .withColumn(
            "version_id",
            F.when(F.col("is_reader"), F.coalesce("pin", "current_version_id")),
        )
    )
    outcome = first_matching_condition(
        denied=~F.col("is_reader"),
        no_file=F.isnull("storage_path"),
        pinned=F.isnotnull("pin"),
        otherwise="current",
    )
    pdf_path = F.when(
        F.col("file_type").isin("docx", "doc"), null_if_empty("pdf_storage_path")
    )
    return requested_versions.join(
        versions.filter("storage_path <> ''"), VERSION_KEY, "left"
    ).select(
        "request_id",
        outcome.alias("outcome"),
        F.when(F.isnotnull("storage_path"), F.col("version_id")).alias("version_id"),
        "version_number",
        F.coalesce(pdf_path, "storage_path").alias("display_path"),
    )
