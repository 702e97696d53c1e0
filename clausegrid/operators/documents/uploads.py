"""Validate uploaded files and ingest them as new documents or new versions.

Validation uses metadata only. The binary content is joined to the accepted uploads afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import (
    file_suffix,
    short_extension,
    storage_key,
    normalize_name,
    ensure_extension,
)
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import joined, null_if_empty
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.hot_groups import with_forward_fill, with_row_number
from clausegrid.operators.common.keyed import get_updated_rows, prepare_for_skew_join
from clausegrid.operators.common.requests import (
    REQUEST_ORDER,
    last_non_null,
    parse_requests,
)
from clausegrid.operators.documents.versions import (
    as_new_versions,
    with_last_version_number,
)

MAX_UPLOAD_BYTES = 100 * 1024 * 1024
ALLOWED_FILE_TYPES = ("pdf", "docx", "doc")


def parse_upload_requests(log: DataFrame, action: str, target: str) -> DataFrame:
    """Parse upload requests, replacing the binary content with a `has_file` flag."""
    metadata = log.withColumn(
        "has_file", F.isnotnull("content") & F.isnotnull("filename")
    ).drop("content")
    return parse_requests(metadata, action, target=target)


def with_logged_content(uploads: DataFrame, log: DataFrame, action: str) -> DataFrame:
    files = (
        log.filter(F.col("action") == action)
        .select("request_id", "content")
        .dropDuplicates(["request_id"])
    )
    return files.join(uploads, "request_id")


def validate_document_uploads(
    uploads: DataFrame, access_control: AccessControl
) -> DataFrame:
    """Add `file_type` and `outcome` to uploads (user_id, project_id, filename, size_bytes, has_file).

    The file type is inferred from the filename only, so corrupt and empty files are accepted.
    """
    outcome = first_matching_condition(
        too_large=F.col("size_bytes") > MAX_UPLOAD_BYTES,
        denied=F.expr("project_id IS NOT NULL AND NOT is_member"),
        no_file=~F.col("has_file"),
        bad_type=~F.col("file_type").isin(*ALLOWED_FILE_TYPES),
        otherwise="ready",
    )
    return (
        access_control.mark_members(uploads)
        .withColumn("file_type", file_suffix("filename"))
        .withColumn("outcome", outcome)
    )


def validate_version_uploads(
    log: DataFrame, documents: DataFrame, access_control: AccessControl
) -> DataFrame:
    """Return each version upload with its outcome: too_large, no_file, denied, type_mismatch or added."""
    uploads = parse_upload_requests(log, "upload_version", "document_id").withColumns(
        {
            "suffix": null_if_empty(file_suffix("filename")),
            "chosen_name": normalize_name(json_string("body", "display_name")),
        }
    )
    document_metadata = documents.selectExpr(
        "document_id", "file_type", "filename AS stored_filename"
    )
    outcome = first_matching_condition(
        too_large=F.col("size_bytes") > MAX_UPLOAD_BYTES,
        no_file=~F.col("has_file"),
        denied=~F.col("is_reader"),
        type_mismatch=F.col("suffix") != null_if_empty("file_type"),
        otherwise="added",
    )
    enriched = access_control.mark_document_readers(
        uploads.drop("body"), documents
    ).join(document_metadata, "document_id", "left")
    return enriched.withColumn("outcome", outcome)


def build_uploaded_versions(uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Build version rows, without content, for the accepted uploads, numbered per document in request order."""
    ranked = with_row_number(
        uploads.filter("outcome = 'added'"), "arrival", ["document_id"], REQUEST_ORDER
    )
    numbered = with_last_version_number(ranked, versions).withColumns(
        {
            "version_id": stable_id("uploaded version", "request_id"),
            "version_number": F.col("last_number") + F.col("arrival"),
            "display_name": F.coalesce("chosen_name", "filename"),
            "source": F.lit("user_upload"),
        }
    )
    return as_new_versions(
        numbered, storage_key("documents", joined("versions/", F.col("version_id")))
    )


def build_version_report(uploads: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Report each upload's outcome and, if accepted, its version number, display name and whether it ends up current."""
    latest_requests = new_versions.groupBy("document_id").agg(
        last_non_null("request_id").alias("last_request")
    )
    versions = new_versions.join(
        prepare_for_skew_join(latest_requests), "document_id"
    ).selectExpr(
        "request_id",
        "version_number",
        "display_name",
        "request_id = last_request AS is_current",
    )
    return uploads.select("request_id", "outcome").join(versions, "request_id", "left")


def update_current_versions(documents: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return the documents that have new versions, updated to the latest version and the latest supplied name.

    A name without an extension uses the uploaded file's extension, falling back to the document's.
    """
    is_rename = F.isnotnull("chosen_name")
    upload_extension = F.coalesce(
        short_extension("chosen_name"), joined(".", F.col("suffix"))
    )
    forward_filled = with_forward_fill(
        new_versions,
        "extension",
        F.when(is_rename, upload_extension),
        ["document_id"],
        REQUEST_ORDER,
    )
    extension = F.coalesce("extension", short_extension("stored_filename"))
    updates = (
        forward_filled.withColumn(
            "new_name", F.when(is_rename, ensure_extension("chosen_name", extension))
        )
        .groupBy("document_id", "stored_filename")
        .agg(
            last_non_null("version_id").alias("current_version_id"),
            F.coalesce(last_non_null("new_name"), "stored_filename").alias("filename"),
            F.max("ts").alias("updated_at"),
        )
    )
    return get_updated_rows(documents, updates.drop("stored_filename"), ["document_id"])
