"""Document replication and assignment to projects.

A copy references its source's file, so no file content is read. `versions` arguments come from `StoredFiles.described`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import build_copy_name, storage_key
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_number, json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import joined
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    first_per_key,
    prepare_for_skew_join,
    union_all,
)
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.operators.documents.versions import (
    as_new_documents,
    as_new_versions,
    get_current_versions,
)

MAX_COPIES = 20


def validate_replications(
    request_log: DataFrame,
    documents: DataFrame,
    versions: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each replication request with its number of `copies` and outcome: denied, not_ready, no_file or copied."""
    clamped_count = F.least(
        F.greatest(json_number("body", "count"), F.lit(1)), F.lit(MAX_COPIES)
    )
    requests = parse_requests(
        request_log, "replicate_document", target="document_id"
    ).select(
        *REQUEST_ORDER,
        "user_id",
        "document_id",
        clamped_count.cast("int").alias("copies"),
        json_string("body", "new_filename").alias("new_filename"),
    )
    source_versions = get_current_versions(
        documents, versions.filter(F.isnotnull("file_bytes"))
    )
    source_documents = documents.select(
        "document_id", "project_id", "filename", "file_type", "status"
    ).join(
        source_versions.selectExpr("document_id", "version_id AS source_version_id"),
        "document_id",
        "left",
    )
    outcome = first_matching_condition(
        denied=~F.col("is_member"),
        not_ready=F.col("status") != "ready",
        no_file=F.isnull("source_version_id"),
        otherwise="copied",
    )
    enriched = requests.join(
        prepare_for_skew_join(source_documents), "document_id", "left"
    )
    return access_control.mark_members(enriched).withColumn("outcome", outcome)


def build_replicas(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Build a new document and its first version for each copy, owned by the requester."""
    copies = (
        _with_source_file(requests.filter("outcome = 'copied'"), versions)
        .withColumn("copy_number", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumns(
            {
                "document_id": stable_id("replica", "request_id", "copy_number"),
                "filename": build_copy_name(
                    *map(F.col, ("filename", "new_filename", "copy_number", "copies"))
                ),
            }
        )
    )
    new_documents = as_new_documents(copies, size="file_bytes")
    new_versions = as_new_versions(
        new_documents, storage_key("documents", "source", "source_path")
    )
    return _with_rendition(new_versions, may_be_own_file=False)


def validate_assignments(
    request_log: DataFrame,
    documents: DataFrame,
    versions: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each request with its outcome (denied, moved, unchanged, failed or copied) and, if copied, source version.

    Requests apply in order, but only a standalone document can change project, and only on its first authorized
    request. That request therefore determines the document's project for all later requests.
    """
    requests = parse_requests(
        request_log, "assign_document", target="document_id"
    ).select(
        *REQUEST_ORDER,
        "user_id",
        "document_id",
        json_string("body", "project_id").alias("project_id"),
    )
    ownership = documents.selectExpr(
        "document_id", "user_id AS owner", "project_id AS home"
    )
    enriched = access_control.mark_members(
        requests.join(ownership, "document_id", "left")
    )
    enriched = enriched.withColumn("allowed", F.expr("is_member AND owner <=> user_id"))
    move_candidates = enriched.filter("allowed AND home IS NULL").select(
        "document_id", "project_id", *REQUEST_ORDER
    )
    first_moves = first_per_key(
        move_candidates, ["document_id"], REQUEST_ORDER
    ).selectExpr("document_id", "request_id AS moved_by", "project_id AS moved_to")
    current_versions = get_current_versions(documents, versions, "filename").selectExpr(
        "document_id",
        "file_bytes IS NULL AS is_lost",
        """named_struct('source_version_id', version_id, 'version_number', coalesce(version_number, 1),
                        'source', source, 'display_name', coalesce(display_name, filename)) AS start""",
    )
    outcome = first_matching_condition(
        denied=~F.col("allowed"),
        moved=F.expr("request_id = moved_by"),
        unchanged=F.expr("project_id = coalesce(home, moved_to)"),
        failed=F.col("is_lost"),
        otherwise="copied",
    )
    return (
        enriched.join(
            prepare_for_skew_join(
                first_moves.join(current_versions, "document_id", "full")
            ),
            "document_id",
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn("start", F.expr("IF(outcome = 'copied', start, NULL)"))
        .select(*requests.columns, "outcome", "start.*")
    )


def apply_assignments(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the document rows to upsert: moved documents and new copies."""
    changes = assignments.selectExpr(
        "document_id",
        "project_id",
        "ts AS updated_at",
        "request_id",
        "outcome",
        "source_version_id",
    )
    updated = get_updated_rows(documents, changes, ["document_id"])
    copies = _with_assigned_copy_ids(updated.filter("outcome = 'copied'")).withColumns(
        {
            "folder_id": F.lit(None),
            "current_version_id": F.when(
                F.isnotnull("source_version_id"), F.col("version_id")
            ),
            "created_at": F.col("updated_at"),
        }
    )
    return union_all([updated.filter("outcome = 'moved'"), copies]).select(
        *documents.columns
    )


def build_assigned_versions(versions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build one version for each assigned copy, with its own storage path."""
    copies = _with_assigned_copy_ids(_with_source_file(assignments, versions))
    new_versions = as_new_versions(
        copies, storage_key("documents", "source", "source_path")
    )
    return _with_rendition(new_versions, may_be_own_file=True)


def renditions_to_copy(new_versions: DataFrame) -> DataFrame:
    """Return (source_path, destination_path) for each rendition to copy. The tables do not store rendition content."""
    to_copy = new_versions.filter("rendition = 'copy'")
    return to_copy.selectExpr(
        "source_rendition AS source_path", "pdf_storage_path AS destination_path"
    )


def build_rendition_report(
    new_versions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Report how each copy gets its rendition. Copies of documents without a current version have no rendition."""
    without_version = _with_assigned_copy_ids(
        assignments.filter("outcome = 'copied' AND source_version_id IS NULL")
    )
    return union_all(
        [new_versions, without_version.select("request_id", "document_id")]
    ).selectExpr(
        "request_id",
        "coalesce(copy_number, 1) AS copy_number",
        "coalesce(rendition, 'none') AS rendition",
        "source_rendition AS source_path",
        "document_id",
        "pdf_storage_path",
    )


def _with_rendition(new_versions: DataFrame, may_be_own_file: bool) -> DataFrame:
    """Add `rendition` (none, same_file or copy) and a `pdf_storage_path` unique to the version."""
    rendition = first_matching_condition(
        none=F.isnull("source_rendition"),
        same_file=F.expr("source_rendition = source_path") & may_be_own_file,
        otherwise="copy",
    )
    converted_path = joined(
        "converted-pdfs/", F.col("user_id"), "/", F.col("document_id"), ".pdf"
    )
    pdf_path = F.when(rendition == "copy", converted_path).when(
        rendition == "same_file", F.col("storage_path")
    )
    return new_versions.withColumns(
        {"rendition": rendition, "pdf_storage_path": pdf_path}
    )


def _with_assigned_copy_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "document_id": stable_id("assigned copy", "request_id"),
            "version_id": stable_id("assigned version", "request_id"),
        }
    )


def _with_source_file(df: DataFrame, versions: DataFrame) -> DataFrame:
    source_files = versions.selectExpr(
        "version_id AS source_version_id",
        "storage_path AS source_path",
        "nullif(pdf_storage_path, '') AS source_rendition",
        "file_id",
        "file_bytes",
    )
    return source_files.join(df, "source_version_id")
