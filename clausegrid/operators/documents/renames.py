"""Document and version renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.filenames import (
    short_extension,
    normalize_name,
    ensure_extension,
)
from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.hot_groups import with_forward_fill
from clausegrid.operators.common.keyed import get_updated_rows, last_per_key
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.operators.documents.versions import VERSION_KEY
from clausegrid.sources.scratch import materialize

_RENAME_COLUMNS = (*REQUEST_ORDER, "action", *VERSION_KEY, "outcome", "new_name")


def validate_renames(
    request_log: DataFrame,
    documents: DataFrame,
    versions: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each rename request with its target document and version, its outcome and, if renamed, the `new_name`."""
    return _validate_document_renames(
        request_log, documents, access_control
    ).unionByName(
        _validate_version_renames(request_log, documents, versions, access_control)
    )


def apply_document_renames(documents: DataFrame, renames: DataFrame) -> DataFrame:
    accepted = renames.filter("action = 'rename_document' AND outcome = 'renamed'")
    changes = last_per_key(accepted, ["document_id"], REQUEST_ORDER).selectExpr(
        "document_id", "new_name AS filename", "ts AS updated_at"
    )
    return get_updated_rows(documents, changes, ["document_id"])


def apply_version_renames(versions: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the version rows with an updated display name. Renaming a document also renames its current version."""
    latest_renames = last_per_key(
        renames.filter("outcome IN ('renamed', 'cleared')"), VERSION_KEY, REQUEST_ORDER
    )
    return get_updated_rows(
        versions,
        latest_renames.selectExpr(*VERSION_KEY, "new_name AS display_name"),
        VERSION_KEY,
    )


def _parse_rename_requests(
    request_log: DataFrame, action: str, target_col: str, name_field: str
) -> DataFrame:
    name = normalize_name(json_string("body", name_field)).alias("name")
    return parse_requests(request_log, action, target=target_col).select(
        *REQUEST_ORDER, "action", "user_id", target_col, name
    )


def _validate_document_renames(
    request_log: DataFrame, documents: DataFrame, access_control: AccessControl
) -> DataFrame:
    """Validate document rename requests and resolve the new filenames.

    A name without an extension inherits the last one supplied by an accepted rename, falling back to the stored one.
    """
    existing_documents = documents.selectExpr(
        "document_id", "project_id", "filename", "current_version_id AS version_id"
    )
    requests = _parse_rename_requests(
        request_log, "rename_document", "document_id", "filename"
    ).join(existing_documents, "document_id", "left")
    outcome = first_matching_condition(
        denied=~F.col("is_member"), blank=F.isnull("name"), otherwise="renamed"
    )
    validated = materialize(
        access_control.mark_members(requests).withColumn("outcome", outcome)
    )
    is_renamed = F.col("outcome") == "renamed"
    forward_filled = with_forward_fill(
        validated,
        "extension",
        F.when(is_renamed, short_extension("name")),
        ["document_id"],
        REQUEST_ORDER,
    )
    new_name = ensure_extension(
        "name", F.coalesce("extension", short_extension("filename"))
    )
    return forward_filled.withColumn("new_name", F.when(is_renamed, new_name)).select(
        *_RENAME_COLUMNS
    )


def _validate_version_renames(
    request_log: DataFrame,
    documents: DataFrame,
    versions: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    requests = _parse_rename_requests(
        request_log, "rename_version", "version_id", "display_name"
    )
    enriched = access_control.mark_document_readers(
        requests.join(versions.select(*VERSION_KEY), "version_id", "left"), documents
    )
    result_cols = {
        "outcome": first_matching_condition(
            denied=~F.col("is_reader"), cleared=F.isnull("name"), otherwise="renamed"
        ),
        "new_name": F.when(F.col("is_reader"), F.col("name")),
    }
    return enriched.withColumns(result_cols).select(*_RENAME_COLUMNS)
