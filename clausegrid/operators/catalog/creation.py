"""Validation of requests to create projects, folders and workflow templates.

Each function maps a request to the row it would insert, with an `outcome` of "created" if the request is accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.columns import parse_columns_config
from clausegrid.functions.emails import clean_emails
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_string, json_strings
from clausegrid.functions.logic import first_matching_condition, holds
from clausegrid.functions.text import trim_to_null, null_if_empty
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.catalog.sharing import flag_self_shares
from clausegrid.operators.common.keyed import with_match_flag
from clausegrid.operators.common.requests import parse_requests
from clausegrid.sources.schemas import SHARES, WORKFLOW_TYPES


def validate_project_creations(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check that new projects have a name and are not shared with their owner. Rejections: denied, blank, self_share."""
    requests = _parse_create_requests(
        log,
        "project",
        name=trim_to_null(json_string("body", "name")),
        cm_number=json_string("body", "cm_number"),
        shared_with=F.coalesce(
            clean_emails(json_strings("body", "shared_with")), F.array()
        ),
        updated_at=F.col("ts"),
    )
    flagged = flag_self_shares(requests, "shared_with", profiles)
    return _with_outcome(
        flagged,
        denied=F.isnull("user_id"),
        blank=F.isnull("name"),
        self_share=F.col("self_share"),
    )


def validate_folder_creations(
    log: DataFrame, folders: DataFrame, access: AccessControl
) -> DataFrame:
    """Allow members to add folders under a project's root or existing folders. Rejections: blank, denied, no_parent."""
    requests = _parse_create_requests(
        log,
        "folder",
        project_id=F.col("target_id"),
        name=trim_to_null(json_string("body", "name")),
        parent_folder_id=null_if_empty(json_string("body", "parent_folder_id")),
    )
    parents = folders.selectExpr("project_id", "folder_id AS parent_folder_id")
    flagged = with_match_flag(access.mark_members(requests), parents, "has_parent")
    no_parent = F.expr("parent_folder_id IS NOT NULL AND NOT has_parent")
    return _with_outcome(
        flagged, blank=F.isnull("name"), denied=~F.col("is_member"), no_parent=no_parent
    )


def validate_workflow_creations(log: DataFrame) -> DataFrame:
    """Check that new templates, which start unshared, have a title and type. Rejections: denied, blank, unknown_type."""
    requests = _parse_create_requests(
        log,
        "workflow",
        title=trim_to_null(json_string("body", "title")),
        **{
            field: json_string("body", field)
            for field in ("type", "prompt_md", "practice")
        },
        columns_config=parse_columns_config("body"),
        is_system=F.lit(False),
        shares=F.array().cast(SHARES),
    )
    unknown_type = ~holds(F.col("type").isin(*WORKFLOW_TYPES))
    return _with_outcome(
        requests,
        denied=F.isnull("user_id"),
        blank=F.isnull("title"),
        unknown_type=unknown_type,
    )


def _parse_create_requests(log: DataFrame, kind: str, **fields: Column) -> DataFrame:
    fields |= {f"{kind}_id": stable_id(kind, "request_id"), "created_at": F.col("ts")}
    return (
        parse_requests(log, f"create_{kind}")
        .withColumns(fields)
        .select("request_id", "user_id", *fields)
    )


def _with_outcome(requests: DataFrame, **rejections: Column) -> DataFrame:
    return requests.withColumn(
        "outcome", first_matching_condition(**rejections, otherwise="created")
    )
