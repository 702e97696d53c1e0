"""Create reviews, from scratch or from templates, and update or clear their grids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.columns import (
    deduplicate_columns,
    sort_columns,
    parse_columns_config,
)
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_string, json_strings
from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.logic import first_matching_condition
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.catalog.workflows import with_workflow_permissions
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    last_per_key,
    union_all,
    with_match_flag,
)
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.operators.reviews.grid import (
    GRID_ROW_KEY,
    POSITION_KEY,
    get_latest_cells,
)


def build_requested_reviews(
    log: DataFrame, documents: DataFrame, rights: AccessControl
) -> DataFrame:
    """Build a review row for each create request, with its outcome: denied or created."""
    requests = _parse_document_list_requests(
        log, "create_review", "project_id"
    ).withColumns(
        {
            "title": json_string("body", "title"),
            "columns_config": parse_columns_config("body"),
        }
    )
    outcome = first_matching_condition(
        denied=F.expr("project_id IS NOT NULL AND NOT is_member"), otherwise="created"
    )
    validated = rights.mark_members(requests.drop("body")).withColumn(
        "outcome", outcome
    )
    return _build_review_rows(
        validated, rights.readable_documents(_explode_document_ids(requests), documents)
    )


def build_reviews_from_templates(
    log: DataFrame, workflows: DataFrame, documents: DataFrame, rights: AccessControl
) -> DataFrame:
    """Build a review row for each request to apply a template, with its outcome: denied, not_tabular or created."""
    requests = _parse_document_list_requests(log, "apply_workflow", "workflow_id").drop(
        "body"
    )
    templates = workflows.select(
        "workflow_id", "title", "type", "practice", "columns_config"
    )
    outcome = first_matching_condition(
        denied=~F.col("can_use"),
        not_tabular=F.col("type") != "tabular",
        otherwise="created",
    )
    enriched = with_workflow_permissions(requests, workflows, rights.profiles).join(
        templates, "workflow_id", "left"
    )
    allowed_documents = rights.readable_documents(
        _explode_document_ids(requests), documents
    )
    return _build_review_rows(
        enriched.withColumn("outcome", outcome), allowed_documents
    )


def summarize_new_reviews(new_reviews: DataFrame) -> DataFrame:
    """Return the review title, column indexes and counts per request. These are null if no review was created."""
    document_count = F.size("document_ids").cast("bigint")
    fields = {
        "title": F.col("title"),
        "column_indexes": sort_columns("columns_config")["index"],
        "document_count": document_count,
        "cell_count": document_count * F.size("columns_config"),
    }
    summary_columns = (
        F.when(F.col("outcome") == "created", value).alias(name)
        for name, value in fields.items()
    )
    return new_reviews.select("request_id", "outcome", *summary_columns)


def build_pending_cells(new_reviews: DataFrame) -> DataFrame:
    """Build a pending cell, with its `column_name`, for each document and column of the new reviews."""
    columns = new_reviews.select(
        *REQUEST_ORDER, "review_id", F.inline("columns_config")
    )
    rows = new_reviews.select(
        "review_id", F.explode("document_ids").alias("document_id")
    )
    positions = rows.join(columns, "review_id").selectExpr(
        "request_id",
        *GRID_ROW_KEY,
        "index AS column_index",
        "name AS column_name",
        "ts AS created_at",
    )
    return positions.withColumns(
        {"cell_id": stable_id("cell", *POSITION_KEY), "status": F.lit("pending")}
    )


def validate_review_updates(
    log: DataFrame, reviews: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return each update's document and column lists and its outcome: denied, nothing_supplied or accepted."""
    requests = _parse_document_list_requests(log, "update_review", "review_id")
    updates = requests.withColumn("columns_config", parse_columns_config("body")).drop(
        "body"
    )
    outcome = first_matching_condition(
        denied=~F.col("is_reader"),
        nothing_supplied=F.expr("document_ids IS NULL AND columns_config IS NULL"),
        otherwise="accepted",
    )
    return (
        rights.mark_review_readers(updates, reviews)
        .withColumn("outcome", outcome)
        .drop("is_reader")
    )


def build_target_grids(
    updates: DataFrame,
    reviews: DataFrame,
    cells: DataFrame,
    documents: DataFrame,
    rights: AccessControl,
) -> DataFrame:
    """Return the latest accepted update per review, with its full column list and allowed documents.

    A requested document is allowed if it already has cells in the review or the user can read it. `document_ids`
    stays null if the update supplied no list.
    """
    latest = last_per_key(
        updates.filter("outcome = 'accepted'"), ["review_id"], REQUEST_ORDER
    )
    requested = with_match_flag(
        _explode_document_ids(latest, "review_id"),
        cells.select(*GRID_ROW_KEY).distinct(),
        "has_cells",
    )
    allowed_documents = rights.mark_document_readers(requested, documents).filter(
        "has_cells OR is_reader"
    )
    stored = reviews.selectExpr(
        "review_id", "columns_config AS stored_columns", "document_ids AS stored_ids"
    )
    target_columns = {
        "document_ids": F.when(F.isnotnull("document_ids"), F.col("admitted")),
        "columns_config": F.coalesce("columns_config", "stored_columns"),
    }
    return (
        _with_allowed_documents(latest, allowed_documents)
        .join(stored, "review_id")
        .withColumns(target_columns)
    )


def apply_review_updates(reviews: DataFrame, grids: DataFrame) -> DataFrame:
    changes = grids.selectExpr(
        "review_id",
        "columns_config",
        "coalesce(document_ids, stored_ids) AS document_ids",
        "ts AS updated_at",
    )
    return get_updated_rows(reviews, changes, ["review_id"])


def diff_grids(grids: DataFrame, cells: DataFrame) -> DataFrame:
    """Label each position of an updated review as removed, added or kept. Cells of dropped columns are kept."""
    latest_cells = get_latest_cells(
        cells.join(grids.select("review_id"), "review_id", "left_semi"), "status"
    )
    reviews_without_list = grids.filter(F.isnull("document_ids")).select("review_id")
    rows = grids.select(
        "review_id", F.explode("document_ids").alias("document_id")
    ).unionByName(
        cells.join(reviews_without_list, "review_id", "left_semi")
        .select(*GRID_ROW_KEY)
        .distinct()
    )
    indexes = F.explode(deduplicate_columns("columns_config")["index"]).alias(
        "column_index"
    )
    target = rows.join(
        grids.select("review_id", F.col("ts").alias("created_at"), indexes), "review_id"
    )
    return with_match_flag(
        latest_cells.drop("created_at").join(target, POSITION_KEY, "full"),
        rows,
        "stays",
    ).select(
        *POSITION_KEY,
        first_matching_condition(
            removed=~F.col("stays"), added=F.isnull("status"), otherwise="kept"
        ).alias("change"),
        F.expr("IF(stays, coalesce(status, 'pending'), NULL) AS status"),
        "created_at",
    )


def apply_grid_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the deletes and inserts in `changes` and return the full cell table."""
    retained = cells.join(
        changes.filter("change = 'removed'").select(*POSITION_KEY),
        POSITION_KEY,
        "left_anti",
    )
    added = (
        changes.filter("change = 'added'")
        .drop("change")
        .withColumn("cell_id", stable_id("cell", *POSITION_KEY))
    )
    return union_all([retained, added])


def validate_clear_requests(
    log: DataFrame, reviews: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return each request to clear cells with its outcome: denied or cleared."""
    requests = _parse_document_list_requests(log, "clear_cells", "review_id").drop(
        "body"
    )
    outcome = first_matching_condition(cleared=F.col("is_reader"), otherwise="denied")
    return rights.mark_review_readers(requests, reviews).withColumn("outcome", outcome)


def apply_clear_requests(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all cells, resetting those flagged `cleared` to pending status and null content."""
    rows = (
        _explode_document_ids(requests.filter("outcome = 'cleared'"), "review_id")
        .select(*GRID_ROW_KEY)
        .distinct()
    )
    return with_match_flag(cells, rows, "cleared").withColumns(
        {
            "status": F.expr("IF(cleared, 'pending', status)"),
            "content": F.expr("IF(cleared, NULL, content)"),
        }
    )


def _parse_document_list_requests(
    log: DataFrame, action: str, target: str
) -> DataFrame:
    document_ids = F.array_distinct(json_strings("body", "document_ids")).alias(
        "document_ids"
    )
    return parse_requests(log, action, target=target).select(
        *REQUEST_ORDER, "user_id", target, "body", document_ids
    )


def _explode_document_ids(requests: DataFrame, *extra_columns: str) -> DataFrame:
    entries = F.posexplode("document_ids").alias("list_position", "document_id")
    return requests.select("request_id", "user_id", *extra_columns, entries)


def _with_allowed_documents(requests: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add each request's allowed document IDs as `admitted`. The array is bounded by the size of the request."""
    id_lists = allowed.groupBy("request_id").agg(
        collect_in_order("document_id", "list_position").alias("admitted")
    )
    return requests.join(id_lists, "request_id", "left").withColumn(
        "admitted", F.coalesce("admitted", F.array())
    )


def _build_review_rows(requests: DataFrame, allowed_documents: DataFrame) -> DataFrame:
    review_fields = {
        "review_id": stable_id("review", "request_id"),
        "columns_config": deduplicate_columns("columns_config"),
        "document_ids": F.col("admitted"),
        "shared_with": F.array().cast("array<string>"),
        "created_at": F.col("ts"),
        "updated_at": F.col("ts"),
    }
    return (
        _with_allowed_documents(requests, allowed_documents)
        .withColumns(review_fields)
        .drop("admitted")
    )
