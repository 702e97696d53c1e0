"""Search over the items a user can access: projects and documents by name, everything else by title."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.functions.lists import build_struct
from clausegrid.functions.logic import holds
from clausegrid.functions.text import null_if_empty, empty_if_null, trim
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.catalog.workflows import list_available_workflows
from clausegrid.operators.common.keyed import semi_join, union_all
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.common.substrings import substring_join
from clausegrid.sources.scratch import materialize

TABS = {
    "reviews": ("in-project", "standalone"),
    "workflows": ("builtin", "custom", "hidden"),
}

_NOT_HIDDEN = "NOT tab <=> 'hidden'"


def parse_directory_searches(log: DataFrame) -> DataFrame:
    """Parse logged directory searches into (request_id, user_id, query, file_type)."""
    fields = (
        json_string("body", field).alias(field) for field in ("query", "file_type")
    )
    return parse_requests(log, "search_directory").select(
        "request_id", "user_id", *fields
    )


def directory_matches(
    searches: DataFrame, documents: DataFrame, access: AccessControl
) -> DataFrame:
    """Return (request_id, kind, item_id, direct) for every match of each search.

    Searches are scoped to the projects a user belongs to and their own standalone documents. Documents match by
    filename and file type. A project matches directly by name or matter number, or indirectly through a document.
    """
    searches = _normalize_query(searches).withColumnRenamed("file_type", "wanted_type")
    project_searches = searches.join(access.members.drop("is_owner"), "user_id")
    scoped_searches = (
        union_all([project_searches, searches])
        .withColumn("shelf", _search_scope_key())
        .drop("project_id", "user_id")
    )
    scoped_documents = documents.withColumn("shelf", _search_scope_key()).selectExpr(
        "shelf", "document_id", "project_id", "file_type", "lower(filename) AS name"
    )
    doc_matches = materialize(
        substring_join(scoped_documents, scoped_searches, "shelf", "document_id")
        .filter("wanted_type IS NULL OR wanted_type = file_type")
        .select("request_id", "document_id", "project_id")
    )
    direct_matches = project_searches.join(
        access.projects.select("project_id", "name", "cm_number"), "project_id"
    ).filter("contains(lower(name), query) OR contains(lower(cm_number), query)")
    project_matches = (
        union_all(
            [
                direct_matches.selectExpr("request_id", "project_id", "true AS direct"),
                doc_matches.dropna(),
            ]
        )
        .groupBy("request_id", "project_id")
        .agg(holds(F.max("direct")).alias("direct"))
    )
    return doc_matches.selectExpr(
        "request_id", "'document' AS kind", "document_id AS item_id", "true AS direct"
    ).unionByName(
        project_matches.selectExpr(
            "request_id", "'project' AS kind", "project_id AS item_id", "direct"
        )
    )


def build_searchable_items(
    reviews: DataFrame, chats: DataFrame, workflows: DataFrame, access: AccessControl
) -> DataFrame:
    """Return the reviews, chats and templates in each user's lists, with their filterable facets.

    Columns: user_id, kind, item_id, title, is_own and, where applicable, project_id, practice and type. `tab` is the
    list tab that a review or template appears under; hidden templates have their own tab.
    """
    common_cols = ("user_id", "project_id", "title")
    review_tab = "IF(project_id IS NULL, 'standalone', 'in-project') AS tab"
    items_by_kind = {
        "review": reviews.selectExpr(
            "review_id AS item_id", *common_cols, "practice", "shared_with", review_tab
        ),
        "chat": chats.selectExpr("chat_id AS item_id", *common_cols),
    }
    items = [
        access.readers(df).selectExpr(
            "* EXCEPT (route)", f"'{kind}' AS kind", "route = 'owner' AS is_own"
        )
        for kind, df in items_by_kind.items()
    ]
    available = list_available_workflows(workflows, access.profiles)
    templates = available.join(
        workflows.select("workflow_id", "title", "type"), "workflow_id"
    ).selectExpr(
        "user_id",
        "'workflow' AS kind",
        "workflow_id AS item_id",
        "title",
        "origin = 'own' AS is_own",
        "practice",
        "type",
        "CASE WHEN NOT listed THEN 'hidden' WHEN origin = 'builtin' THEN 'builtin' ELSE 'custom' END AS tab",
    )
    return union_all([*items, templates])


def title_matches(
    searches: DataFrame, items: DataFrame, facets: Mapping[str, object]
) -> DataFrame:
    """For each search, return the user's items whose title contains the query and that match the given facets.

    A facet value of None matches nulls, such as items that are not in a project.
    """
    for facet, value in facets.items():
        items = items.filter(F.col(facet).eqNullSafe(value))
    matches = _match_by_title(items.filter(_NOT_HIDDEN), searches)
    return matches.select("request_id", "kind", "item_id", "title", "is_own")


def list_matches(searches: DataFrame, items: DataFrame) -> DataFrame:
    """Return title matches within each search's target list, filtered by that search's facets.

    Facets that are empty or belong to another list are ignored. An unknown tab matches all but hidden templates.
    """
    is_workflow_list = F.col("list_name") == "workflows"
    tab_cases = (
        F.when((F.col("list_name") == name) & F.col("tab").isin(*tabs), F.col("tab"))
        for name, tabs in TABS.items()
    )
    filters = {
        "tab": F.coalesce(*tab_cases),
        "project_id": F.when(~is_workflow_list, null_if_empty("project_id")),
        "practice": F.when(is_workflow_list, null_if_empty("practice")),
        "type": F.when(is_workflow_list, null_if_empty("workflow_type")),
    }
    requests = searches.select(
        "search_id",
        "user_id",
        "list_name",
        "query",
        build_struct(**filters).alias("wanted"),
    )
    matches = _match_by_title(items, requests)
    for facet in filters:
        matches = matches.filter(f"wanted.{facet} IS NULL OR wanted.{facet} = {facet}")
    visible = matches.filter(
        f"list_name = kind || 's' AND (wanted.tab = 'hidden' OR {_NOT_HIDDEN})"
    )
    return visible.select("search_id", "item_id", "title", "is_own")


def _match_by_title(items: DataFrame, searches: DataFrame) -> DataFrame:
    candidates = materialize(
        semi_join(items, searches, "user_id").withColumn(
            "name", F.lower(empty_if_null("title"))
        )
    )
    return substring_join(candidates, _normalize_query(searches), "user_id", "item_id")


def _normalize_query(searches: DataFrame) -> DataFrame:
    return searches.withColumn("query", F.lower(trim(empty_if_null("query"))))


def _search_scope_key() -> Column:
    return F.expr("coalesce('project ' || project_id, 'user ' || user_id)")
