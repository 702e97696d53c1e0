"""Project folder hierarchies. Stored parent references may dangle, point to another project or form cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import trim_to_null
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.graphs import JUMPS_PER_PASS
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.operators.common.keyed import get_updated_rows, union_all
from clausegrid.operators.common.requests import (
    REQUEST_ORDER,
    last_non_null,
    parse_requests,
)
from clausegrid.sources.scratch import materialize_and_count

PATH_SEPARATOR = " / "


def build_folder_paths(folders: DataFrame) -> DataFrame:
    """Traverse each folder's ancestors to any depth and return (project_id, folder_id, trail, path, ending).

    `trail` holds the visited ids, starting with the folder itself, and `path` their names, outermost first. Traversal
    stops at the root, before a missing_parent (including one in another project) or before closing a loop.
    Paths are extended by pointer jumping, so the number of passes is logarithmic in the depth.
    """
    paths = folders.selectExpr(
        "project_id",
        "folder_id",
        "array(folder_id) AS trail",
        "array(name) AS names",
        "parent_folder_id AS next_id",
        "IF(parent_folder_id IS NULL, 'root', NULL) AS ending",
    )
    finished, unfinished = [], True
    while unfinished:
        ancestor_paths = union_all([*finished, paths]).selectExpr(
            "project_id",
            "folder_id AS next_id",
            "struct(trail, names, next_id, ending) AS ahead",
        )
        finished.append(paths.filter("ending IS NOT NULL"))
        paths = paths.filter("ending IS NULL")
        for _ in range(JUMPS_PER_PASS):
            paths = _extend_paths(paths, ancestor_paths)
        paths, unfinished = materialize_and_count(paths, F.isnull("ending"))
    path = F.array_join(F.reverse("names"), PATH_SEPARATOR)
    return union_all([*finished, paths]).select(
        "project_id", "folder_id", "trail", path.alias("path"), "ending"
    )


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each path with the one starting at its `next_id`. Finished paths have no `next_id` and are unchanged."""
    extended = paths.join(
        ancestor_paths, ["project_id", "next_id"], "left"
    ).withColumns(
        {
            "visited": F.expr("coalesce(array_union(trail, ahead.trail), trail)"),
            "ending": F.expr(
                """CASE WHEN ahead IS NULL THEN coalesce(ending, 'missing_parent')
                        WHEN arrays_overlap(trail, ahead.trail) THEN 'loop'
                        ELSE ahead.ending END"""
            ),
        }
    )
    return extended.selectExpr(
        "project_id",
        "folder_id",
        "visited AS trail",
        "coalesce(slice(concat(names, ahead.names), 1, size(visited)), names) AS names",
        "IF(ending IS NULL, ahead.next_id, NULL) AS next_id",
        "ending",
    )


def compute_folder_positions(folders: DataFrame) -> DataFrame:
    """Compute each folder's path, depth, top-level folder and rank by name among its siblings."""
    siblings = folders.select("folder_id", "project_id", "parent_folder_id", "name")
    ranked = with_row_number(
        siblings,
        "sibling_rank",
        ["project_id", "parent_folder_id"],
        ["name", "folder_id"],
    )
    paths = build_folder_paths(folders).selectExpr(
        "folder_id",
        "path",
        "size(trail) AS depth",
        "element_at(trail, -1) AS top_folder_id",
        "ending",
    )
    return paths.join(ranked.select("folder_id", "sibling_rank"), "folder_id")


def compute_subtree_totals(folders: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the subfolders, documents and bytes in each folder's subtree. Documents are pre-aggregated per folder."""
    direct_totals = documents.groupBy("project_id", "folder_id").agg(
        F.count("*").alias("documents"), F.sum("size_bytes").alias("bytes")
    )
    contributions = (
        build_folder_paths(folders)
        .join(direct_totals, ["project_id", "folder_id"], "left")
        .fillna(0, ["documents", "bytes"])
        .select(
            "documents", "bytes", F.posexplode("trail").alias("distance", "folder_id")
        )
    )
    return contributions.groupBy("folder_id").agg(
        F.expr("count_if(distance > 0) AS subfolder_count"),
        F.expr("sum(documents) FILTER (WHERE distance = 0) AS direct_documents"),
        F.sum("documents").alias("total_documents"),
        F.sum("bytes").alias("total_bytes"),
    )


def validate_folder_renames(
    log: DataFrame, folders: DataFrame, access: AccessControl
) -> DataFrame:
    """Return each rename request with its trimmed `name` and outcome: blank, denied or renamed (members only)."""
    name = trim_to_null(json_string("body", "name")).alias("name")
    requests = parse_requests(log, "rename_folder", target="folder_id")
    renames = requests.select(*REQUEST_ORDER, "user_id", "folder_id", name)
    flagged = access.mark_members(
        renames.join(folders.select("folder_id", "project_id"), "folder_id", "left")
    )
    outcome = first_matching_condition(
        blank=F.isnull("name"), denied=~F.col("is_member"), otherwise="renamed"
    )
    return flagged.withColumn("outcome", outcome)


def apply_folder_renames(folders: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the renamed folders, each with its latest accepted name."""
    latest_names = (
        renames.filter("outcome = 'renamed'")
        .groupBy("folder_id")
        .agg(last_non_null("name").alias("name"))
    )
    return get_updated_rows(folders, latest_names, ["folder_id"])
