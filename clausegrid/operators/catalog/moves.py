"""Apply folder and document moves in request order, rejecting any that would create a cycle.

Only cycle detection is sequential, because it depends on earlier folder moves. Spark runs all other checks first
and contracts the tree to the folders being moved. The moves are then replayed in independent groups (the `lane`
column), normally one per project.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.graphs import chain_ends, connected_sets
from clausegrid.operators.common.hot_groups import (
    has_skewed_group,
    get_max_group_rows,
    with_forward_fill,
    with_row_number,
)
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    last_per_key,
    union_all,
    upsert_rows,
    with_match_flag,
)
from clausegrid.operators.common.parallelism import map_groups
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.sources.scratch import materialize


def validate_moves(
    log: DataFrame,
    folders: DataFrame,
    documents: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each move with its target, destination and outcome: denied, bad_destination, cycle or moved."""
    moves = materialize(_prevalidate_moves(log, folders, documents, access_control))
    needs_cycle_check = F.expr("action = 'move_folder' AND refusal IS NULL")
    resolved = moves.filter(~needs_cycle_check).withColumn(
        "outcome", F.coalesce("refusal", F.lit("moved"))
    )
    tree = folders.select("project_id", "folder_id", "parent_folder_id")
    return resolved.unionByName(
        moves.join(
            _replay_folder_moves(moves.filter(needs_cycle_check), tree), "request_id"
        )
    )


def with_parent_after_move(moves: DataFrame) -> DataFrame:
    """Add `parent_after` to validated moves: the target's parent folder after each request is processed."""
    applied_destination = F.when(F.col("outcome") == "moved", F.struct("destination"))
    filled = with_forward_fill(
        moves, "arrival", applied_destination, ["action", "target_id"], REQUEST_ORDER
    )
    return filled.withColumn(
        "parent_after", F.nvl2("arrival", "arrival.destination", "stored_parent")
    )


def apply_folder_moves(folders: DataFrame, moves: DataFrame) -> DataFrame:
    changes = _get_latest_moves(moves, "move_folder").selectExpr(
        "target_id AS folder_id", "destination AS parent_folder_id"
    )
    return get_updated_rows(folders, changes, ["folder_id"])


def apply_document_moves(documents: DataFrame, moves: DataFrame) -> DataFrame:
    latest_moves = _get_latest_moves(moves, "move_document")
    changes = latest_moves.selectExpr(
        "target_id AS document_id", "destination AS folder_id", "ts AS updated_at"
    )
    return get_updated_rows(documents, changes, ["document_id"])


def _get_latest_moves(moves: DataFrame, action: str) -> DataFrame:
    accepted = moves.filter(f"action = '{action}' AND outcome = 'moved'").select(
        "target_id", "destination", *REQUEST_ORDER
    )
    return last_per_key(accepted, ["target_id"], REQUEST_ORDER)


def _prevalidate_moves(
    log: DataFrame,
    folders: DataFrame,
    documents: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Run the checks that do not depend on earlier moves. `refusal` holds the rejection reason, if any."""
    destination = F.when(
        F.col("action") == "move_folder", json_string("body", "parent_folder_id")
    ).otherwise(json_string("body", "folder_id"))
    requests = parse_requests(log, "move_folder", "move_document").withColumn(
        "destination", destination
    )
    targets = (
        folders.selectExpr(
            "'move_folder'", "folder_id", "project_id", "parent_folder_id"
        )
        .union(
            documents.selectExpr(
                "'move_document'", "document_id", "project_id", "folder_id"
            )
        )
        .toDF("action", "target_id", "project_id", "stored_parent")
    )
    moves = access_control.mark_members(
        requests.join(targets, ["action", "target_id"], "left")
    )
    moves = with_match_flag(
        moves,
        folders.selectExpr("project_id", "folder_id AS destination"),
        "in_project",
    )
    rejection_reason = first_matching_condition(
        denied=~F.col("is_member"),
        bad_destination=F.expr("destination IS NOT NULL AND NOT in_project"),
    )
    return moves.select(
        *REQUEST_ORDER,
        "action",
        "target_id",
        "project_id",
        "stored_parent",
        "destination",
        rejection_reason.alias("refusal"),
    )


def _replay_folder_moves(moves: DataFrame, tree: DataFrame) -> DataFrame:
    """Return (request_id, outcome) for folder moves whose destination is the root or a folder in the same project.

    If a project has too many moves for one task, moves are grouped by connected component instead, so moves that
    can affect each other stay together. A group that is still too large is replayed in batches, and the tree is
    updated between batches.
    """
    if not has_skewed_group(moves, ["project_id"]):
        return _replay_move_groups(moves.withColumn("lane", F.col("project_id")), tree)

    edges = _with_moving_ancestors(moves, tree).selectExpr(
        "project_id AS region",
        "target_id AS a",
        "explode(array(old_stop, new_stop)) AS b",
    )
    with_component = moves.join(
        connected_sets(edges).withColumnRenamed("node", "target_id"),
        "target_id",
        "left",
    )
    with_group_key = materialize(
        with_component.withColumn("lane", F.coalesce("label", "target_id"))
    )
    ranked = materialize(
        with_row_number(with_group_key, "place", ["lane"], REQUEST_ORDER)
    )
    batch_size = get_max_group_rows(moves.sparkSession)
    outcomes = []
    for offset in range(0, ranked.agg(F.max("place")).first()[0], batch_size):
        batch = ranked.filter(F.col("place").between(offset + 1, offset + batch_size))
        outcomes.append(materialize(_replay_move_groups(batch, tree)))
        moved_folders = apply_folder_moves(tree, batch.join(outcomes[-1], "request_id"))
        tree = materialize(upsert_rows(tree, moved_folders, ["folder_id"]))
    return union_all(outcomes)


def _replay_move_groups(moves: DataFrame, tree: DataFrame) -> DataFrame:
    replay_input = _with_moving_ancestors(moves, tree).select(
        "lane",
        *REQUEST_ORDER,
        "target_id",
        "old_stop",
        "old_verdict",
        "new_stop",
        "new_verdict",
    )
    return map_groups(
        replay_input,
        "lane",
        REQUEST_ORDER,
        _replay_move_group,
        "request_id bigint, outcome string",
    )


def _with_moving_ancestors(moves: DataFrame, tree: DataFrame) -> DataFrame:
    """Add the nearest moving ancestor and fallback outcome for the current parent (old_) and destination (new_)."""
    ancestors = materialize(
        _find_nearest_moving_ancestors(
            tree, moves.selectExpr("target_id AS folder_id").distinct()
        )
    )
    moves = moves.join(
        tree.selectExpr("folder_id AS target_id", "parent_folder_id"), "target_id"
    )
    for prefix, start_col in (("old", "parent_folder_id"), ("new", "destination")):
        lookup = ancestors.toDF(
            "project_id", start_col, f"{prefix}_stop", f"{prefix}_verdict"
        )
        fallback_outcome = F.expr(
            f"coalesce({prefix}_verdict, IF({start_col} IS NULL, 'moved', 'bad_destination'))"
        )
        moves = moves.join(lookup, ["project_id", start_col], "left").withColumn(
            f"{prefix}_verdict", fallback_outcome
        )
    return moves


def _find_nearest_moving_ancestors(
    tree: DataFrame, moving_folders: DataFrame
) -> DataFrame:
    """Return each folder's nearest ancestor in `moving_folders`, including the folder itself, as `stop`.

    If there is none, no move can change the folder's ancestry, and `verdict` is the outcome of any move into it.
    """
    parents = tree.selectExpr("project_id", "folder_id AS parent_folder_id")
    flagged = with_match_flag(
        with_match_flag(tree, moving_folders, "moves"), parents, "has_parent"
    )
    edges = flagged.filter("has_parent AND NOT moves").selectExpr(
        "folder_id AS node", "parent_folder_id AS next"
    )
    terminal_nodes = flagged.filter("moves OR NOT has_parent").selectExpr(
        "folder_id AS end",
        "IF(moves, folder_id, NULL) AS stop",
        "IF(parent_folder_id IS NULL, 'moved', 'bad_destination') AS verdict",
    )
    with_chain_end = tree.selectExpr("project_id", "folder_id AS node").join(
        chain_ends(edges), "node", "left"
    )
    resolved = with_chain_end.withColumn("end", F.coalesce("end", "node")).join(
        terminal_nodes, "end", "left"
    )
    return resolved.selectExpr(
        "project_id", "node", "stop", "coalesce(verdict, 'cycle') AS verdict"
    )


def _replay_move_group(lane: Iterator[dict]) -> Iterator[dict]:
    moves = list(lane)
    ancestor_links = {
        move["target_id"]: (move["old_stop"], move["old_verdict"]) for move in moves
    }
    for move in moves:
        ancestor, fallback_outcome = new_link = move["new_stop"], move["new_verdict"]
        visited = {move["target_id"]}
        while ancestor is not None and ancestor not in visited:
            visited.add(ancestor)
            ancestor, fallback_outcome = ancestor_links[ancestor]
        outcome = fallback_outcome if ancestor is None else "cycle"
        if outcome == "moved":
            ancestor_links[move["target_id"]] = new_link
        yield {"request_id": move["request_id"], "outcome": outcome}
