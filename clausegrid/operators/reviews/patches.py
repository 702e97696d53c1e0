"""Apply patches to a review's title, project and share list in request order.

Authorization depends on earlier requests, but little of it needs sequential processing. Only the owner can change
the share list, so it can be forward-filled. That leaves moves by users whose only access is through the review's
current project. These are replayed in groups (`lane`), each starting at a move by a user with direct access.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.emails import clean_emails
from clausegrid.functions.json_values import is_json_null, json_string, json_strings
from clausegrid.functions.lists import build_struct
from clausegrid.functions.logic import first_matching_condition, holds
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.catalog.sharing import flag_self_shares
from clausegrid.operators.common.hot_groups import with_forward_fill
from clausegrid.operators.common.keyed import with_match_flag
from clausegrid.operators.common.parallelism import map_groups
from clausegrid.operators.common.requests import (
    REQUEST_ORDER,
    last_non_null,
    parse_requests,
)
from clausegrid.sources.scratch import materialize


def validate_review_patches(
    log: DataFrame, reviews: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return each request's supplied fields and outcome: denied, no_project, not_owner, self_share or applied.

    `move` wraps the new project in a struct, because an explicit null removes the review from its project.
    """
    requests = _prevalidate_patches(log, reviews, rights)
    moves = _get_accepted_moves(
        requests.filter("move IS NOT NULL AND flaw IS NULL"), rights.projects
    )
    replayed = materialize(with_match_flag(requests, moves, "moved"))
    filled = with_forward_fill(
        replayed,
        "last",
        F.when(F.col("moved"), F.col("move")),
        ["review_id"],
        REQUEST_ORDER,
    )
    with_membership = rights.mark_members(
        filled.withColumn("home", F.nvl2("last", "last.project_id", "home")), "home"
    )
    outcome = F.expr(
        "IF(moved OR reads_directly OR is_member, coalesce(flaw, 'applied'), 'denied') AS outcome"
    )
    return with_membership.select(
        *REQUEST_ORDER, "review_id", "title", "move", "shared_with", outcome
    )


def apply_review_patches(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every review with the latest accepted value of each field and its `applied` and `refused` counts."""
    is_applied = F.col("outcome") == "applied"
    fields = ("title", "move", "shared_with", "ts")
    new_values = requests.withColumns(
        {f"new_{field}": F.when(is_applied, F.col(field)) for field in fields}
    )
    patches = new_values.groupBy("review_id").agg(
        *(last_non_null(f"new_{field}").alias(f"new_{field}") for field in fields),
        F.count_if(is_applied).cast("int").alias("applied"),
        F.count_if(~is_applied).cast("int").alias("refused"),
    )
    patched_columns = {
        "title": F.coalesce("new_title", "title"),
        "project_id": F.nvl2("new_move", "new_move.project_id", "project_id"),
        "shared_with": F.coalesce("new_shared_with", "shared_with"),
        "updated_at": F.coalesce("new_ts", "updated_at"),
    }
    merged = reviews.join(patches, "review_id", "left").withColumns(patched_columns)
    return merged.select(*reviews.columns, "applied", "refused").fillna(
        0, ["applied", "refused"]
    )


def _prevalidate_patches(
    log: DataFrame, reviews: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return each request with any validation error (`flaw`) and whether its user is owner or guest at that time."""
    project_id = json_string("body", "project_id")
    sets_project = project_id.isNotNull() | is_json_null("body", "project_id")
    requests = parse_requests(log, "patch_review", target="review_id").select(
        *REQUEST_ORDER,
        "user_id",
        "review_id",
        json_string("body", "title").alias("title"),
        project_id.alias("project_id"),
        F.when(sets_project, build_struct(project_id=project_id)).alias("move"),
        clean_emails(json_strings("body", "shared_with")).alias("shared_with"),
    )
    stored_reviews = reviews.select(
        "review_id", F.expr("user_id AS owner"), F.expr("project_id AS home"), _guests()
    )
    user_emails = rights.addresses.select("user_id", "email")
    enriched = requests.join(stored_reviews, "review_id", "left").join(
        user_emails, "user_id", "left"
    )
    flagged = with_match_flag(
        enriched, rights.projects.select("project_id"), "has_project"
    )
    error_code = first_matching_condition(
        no_project=F.expr("project_id IS NOT NULL AND NOT has_project"),
        not_owner=F.expr("shared_with IS NOT NULL AND NOT user_id <=> owner"),
        self_share=F.col("self_share"),
    )
    validated = materialize(
        flag_self_shares(flagged, "shared_with", rights.profiles).withColumn(
            "flaw", error_code
        )
    )
    filled = with_forward_fill(
        validated,
        "shared",
        F.expr("IF(flaw IS NULL, shared_with, NULL)"),
        ["review_id"],
        REQUEST_ORDER,
    )
    has_direct_access = holds(
        F.expr("user_id = owner OR array_contains(coalesce(shared, guests), email)")
    )
    return materialize(
        filled.withColumn("reads_directly", has_direct_access).drop(
            "owner", "guests", "shared"
        )
    )


def _guests() -> Column:
    return F.transform("shared_with", lambda email: F.lower(email)).alias("guests")


def _get_accepted_moves(moves: DataFrame, projects: DataFrame) -> DataFrame:
    grouped_moves = with_forward_fill(
        moves,
        "lane",
        F.expr("IF(reads_directly, request_id, NULL)"),
        ["review_id"],
        REQUEST_ORDER,
    )
    project_members = projects.select(
        "project_id", build_struct(owner="user_id", guests=_guests())
    )
    for join_key, members_column in (
        ("home", "first_circle"),
        ("project_id", "next_circle"),
    ):
        grouped_moves = grouped_moves.join(
            project_members.toDF(join_key, members_column), join_key, "left"
        )
    replay_columns = "user_id", "email", "reads_directly", "first_circle", "next_circle"
    replay_input = grouped_moves.selectExpr(
        "struct(review_id, lane) AS lane", *REQUEST_ORDER, *replay_columns
    )
    return map_groups(
        replay_input, "lane", REQUEST_ORDER, _replay_moves, "request_id bigint"
    )


def _replay_moves(moves: Iterator[dict]) -> Iterator[dict]:
    """Yield the authorized moves in one replay group. The only state is the current project's membership."""
    members = None
    for index, move in enumerate(moves):
        members = members if index else move["first_circle"]
        is_guest = members and move["email"] and move["email"] in members["guests"]
        if (
            move["reads_directly"]
            or is_guest
            or members
            and move["user_id"] == members["owner"]
        ):
            members = move["next_circle"]
            yield {"request_id": move["request_id"]}
