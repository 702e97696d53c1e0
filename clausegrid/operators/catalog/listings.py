"""Per-user listings and counts of projects, chats and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.hot_groups import many_to_many_join, with_row_number
from clausegrid.operators.common.keyed import union_all
from clausegrid.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group with their `list_rank`. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "list_rank",
        F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by)),
    )
    return ranked.filter(F.col("list_rank") <= limit)


def build_project_overview(
    members: DataFrame, documents: DataFrame, chats: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per project member with the project's document, chat and review counts."""
    count_sources = {
        "document_count": documents,
        "chat_count": chats,
        "review_count": reviews,
    }
    items = union_all(
        df.selectExpr("project_id", f"1 AS {count_col}")
        for count_col, df in count_sources.items()
    )
    counts = items.groupBy("project_id").agg(
        *(F.count(count_col).alias(count_col) for count_col in count_sources)
    )
    return members.join(counts, "project_id", "left").fillna(0, list(count_sources))


def list_recent_projects(
    members: DataFrame, projects: DataFrame, limit: int
) -> DataFrame:
    """Return each user's most recently updated projects, owned or shared."""
    candidates = members.join(projects.drop("user_id"), "project_id")
    latest = top_n_per_group(
        candidates, "user_id", [F.desc("updated_at"), "project_id"], limit
    )
    return latest.select("user_id", "list_rank", "project_id", "name", "updated_at")


def list_recent_chats(chats: DataFrame, projects: DataFrame, limit: int) -> DataFrame:
    """Return each user's newest chats: their own and those in projects they own (not projects shared with them)."""
    with_project_owner = chats.join(
        projects.selectExpr("project_id", "user_id AS project_owner"),
        "project_id",
        "left",
    )
    viewers = F.array_distinct(F.array_compact(F.array("user_id", "project_owner")))
    candidates = with_project_owner.withColumn("user_id", F.explode(viewers))
    latest = top_n_per_group(
        candidates, "user_id", [F.desc("created_at"), "chat_id"], limit
    )
    return latest.select("user_id", "list_rank", "chat_id", "title", "created_at")


def project_chat_list(chats: DataFrame, members: DataFrame) -> DataFrame:
    """Return all of a project's chats for each of its members. Chats are ranked once per project, newest first."""
    project_chats = materialize(
        chats.filter(F.isnotnull("project_id")).withColumnRenamed("user_id", "owner")
    )
    ranked = with_row_number(
        project_chats, "list_rank", ["project_id"], [F.desc("created_at"), "chat_id"]
    )
    return many_to_many_join(ranked, members, ["project_id"]).selectExpr(
        "project_id",
        "user_id",
        "chat_id",
        "list_rank",
        "title",
        "created_at",
        "owner = user_id AS is_own",
    )


def review_chat_list(chats: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return all chats for each existing review, ranked by most recent activity."""
    review_chats = chats.join(reviews, "review_id", "left_semi")
    ranked = with_row_number(
        review_chats, "list_rank", ["review_id"], [F.desc("last_at"), "chat_id"]
    )
    return ranked.select(
        "review_id", "list_rank", "chat_id", "user_id", "title", "last_at"
    )


def list_reviews(reviews: DataFrame, access_control: AccessControl) -> DataFrame:
    """Rank each user's reviews: owned first, then those in their projects, then those shared directly.

    `project_rank` is the rank in the same list filtered to one project. Only project members can apply that
    filter, so it is null for other users.
    """
    readers = access_control.readers(
        reviews.select(
            "review_id", "project_id", "user_id", "shared_with", "created_at"
        )
    )
    readers = materialize(
        access_control.mark_members(readers).replace("owner", "own", "route")
    )
    order_by = [
        F.array_position(F.lit(["own", "project", "direct"]), F.col("route")),
        F.desc("created_at"),
        "review_id",
    ]
    ranked = with_row_number(readers, "list_rank", ["user_id"], order_by)
    ranked = with_row_number(
        ranked, "project_rank", ["user_id", "project_id"], ["list_rank"]
    )
    return ranked.selectExpr(
        "user_id",
        "review_id",
        "route",
        "list_rank",
        "IF(is_member, project_rank, NULL) AS project_rank",
    )
