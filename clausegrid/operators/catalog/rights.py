"""Read access checks. These filter data for jobs; they are not a security boundary."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.logic import holds
from clausegrid.operators.common.hot_groups import many_to_many_join
from clausegrid.operators.common.keyed import union_all, with_match_flag


@dataclass
class AccessControl:
    """Resolve project membership and read access to documents, chats and reviews.

    A project's members are its owner and the users whose email is on its share list (case-insensitive). A document,
    chat or review is readable by its owner and its project's members. A review is also readable by the users on its
    own share list.

    The `mark_` methods check the `user_id` of each input row. They join on both resource and user, so a check
    never builds the much larger table of all (resource, reader) pairs.
    """

    projects: DataFrame
    profiles: DataFrame

    @cached_property
    def addresses(self) -> DataFrame:
        """(email, user_id, display_name) for every user with a non-empty email. Emails are lowercased."""
        return self.profiles.filter("email <> ''").selectExpr(
            "lower(email) AS email", "user_id", "display_name"
        )

    @cached_property
    def members(self) -> DataFrame:
        """One (project_id, user_id, is_owner) row per project and member."""
        owners = self.projects.selectExpr("project_id", "user_id", "true AS is_owner")
        return owners.unionByName(
            self._guests(self.projects, "project_id").withColumn(
                "is_owner", F.lit(False)
            )
        )

    def mark_members(self, df: DataFrame, project_col: str = "project_id") -> DataFrame:
        """Add `is_member`: whether the user belongs to the project in `project_col`."""
        return with_match_flag(
            df,
            self.members.selectExpr(f"project_id AS {project_col}", "user_id"),
            "is_member",
        )

    def mark_document_readers(self, df: DataFrame, documents: DataFrame) -> DataFrame:
        """Add `is_reader`: whether `document_id` exists and the user may read it."""
        return self._mark_readers(df, documents, "document_id")

    def mark_review_readers(self, df: DataFrame, reviews: DataFrame) -> DataFrame:
        """Add `is_reader`: whether `review_id` exists and the user may read it."""
        recipients = self._guests(reviews, "review_id")
        flagged = with_match_flag(
            self._mark_readers(df, reviews, "review_id"), recipients, "_invited"
        )
        return flagged.withColumn("is_reader", F.expr("is_reader OR _invited")).drop(
            "_invited"
        )

    def readable_documents(self, df: DataFrame, documents: DataFrame) -> DataFrame:
        """Filter to rows whose user has read access to the referenced document."""
        return (
            self.mark_document_readers(df, documents)
            .filter("is_reader")
            .drop("is_reader")
        )

    def readers(self, resources: DataFrame) -> DataFrame:
        """Return one row per resource and reader, with `user_id` set to the reader instead of the owner.

        `route` is the source of access: owner, project or, for resources with a `shared_with` column, direct.
        These sets are made disjoint up front, so the large result needs no shuffle to deduplicate.
        """
        detail_cols = [
            name for name in resources.columns if name not in ("user_id", "shared_with")
        ]
        members = self.members.drop("is_owner")
        with_owner = resources.selectExpr(*detail_cols, "user_id AS _owner")
        estimated_members = self.projects.selectExpr(
            "project_id", "explode_outer(array_append(shared_with, ''))"
        )
        project_readers = many_to_many_join(
            with_owner, members, ["project_id"], loads=(with_owner, estimated_members)
        )
        readers_by_route = {
            "owner": resources.select(*detail_cols, "user_id"),
            "project": project_readers.filter("user_id <> _owner").drop("_owner"),
        }
        if "shared_with" in resources.columns:
            readers_by_route["direct"] = self._guests(resources, *detail_cols).join(
                members, ["project_id", "user_id"], "left_anti"
            )
        return union_all(
            df.withColumn("route", F.lit(route))
            for route, df in readers_by_route.items()
        )

    def _guests(self, resources: DataFrame, *columns: str) -> DataFrame:
        """Return the users on each resource's share list, excluding the owner.

        A user has only one email address, so they appear at most once per resource.
        """
        email_expr = "explode(array_distinct(transform(shared_with, entry -> lower(entry)))) AS email"
        recipients = resources.selectExpr(
            *columns, "user_id AS _owner", email_expr
        ).join(self.addresses, "email")
        return recipients.filter("user_id <> _owner").select(*columns, "user_id")

    def _mark_readers(
        self, df: DataFrame, resources: DataFrame, join_key: str
    ) -> DataFrame:
        joined = df.join(
            resources.selectExpr(
                join_key, "user_id AS _owner", "project_id AS _project"
            ),
            join_key,
            "left",
        )
        flagged = self.mark_members(joined, "_project")
        is_reader = holds(F.expr("is_member OR _owner = user_id"))
        return flagged.withColumn("is_reader", is_reader).drop(
            "_owner", "_project", "is_member"
        )
