"""Project and review share lists, and the access they grant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.emails import canonical_email, clean_emails, is_valid_email
from clausegrid.functions.logic import holds
from clausegrid.functions.text import empty_if_null
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import prepare_for_skew_join, union_all
from clausegrid.sources.scratch import materialize


def get_shareable_resources(projects: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return (kind, resource_id, user_id, shared_with) for every project and review."""
    return _union_resources("shared_with", project=projects, review=reviews)


def get_resource_readers(
    documents: DataFrame,
    chats: DataFrame,
    reviews: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return the readers of each document, chat and review, with the highest-precedence `route` granting access."""
    chats = materialize(chats.select("chat_id", "user_id", "project_id"))
    documents_and_chats = _union_resources("project_id", document=documents, chat=chats)
    resources = union_all(
        [
            documents_and_chats,
            _union_resources("project_id", "shared_with", review=reviews),
        ]
    )
    return access_control.readers(resources).select(
        "kind", "resource_id", "user_id", "route"
    )


def flag_self_shares(df: DataFrame, emails_col: str, profiles: DataFrame) -> DataFrame:
    """Add `self_share`: whether the normalized emails in `emails_col` include the user's own address."""
    user_emails = profiles.select(
        "user_id", canonical_email("email").alias("_own_email")
    )
    is_self_share = holds(F.array_contains(emails_col, F.col("_own_email")))
    return (
        df.join(user_emails, "user_id", "left")
        .withColumn("self_share", is_self_share)
        .drop("_own_email")
    )


def normalize_share_lists(resources: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalize each resource's share list. A list that includes the owner is rejected entirely."""
    share_lists = flag_self_shares(
        resources.withColumn("emails", clean_emails("shared_with")), "emails", profiles
    )
    return share_lists.select(
        "kind",
        "resource_id",
        F.when(~F.col("self_share"), F.col("emails")).alias("cleaned"),
        (F.size("shared_with") - F.size("emails")).alias("dropped"),
        F.size(F.filter("emails", lambda email: ~is_valid_email(email))).alias(
            "malformed"
        ),
        "self_share",
    )


def build_access_list(resources: DataFrame, access_control: AccessControl) -> DataFrame:
    """Return each resource's owner (`seat` 0) and share list entries (from 1), including unregistered emails."""
    owners = resources.join(access_control.profiles, "user_id", "left").withColumn(
        "seat", F.lit(0)
    )
    users_by_email = access_control.addresses.groupBy("email").agg(
        F.min("user_id").alias("user_id"),
        F.min_by("display_name", "user_id").alias("display_name"),
    )
    recipients = (
        resources.select(
            "kind",
            "resource_id",
            F.posexplode("shared_with").alias("position", "entry"),
        )
        .withColumns(
            {"seat": F.col("position") + 1, "email": F.lower(empty_if_null("entry"))}
        )
        .join(prepare_for_skew_join(users_by_email), "email", "left")
    )
    columns = ("kind", "resource_id", "seat", "email", "user_id", "display_name")
    return owners.select(*columns).unionByName(recipients.select(*columns))


def _union_resources(*columns: str, **resources_by_kind: DataFrame) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS resource_id", "user_id", *columns
        )
        for kind, df in resources_by_kind.items()
    )
