"""Read-only views of access and sharing."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.catalog import listings, sharing, workflows
from clausegrid.operators.chats.messages import document_chats, extract_review_chats
from clausegrid.sources.tables import Tables


def project_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the users who can access each project, as owner or by invitation."""
    return Tables(spark, input_dir).rights.members


def member_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the owner and invitees of every project and review, with their display names."""
    tables = Tables(spark, input_dir)
    return sharing.build_access_list(
        sharing.get_shareable_resources(tables.projects, tables.reviews), tables.rights
    )


def clean_share_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize stored share lists, flagging malformed entries and lists that include their owner."""
    tables = Tables(spark, input_dir)
    return sharing.normalize_share_lists(
        sharing.get_shareable_resources(tables.projects, tables.reviews),
        tables.profiles,
    )


def project_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each user's projects with their document, chat and review counts."""
    tables = Tables(spark, input_dir)
    chats = document_chats(tables.messages)
    return listings.build_project_overview(
        tables.rights.members, tables.documents, chats, tables.reviews
    )


def recent_projects(
    spark: SparkSession, input_dir: str, *, limit: int = 5
) -> DataFrame:
    """List each user's most recently updated projects."""
    tables = Tables(spark, input_dir)
    return listings.list_recent_projects(tables.rights.members, tables.projects, limit)


def recent_chats(spark: SparkSession, input_dir: str, *, limit: int = 20) -> DataFrame:
    """List each user's most recent chats, including other users' chats in projects the user owns."""
    tables = Tables(spark, input_dir)
    return listings.list_recent_chats(
        document_chats(tables.messages), tables.projects, limit
    )


def list_project_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all chats in each project for every project member, newest first."""
    tables = Tables(spark, input_dir)
    return listings.project_chat_list(
        document_chats(tables.messages), tables.rights.members
    )


def list_review_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the chats for each review, most recently active first."""
    tables = Tables(spark, input_dir)
    return listings.review_chat_list(
        extract_review_chats(tables.messages), tables.reviews
    )


def visible_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each user's reviews in display order: owned, accessible through a project, then shared directly."""
    tables = Tables(spark, input_dir)
    return listings.list_reviews(tables.reviews, tables.rights)


def workflow_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the templates available to each user, with edit permissions and who shared them."""
    tables = Tables(spark, input_dir)
    return workflows.list_available_workflows(tables.workflows, tables.profiles)


def workflow_practices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return practice area facet counts for filtering each user's templates."""
    return workflows.count_practice_facets(workflow_catalog(spark, input_dir))
