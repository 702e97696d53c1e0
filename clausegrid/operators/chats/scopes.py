"""Determine which documents are in each chat's scope and assign the labels the assistant uses (doc-0, doc-1, ...)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.functions.lists import build_struct
from clausegrid.operators.catalog.folders import PATH_SEPARATOR
from clausegrid.operators.chats.messages import document_chats, with_message_text
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.operators.common.keyed import (
    first_per_key,
    prepare_for_skew_join,
    with_match_flag,
)
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.documents.versions import VERSION_KEY
from clausegrid.sources.scratch import materialize

SCOPE_KEY = ["scope_kind", "scope_id"]

_DOCUMENT_COLUMNS = (
    "document_id",
    "filename",
    "project_id",
    "folder_id",
    "created_at",
    "current_version_id AS version_id",
)


def get_scoped_chats(messages: DataFrame) -> DataFrame:
    """Return document chats with their scope key: the project if there is one, otherwise the chat itself."""
    return document_chats(messages).selectExpr(
        "*",
        "IF(project_id IS NULL, 'chat', 'project') AS scope_kind",
        "coalesce(project_id, chat_id) AS scope_id",
    )


def get_standalone_chat_documents(
    messages: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the ready documents `attached`, `created` or `edited` in each standalone chat and owned by its user."""
    attachments = F.transform(
        "files",
        lambda file: build_struct(how=F.lit("files"), document_id=file["document_id"]),
    )
    events = F.transform(
        "events",
        lambda event: build_struct(
            how=json_string(event, "type"),
            document_id=json_string(event, "document_id"),
        ),
    )
    write_events = F.filter(
        events, lambda event: event["how"].isin("doc_created", "doc_edited")
    )
    doc_refs = (
        with_message_text(messages)
        .select(
            "chat_id",
            F.inline(F.flatten(F.array_compact(F.array(attachments, write_events)))),
        )
        .groupBy("chat_id", "document_id")
        .agg(
            F.expr("bool_or(how = 'files') AS attached"),
            F.expr("bool_or(how = 'doc_created') AS created"),
            F.expr("bool_or(how = 'doc_edited') AS edited"),
        )
    )
    owners = prepare_for_skew_join(
        document_chats(messages)
        .filter(F.isnull("project_id"))
        .select("chat_id", "user_id")
    )
    ready_docs = documents.filter("status = 'ready'").select("document_id", "user_id")
    return (
        doc_refs.join(owners, "chat_id")
        .join(ready_docs, ["document_id", "user_id"], "left_semi")
        .select(*doc_refs.columns)
    )


def build_project_scopes(documents: DataFrame) -> DataFrame:
    """Build each project's scope from its ready documents."""
    ready_docs = documents.filter("status = 'ready' AND project_id IS NOT NULL")
    return ready_docs.selectExpr(
        "'project' AS scope_kind", "project_id AS scope_id", *_DOCUMENT_COLUMNS
    )


def build_all_scopes(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the scopes of all projects and standalone chats."""
    chat_docs = get_standalone_chat_documents(messages, documents).join(
        documents, "document_id"
    )
    chat_scopes = chat_docs.selectExpr(
        "'chat' AS scope_kind", "chat_id AS scope_id", *_DOCUMENT_COLUMNS
    )
    return materialize(build_project_scopes(documents).unionByName(chat_scopes))


def number_documents(scopes: DataFrame, versions: DataFrame) -> DataFrame:
    """Number each scope's documents from 0, oldest first. Those with no current version get a number but no `label`."""
    ranked = with_row_number(scopes, "rank", SCOPE_KEY, ["created_at", "document_id"])
    flagged = with_match_flag(ranked, versions.select(*VERSION_KEY), "has_file")
    return flagged.selectExpr(
        *scopes.columns,
        "rank - 1 AS number",
        "IF(has_file, 'doc-' || (rank - 1), NULL) AS label",
    )


def labelled_documents(scopes: DataFrame, versions: DataFrame) -> DataFrame:
    return number_documents(scopes, versions).filter(F.isnotnull("label"))


def build_document_lists(
    numbered_docs: DataFrame, folder_paths: DataFrame
) -> DataFrame:
    """List labelled documents with the name shown to the assistant, prefixed with the folder path in project scopes."""
    paths = folder_paths.selectExpr(
        "'project' AS scope_kind", "project_id", "folder_id", "path AS folder_path"
    )
    documents = numbered_docs.filter(F.isnotnull("label")).join(
        paths, ["scope_kind", "project_id", "folder_id"], "left"
    )
    return documents.withColumn(
        "listed_as", F.concat_ws(PATH_SEPARATOR, "folder_path", "filename")
    )


def get_next_labels(numbered_docs: DataFrame) -> DataFrame:
    """Return the next available label in each scope: the first gap, otherwise the next number."""
    next_number_sql = "coalesce(min(number) FILTER (WHERE label IS NULL), count(*))"
    return prepare_for_skew_join(
        numbered_docs.groupBy(*SCOPE_KEY).agg(
            F.expr(f"'doc-' || {next_number_sql} AS next_label")
        )
    )


def resolve_document_names(
    request_log: DataFrame, labelled_docs: DataFrame
) -> DataFrame:
    """Resolve each read request to a document by label, then by filename (lowest label first), then by ID."""
    alias_map_sql = (
        "map('label', label, 'filename', filename, 'document_id', document_id)"
    )
    aliases = labelled_docs.selectExpr(
        "scope_id",
        "number",
        "label",
        "document_id",
        f"posexplode({alias_map_sql}) AS (priority, matched_by, name)",
    )
    alias_lookup = prepare_for_skew_join(
        first_per_key(aliases, ["scope_id", "name"], ["priority", "number"])
    )
    requests = parse_requests(request_log, "read_document", target="scope_id")
    resolved = requests.withColumn("name", json_string("body", "doc_id")).join(
        alias_lookup, ["scope_id", "name"], "left"
    )
    return resolved.select("request_id", "matched_by", "label", "document_id").fillna(
        "none", ["matched_by"]
    )
