"""Read-only queries on chats."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.chats import citations, context, messages, scopes, turns
from clausegrid.plans.chats.labels import (
    label_all_documents,
    compute_document_numbers_and_folder_paths,
)
from clausegrid.sources.tables import Tables


def chat_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the transcript of each chat, excluding reasoning and tool events."""
    return messages.build_transcripts(Tables(spark, input_dir).messages)


def link_markers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link the numbered markers in stored answers to their citations, flagging unmatched markers as dangling."""
    return messages.resolve_citation_markers(Tables(spark, input_dir).messages)


def chat_document_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents in each standalone chat's scope and how each was added."""
    tables = Tables(spark, input_dir)
    return scopes.get_standalone_chat_documents(tables.messages, tables.documents)


def label_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the label and folder path shown to the assistant for each document in a project or standalone chat."""
    numbered_docs, folder_paths = compute_document_numbers_and_folder_paths(
        Tables(spark, input_dir)
    )
    document_lists = scopes.build_document_lists(numbered_docs, folder_paths).join(
        scopes.get_next_labels(numbered_docs), scopes.SCOPE_KEY
    )
    return document_lists.select(
        *scopes.SCOPE_KEY,
        "document_id",
        "label",
        "version_id",
        "listed_as",
        "next_label"
    )


def resolve_doc_refs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the label, filename or id in each tool call to a project document."""
    tables = Tables(spark, input_dir)
    labelled_docs = scopes.labelled_documents(
        scopes.build_project_scopes(tables.documents), tables.versions
    )
    return scopes.resolve_document_names(tables.request_log, labelled_docs)


def answer_citations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the citations in recorded assistant replies, resolved to documents and split by page."""
    tables = Tables(spark, input_dir)
    complete_turns = turns.get_recorded_turns(
        tables.stream_events, scopes.get_scoped_chats(tables.messages)
    ).filter("is_complete")
    return citations.split_citations_by_page(
        citations.resolve_citations(complete_turns, label_all_documents(tables))
    ).select(
        "stream_id",
        "entry_no",
        "piece_no",
        "ref",
        "page",
        "quote",
        "document_id",
        "version_id",
        "filename",
    )


def turn_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return what the assistant read, created, edited, copied or applied in each chat's last turn."""
    tables = Tables(spark, input_dir)
    activity = context.get_last_turn_activity(
        tables.messages,
        scopes.get_scoped_chats(tables.messages),
        label_all_documents(tables),
    )
    return activity.drop("message_id")
