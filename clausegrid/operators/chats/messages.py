"""Extract chats, text, transcripts and citation markers from stored messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.citations import extract_marker_numbers
from clausegrid.functions.json_values import json_list, json_long, json_string
from clausegrid.functions.lists import collect_in_order, find_first_index
from clausegrid.functions.text import joined, empty_if_null
from clausegrid.operators.common.parsing import with_parsed_json

MESSAGE_ORDER = ("created_at", "message_id")


def extract_chats(messages: DataFrame) -> DataFrame:
    """Return one row per chat with its first message's owner, project, review, title and timestamp, plus `last_at`."""
    sort_key = F.struct(*MESSAGE_ORDER)
    return messages.groupBy("chat_id").agg(
        *(
            F.min_by(name, sort_key).alias(name)
            for name in ("user_id", "project_id", "review_id")
        ),
        F.min_by("chat_title", sort_key).alias("title"),
        F.min("created_at").alias("created_at"),
        F.max("created_at").alias("last_at"),
    )


def document_chats(messages: DataFrame) -> DataFrame:
    """Return the document chats, meaning those without a `review_id`."""
    return extract_chats(messages).filter(F.isnull("review_id"))


def extract_review_chats(messages: DataFrame) -> DataFrame:
    return extract_chats(messages).filter(F.isnotnull("review_id"))


def with_message_text(messages: DataFrame) -> DataFrame:
    """Add parsed `events` for assistant messages and `text` for all messages (empty if the content is malformed).

    User text is stored as a JSON string. Assistant text is concatenated from the message's content events.
    """
    events = F.when(F.col("role") == "assistant", json_list("parsed"))
    text_chunks = F.transform(
        "events",
        lambda event: F.when(
            json_string(event, "type") == "content", json_string(event, "text")
        ),
    )
    text = F.when(F.col("role") == "user", json_string("parsed")).otherwise(
        F.array_join(text_chunks, "")
    )
    parsed = with_parsed_json(messages, "parsed", "content")
    return (
        parsed.withColumn("events", events)
        .withColumn("text", empty_if_null(text))
        .drop("parsed")
    )


def build_transcripts(messages: DataFrame, *split_by: str) -> DataFrame:
    """Build a plain-text transcript of each chat, in message order.

    A transcript is a single value and must fit in one row. For longer chats, pass extra grouping columns in
    `split_by`, such as a date, to get one transcript per group.
    """
    entries = collect_in_order(
        joined(F.col("role"), ": ", F.col("text")), *MESSAGE_ORDER
    )
    by_chat = with_message_text(messages).groupBy("chat_id", *split_by)
    return by_chat.agg(
        F.count("*").cast("int").alias("message_count"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("last_at"),
        F.array_join(entries, "\n\n").alias("transcript"),
    )


def resolve_citation_markers(messages: DataFrame) -> DataFrame:
    """Match each citation marker number in a reply to the first annotation with that `ref`, if any. Needs no shuffle."""
    replies = with_parsed_json(
        with_message_text(messages.filter("role = 'assistant'")), "notes", "annotations"
    )
    markers = (
        replies.withColumn("notes", json_list("notes"))
        .withColumn(
            "refs",
            F.transform("notes", lambda annotation: json_long(annotation, "ref")),
        )
        .select(
            "message_id",
            "notes",
            "refs",
            F.posexplode(extract_marker_numbers("text")).alias("ordinal", "number"),
        )
        .withColumn("ref", F.col("number").try_cast("bigint"))
        .withColumn(
            "annotation_no", find_first_index("refs", lambda ref: ref == F.col("ref"))
        )
    )
    matched_annotation = F.get("notes", "annotation_no")
    return markers.select(
        "message_id",
        "ordinal",
        "ref",
        F.isnotnull("annotation_no").alias("linked"),
        "annotation_no",
        json_string(matched_annotation, "document_id").alias("document_id"),
        json_string(matched_annotation, "quote").alias("quote"),
    )
