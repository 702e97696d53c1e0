"""Tests for the output of the chat jobs."""

import json

from pyspark.sql import functions as F

from clausegrid.operators.chats.messages import build_transcripts
from clausegrid.plans.chats.jobs import (
    annotate_turns,
    answer_chats,
    rename_chats,
    title_chats,
)
from clausegrid.sources.schemas import CHANGE_LOG, MESSAGES, TOOL_RESULTS
from clausegrid.sources.tables import Tables
from tests.brute_force.values import get, parse
from tests.support.compare import assert_same_rows, rows_of
from tests.support.dataset import at_minute

TOOL_EVENTS = ("doc_read", "doc_find", "doc_edited", "doc_created", "doc_replicated")


def test_stored_tool_events_include_the_created_version(spark, data, output):
    # The turn is synthetic test data.
    data.add(MESSAGES)
    proposal = {"edit_id": "e", "deleted_text": "old", "inserted_text": "new"}
    for event in data.stream(
        "chat",
        "c",
        *(
            {"event_type": event_type}
            for event_type in ("doc_created", "doc_edited", "doc_read", "end")
        ),
    ):
        version = {
            "document_id": "d",
            "version_id": f"v{event['seq']}",
            "version_number": event["seq"],
        }
        data.add(
            TOOL_RESULTS,
            event["stream_id"],
            seq=event["seq"],
            annotations=[None, proposal],
            **version,
        )
    annotate_turns(spark, data.write(), output)
    ((content,),) = rows_of(
        Tables(spark, output).messages.filter("role = 'assistant'"), "content"
    )
    edited_version = {"document_id": "d", "version_id": "v1", "version_number": 1}
    assert json.loads(content) == [
        {
            "type": "doc_created",
            "document_id": "d",
            "version_id": "v0",
            "version_number": 0,
        },
        {
            "type": "doc_edited",
            **edited_version,
            "annotations": [
                {"type": "edit_data", **proposal, **edited_version, "status": "pending"}
            ],
        },
        {"type": "doc_read"},
    ]


def test_turns_are_stored_in_stream_order_regardless_of_start_time(spark, data, output):
    data.add(MESSAGES)
    for text, start in (("first", 30), ("second", 10), ("third", 10), ("fourth", 40)):
        data.stream("chat", "c", text, {"event_type": "end"}, ts=at_minute(start))
    answer_chats(spark, data.write(), output)
    stored = Tables(spark, output).messages.filter("role = 'assistant'")
    timestamps, contents = zip(*sorted(rows_of(stored, "created_at", "content")))
    assert [json.loads(content)[0]["text"] for content in contents] == [
        "first",
        "second",
        "third",
        "fourth",
    ]
    assert (timestamps[0], len(set(timestamps)), timestamps[-1]) == (
        at_minute(30),
        4,
        at_minute(40),
    )


def test_only_owner_can_rename_chat_and_latest_title_wins(spark, data, output):
    for chat_id, review_id in (
        ("c", None),
        ("c", None),
        ("other", None),
        ("grid", "r"),
    ):
        data.add(MESSAGES, chat_id=chat_id, review_id=review_id, chat_title="Old")
    expected = {
        data.change(
            "rename_chat", "c", {"title": "Tied"}, ts=at_minute(900)
        ): "renamed",
        data.change(
            "rename_chat", "c", {"title": "\u00a0Last\n"}, ts=at_minute(900)
        ): "renamed",
        data.change("rename_chat", "c", {"title": "Earlier"}): "renamed",
        data.change(
            "rename_chat", "c", {"title": "Mine"}, user_id="bob", ts=at_minute(901)
        ): "denied",
        data.change("rename_chat", "c", {"title": "Anyone"}, user_id=None): "denied",
        **{
            data.change("rename_chat", chat_id, {"title": "New"}): "denied"
            for chat_id in ("grid", "gone", None)
        },
        **{
            data.change("rename_chat", "c", body): "blank"
            for body in ({"title": " "}, {"title": 7}, {}, None)
        },
    }
    data.change("rename_chat", "c", '{"title": "Cut off')
    data.rows[CHANGE_LOG] *= 2
    assert_same_rows(
        rows_of(rename_chats(spark, data.write(), output), "request_id", "outcome"),
        expected.items(),
    )
    assert rename_chats(spark, data.path, output).isEmpty()
    stored = rows_of(Tables(spark, output).messages, "chat_id", "chat_title")
    assert stored == [("c", "Last"), ("c", "Last"), ("grid", "Old"), ("other", "Old")]


def test_generated_title_does_not_overwrite_user_title(spark, data, output):
    # The model-generated titles are synthetic test data.
    for chat_id in ("c", "other"):
        data.add(MESSAGES, chat_id=chat_id, chat_title="Old")
        data.stream("title", chat_id, "Proposed", {"event_type": "end"})
    data.change("rename_chat", "c", {"title": "Chosen"})
    rename_chats(spark, data.write(), output)
    titles = rows_of(
        title_chats(spark, data.path, output), "chat_id", "title", "origin"
    )
    assert titles == [("c", "Chosen", "stored"), ("other", "Proposed", "model")]


def test_transcript_can_be_split_by_a_grouping_column(spark, data):
    # These turns are synthetic test data.
    for hour, text in ((0, "one"), (1, "two"), (30, "three")):
        data.add(MESSAGES, content=json.dumps(text), created_at=at_minute(60 * hour))
    by_day = build_transcripts(
        Tables(spark, data.write()).messages.withColumn("day", F.day("created_at")),
        "day",
    )
    assert rows_of(by_day, "day", "transcript") == [
        (1, "user: one\n\nuser: two"),
        (2, "user: three"),
    ]
