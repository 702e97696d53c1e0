"""Tests that condensing events before the shuffle reduces the input to folds without changing results.

The replies are synthetic test data.
"""

import random
from datetime import timedelta
from functools import partial
from itertools import count, takewhile

import pytest
from pyspark.sql import GroupedData

from clausegrid.plans.feeds import jobs
from clausegrid.sources.schemas import STREAM_EVENTS, VISIBLE_TEXT
from clausegrid.sources.tables import Tables
from clausegrid.streaming import replies
from clausegrid.streaming.condensing import OTHER_CHANNEL_HEAD
from clausegrid.streaming.sequencing import Event, fold_streams
from tests.support.compare import assert_same_rows, rows_of

END = {"event_type": "end"}
EMPTY_CONTENT_DELTA = {"event_type": "content_delta"}


def folded(spark, data, channel, fold_type, batch_rows=10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    return fold_streams(
        Tables(session, data.write()).stream_events, channel, fold_type, "append"
    )


@pytest.fixture
def shuffled(spark, data, monkeypatch):
    """Provide a variant of `folded` that returns the shuffle input instead of the fold's output."""
    monkeypatch.setattr(GroupedData, "applyInPandas", lambda grouped, *_: grouped._df)
    return partial(folded, spark, data)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_streams_on_other_channels_shuffle_only_a_blank_first_row(
    data, shuffled, batch_rows
):
    for channel in ("extract", "title", None):
        data.stream(channel, "r", *["some text"] * 30, END, document_id="d")
    data.rows[STREAM_EVENTS].sort(key=lambda row: row["seq"])
    shuffle_input = shuffled("chat", replies.VisibleTextFilter, batch_rows)
    assert (
        rows_of(shuffle_input, "seq", "text", "head")
        == [(0, "", OTHER_CHANNEL_HEAD)] * 3
    )


def test_seq_0_determines_channel_regardless_of_arrival_order(spark, data, output):
    streams = [
        data.stream(channel, "c", "a", "b", "c", END)
        for channel in ("chat", "extract", None) * 2
    ]
    for rows in streams:
        for row, channel in zip(rows[1:], ("extract", None, "chat")):
            row["channel"] = channel
    null_id_rows = [
        data.stream(channel, "n", "Just this, and no more")[0]
        for channel in ("title", "chat")
    ]
    early_rows = [row for rows in streams[:3] for row in rows[:2]] + [
        row for rows in streams[3:] for row in rows[1:]
    ]
    late_rows = [row for rows in streams for row in rows if row not in early_rows]
    for batch in (
        early_rows + [row | {"stream_id": None} for row in null_id_rows],
        late_rows * 2,
    ):
        data.rows[STREAM_EVENTS] = batch
        texts = jobs.stream_visible_text(spark, data.write(), output)
    expected = [(1, "abc", True), (4, "abc", True), (None, "Just this, a", False)]
    assert rows_of(texts, "stream_id", "visible_text", "is_complete") == expected


def add_interleaved_reply(data):
    """Add a chat stream whose citation tag is split by non-content events."""
    details = {"text": "no prose", "filename": "a.pdf", "query": "rent"}
    events = [
        {"event_type": kind, **details}
        for kind in ("reasoning_delta", "doc_find_start", "error", None)
    ]
    call = {"event_type": "tool_call_start", **details}
    return data.stream(
        "chat",
        "c",
        events[0],
        "One <CITA",
        *events,
        EMPTY_CONTENT_DELTA,
        "TIONS>",
        call,
        "two",
        END,
    )


def test_ignored_events_add_no_rows_or_text_to_the_shuffle(data, shuffled):
    add_interleaved_reply(data)
    shuffle_input = shuffled("chat", replies.VisibleTextFilter)
    assert not {"filename", "query"} & set(shuffle_input.columns)
    assert sorted(rows_of(shuffle_input, "seq", "event_type", "text")) == [
        (0, "content_delta", "One <CITATIONS>"),
        (8, "tool_call_start", ""),
        (9, "content_delta", "two"),
        (10, "end", ""),
    ]


@pytest.mark.parametrize("max_delay", [None, timedelta(hours=1)])
def test_ignored_event_leaves_a_sequence_gap_until_it_arrives(
    spark, data, output, max_delay
):
    rows = add_interleaved_reply(data)
    title = data.stream("title", "c", "No chat", END)
    for batch, expected in (
        (rows[:3] + rows[4:] + title, ("", 0, False)),
        (rows[2:5] * 2, ("One two", 1, True)),
    ):
        data.rows[STREAM_EVENTS] = batch
        texts = jobs.stream_visible_text(
            spark, data.write(), output, max_delay=max_delay
        )
        assert rows_of(texts, "visible_text", "hidden_segments", "is_complete") == [
            expected
        ]


def test_consecutive_chunks_are_merged_into_one_event(spark, data):
    class PassthroughFold(replies.LineAssembler):
        def feed(self, events):
            return [(event.seq, event.text) for event in events]

    for letter in "ab":
        data.stream("extract", letter, *letter * 100, END)
    data.rows[STREAM_EVENTS] *= 2
    random.Random(0).shuffle(data.rows[STREAM_EVENTS])
    actual = rows_of(
        folded(spark, data, "extract", PassthroughFold), "target_id", "line_no", "line"
    )
    assert actual == [
        ("a", 0, "a" * 100),
        ("a", 100, ""),
        ("b", 0, "b" * 100),
        ("b", 100, ""),
    ]


@pytest.mark.parametrize(
    "fold_type",
    [replies.LineAssembler, replies.VisibleTextFilter, replies.TurnBlockBuilder],
)
def test_condensed_and_raw_events_produce_the_same_fold_output(spark, data, fold_type):
    rng, expected = random.Random(1), []
    texts = [None, "", "a", "é🙂", "\n", "<CITA", "TIONS>", " some longer prose "]
    event_types = ["reasoning_delta"] * 4 + [
        "end",
        "error",
        "tool_call_start",
        "doc_find_start",
        "doc_find",
        None,
    ]
    for _ in range(150):
        payloads = [
            {
                "event_type": event_type,
                "text": rng.choice(texts),
                "filename": rng.choice("fg"),
                "query": "q",
            }
            for event_type in rng.choices(
                event_types + ["content_delta"] * 30, k=rng.randrange(1, 60)
            )
        ]
        rows = data.stream(
            rng.choice(["chat", "chat", "title"]), rng.choice(["c", None]), *payloads
        )
        rng.choice(rows).update(
            channel=rng.choice(["chat", "cell", None]), event_type="content_delta"
        )
        if rng.random() < 0.3:
            rng.choice(rows)["seq"] = rng.choice([None, -1, 1_000])
        prefix = [
            row
            for _, row in takewhile(
                lambda pair: pair[0] == pair[1]["seq"], zip(count(), rows)
            )
        ]
        if prefix and prefix[0]["channel"] == "chat":
            events = [
                Event(
                    row["seq"],
                    row["event_type"],
                    row["text"] or "",
                    row["filename"],
                    "q",
                )
                for row in prefix
            ]
            expected += [
                (rows[0]["stream_id"], rows[0]["target_id"], None, *row)
                for row in fold_type().feed(events)
            ]
    data.rows[STREAM_EVENTS] += [
        row for row in data.rows[STREAM_EVENTS] if rng.random() < 0.8
    ]
    assert len(expected) > 50
    assert_same_rows(
        rows_of(folded(spark, data, "chat", fold_type, batch_rows=17)), expected
    )


def test_overlapping_event_ranges_are_deduplicated_across_gaps_and_restarts(
    spark, data, output
):
    rows = data.stream(
        "chat",
        "c",
        "One ",
        EMPTY_CONTENT_DELTA,
        "🙂 two ",
        "three ",
        "",
        "four ",
        "five <CITA",
        "TIONS>",
        "[]",
        END,
    )
    for batch in (rows[:3] + rows[5:8], rows[4:7], rows[1:5], rows[6:]):
        data.rows[STREAM_EVENTS] = batch
        texts = jobs.stream_visible_text(spark, data.write(), output)
    assert rows_of(texts, "visible_text", "hidden_segments") == [
        ("One 🙂 two three four five ", 1)
    ]
    assert rows_of(Tables(spark, output).read(VISIBLE_TEXT), "last_seq") == [
        (2,),
        (7,),
        (9,),
    ]


def test_null_stream_id_rows_are_not_merged_and_do_not_affect_other_streams(
    spark, data, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    rows = data.stream("chat", "c", "A first ", "reply", END)
    null_id_rows = [
        row | {"stream_id": None}
        for row in data.stream("chat", "n", "Just this, and no more", "Not this")
    ]
    for batch in (rows[:2] + null_id_rows, rows[2:]):
        data.rows[STREAM_EVENTS] = batch
        texts = jobs.stream_visible_text(session, data.write(), output)
    assert rows_of(texts, "stream_id", "visible_text") == [
        (1, "A first reply"),
        (None, "Just this, a"),
    ]
