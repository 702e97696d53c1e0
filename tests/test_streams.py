"""Streaming results do not depend on chunking, arrival order, batch boundaries or restarts.

The replies in these tests are synthetic.
"""

import json
import os
import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from clausegrid.operators.reviews import generation
from clausegrid.plans.feeds import jobs
from clausegrid.sources import schemas
from clausegrid.sources.job import Job
from clausegrid.sources.tables import Location, Tables
from clausegrid.streaming import replies
from clausegrid.streaming.feed import FILES_PER_BATCH_SETTING
from clausegrid.streaming.id_sets import pack_ids, unpack_ids
from clausegrid.streaming.quotas import Quota
from clausegrid.streaming.sequencing import Event
from tests.brute_force.feeds import get_complete_lines
from tests.brute_force.values import parse
from tests.support.compare import rows_of
from tests.support.dataset import column, at_minute

END = {"event_type": "end"}


def read_state_store(spark, output, name, **options):
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{output}/checkpoints/{name}")
    )


def test_complete_lines_are_emitted_immediately_up_to_a_sequence_gap(
    spark, data, output
):
    events = data.stream(
        "extract",
        "r",
        '{"column_index":0}\n{"colu',
        "mn_",
        'index":1}\n{"column_index":2}',
        END,
    )
    for batch_seqs, columns in (([0, 2], [0]), ([1, 0], [0, 1]), ([3], [0, 1, 2])):
        data.rows[schemas.STREAM_EVENTS] = [events[seq] for seq in batch_seqs]
        assert rows_of(
            jobs.stream_result_lines(spark, data.write(), output), "column_index"
        ) == [(n,) for n in columns]


def test_text_after_a_terminal_event_starts_a_new_line(spark, data, output):
    events = data.stream(
        "extract",
        "r",
        '{"column_index":1}',
        {"event_type": "error"},
        ' x\n{"column_index":2}',
        END,
    )
    for batch, expected in ((events[:2], [(0, 1)]), (events[2:], [(0, 1), (2, 2)])):
        data.rows[schemas.STREAM_EVENTS] = batch
        assert (
            rows_of(
                jobs.stream_result_lines(spark, data.write(), output),
                "line_no",
                "column_index",
            )
            == expected
        )
    assert (
        "RocksDB"
        in Path(output, "checkpoints/stream_result_lines/offsets/0").read_text()
    )


def test_multi_batch_run_decodes_the_event_log_only_twice(
    spark, data, output, monkeypatch
):
    data.add(schemas.REVIEWS, "r", columns_config=[column(0), column(1)])
    for document_id, flag in zip("abcd", ("red", "green", "red", None)):
        data.document(document_id, pages=["Text"])
        data.add(schemas.CELLS, document_id=document_id)
        if flag:
            data.stream(
                "extract",
                "r",
                json.dumps({"column_index": 0, "flag": flag}),
                END,
                document_id=document_id,
            )
        data.write()
    monkeypatch.setattr(
        generation, "recorded_answers", Mock(wraps=generation.recorded_answers)
    )
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    rows = rows_of(
        jobs.stream_review(session, data.path, output),
        "document_id",
        "answered",
        "failed",
        "red_flags",
    )
    assert rows == [("a", 1, 1, 1), ("b", 1, 1, 0), ("c", 1, 1, 1), ("d", 0, 2, 0)]
    assert (
        len(Location(spark, output).commits),
        generation.recorded_answers.call_count,
    ) == (4, 2)


def test_single_document_batch_reads_one_partition_and_no_stored_tables(
    spark, data, output
):
    data.add(schemas.REVIEWS, "r", columns_config=[column(0)])
    for n in range(100):
        data.add(schemas.CELLS, document_id=f"d{n}")
        data.stream("extract", "r", '{"column_index": 0}', END, document_id=f"d{n}")
    data.document("d0")
    jobs.stream_review(spark, data.write(), output)

    # Deliberately corrupt every file that the next batch must not read, preserving its size.
    (lookup_dir,) = Path(output).glob("lookups/stream_review/open_positions/*")
    ((partition_id,),) = rows_of(
        spark.read.parquet(str(lookup_dir)).filter("document_id = 'd1'"), "partition"
    )
    other_partitions = [
        path
        for path in lookup_dir.glob("partition=*")
        if path.name != f"partition={partition_id}"
    ]
    table_dirs = [
        path
        for pattern in ("tabular_*", "matter_*")
        for path in Path(output).parent.rglob(pattern)
    ]
    for file in (
        file
        for folder in other_partitions + table_dirs
        for file in folder.glob("*.parquet")
    ):
        file.write_bytes(bytes(file.stat().st_size))
    data.document("d1")
    assert rows_of(
        jobs.stream_review(spark, data.write(), output), "document_id", "answered"
    ) == [("d0", 1), ("d1", 1)]
    assert len(other_partitions) > 20


def test_reingested_document_only_fills_unanswered_cells(spark, data, output):
    def run_review(summary, *column_indexes):
        reply = "\n".join(
            json.dumps({"column_index": index, "summary": summary})
            for index in column_indexes
        )
        jobs.stream_review(spark, data.path, output, model=lambda _: reply)
        return [
            parse(content or "{}").get("summary")
            for _, content in rows_of(Tables(spark, output).cells, *columns)
        ]

    columns = "column_index", "content"
    data.add(schemas.REVIEWS, "r", columns_config=[column(0), column(1)])
    data.add(schemas.CELLS)
    data.document("d", pages=["Text"])
    path = data.write()
    assert run_review("first", 0) == ["first", None]
    job = Job(spark, "touch", path, path)
    job.commit(upsert={schemas.DOCUMENTS: job.documents})
    assert run_review("second", 0, 1) == ["first", "second"]


def test_batch_updates_state_only_for_streams_it_advances(spark, data, output):
    streams = [data.stream("extract", "r", "a", "b") for _ in range(20)]
    for batch in ([events[0] for events in streams], [streams[3][1], streams[4][0]]):
        data.rows[schemas.STREAM_EVENTS] = batch
        jobs.stream_result_lines(spark, data.write(), output)
    change_feed_options = {
        "readChangeFeed": True,
        "changeStartBatchId": 1,
        "changeEndBatchId": 1,
    }
    changes_df = read_state_store(
        spark,
        output,
        "stream_result_lines",
        stateVarName="progress",
        **change_feed_options,
    )
    assert rows_of(changes_df, "user_map_key.stream_id") == [
        (streams[3][0]["stream_id"],)
    ]


def test_quota_audit_state_scales_with_windows_not_requests(spark, data, output):
    for ids in (range(6_000), range(4_000, 10_000)):
        for request_id in ids:
            data.add(
                schemas.REQUEST_LOG,
                request_id,
                ts=at_minute(request_id // 5_000 * 600),
                client_ip="192.0.2.1",
            )
        counts_df = jobs.stream_quota_windows(spark, data.write(), output)
    assert rows_of(counts_df, "requests") == [(5_000,)] * 2
    id_sets = rows_of(
        read_state_store(
            spark, output, "stream_quota_windows", operatorId=1, stateVarName="seen"
        ),
        "value.ids",
    )
    assert (
        len(id_sets)
        == read_state_store(spark, output, "stream_quota_windows", operatorId=0).count()
        == 2
    )
    assert all(len(packed) < 5_000 / 8 for (packed,) in id_sets)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1).map(sorted))
def test_id_packing_round_trips(ids):
    assert unpack_ids(pack_ids(np.array(ids, np.int64))).tolist() == ids


def test_batch_retry_after_commit_is_idempotent(spark, data, output, monkeypatch):
    def commit_then_fail(job, original_commit=Job.commit, **kwargs):
        original_commit(job, **kwargs)
        raise RuntimeError("stopped")

    quotas = [Quota("all", 1, 15)]
    data.request("list_projects", client_ip="192.0.2.1", ts=at_minute(1))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Job, "commit", commit_then_fail)
        jobs.stream_quota_windows(spark, data.write(), output, quotas=quotas)
    data.request("list_projects", client_ip="192.0.2.1", ts=at_minute(14))
    counts_df = jobs.stream_quota_windows(spark, data.write(), output, quotas=quotas)
    assert rows_of(counts_df, "window_start", "requests", "over_limit") == [
        (at_minute(0), 2, True)
    ]
    assert len(Location(spark, output).commits) == 2


def test_requests_within_the_watermark_are_counted_even_from_an_old_file(
    spark, data, output
):
    def ingest_and_count(*minutes, modified=None):
        for minute in minutes:
            data.request("list_projects", client_ip="192.0.2.1", ts=at_minute(minute))
        latest_file = max(Path(data.write(), "request_log.parquet").iterdir())
        os.utime(latest_file, modified)
        counts_df = jobs.stream_quota_windows(
            spark, data.path, output, max_delay=timedelta(hours=6)
        )
        return dict(rows_of(counts_df, "window_start", "requests"))

    assert ingest_and_count(600) == {at_minute(600): 1}
    assert ingest_and_count(0, 300, 601, modified=(1, 1)) == {
        at_minute(300): 1,
        at_minute(600): 2,
    }


def test_watermark_evicts_state_for_idle_streams(spark, data, output):
    def count_state_rows():
        return read_state_store(
            spark, output, "stream_visible_text", stateVarName="progress"
        ).count()

    data.stream("chat", "c", "an early reply", END)
    later_event = {
        "channel": "chat",
        "target_id": "c",
        "seq": 0,
        "event_type": "end",
        "ts": at_minute(600),
    }
    data.add(schemas.STREAM_EVENTS, 10_000, **later_event)
    texts_df = jobs.stream_visible_text(
        spark, data.write(), output, max_delay=timedelta(hours=1)
    )
    assert rows_of(texts_df, "visible_text") == [("",), ("an early reply",)]
    assert count_state_rows() == 1


@st.composite
def chunked_replies(draw):
    text = "".join(
        draw(
            st.lists(
                st.sampled_from(
                    ["a", "🙂", "\n", "<CITA", "TIONS>", "<CITATIONS>", " some prose "]
                )
            )
        )
    )
    split_points = sorted(draw(st.lists(st.integers(0, len(text)))))
    return text, [
        text[start:end] for start, end in pairwise([0, *split_points, len(text)])
    ]


def fold_incrementally(processor, chunks):
    """Yield the output rows for each event, serializing and restoring the processor's state between events."""
    for seq, (event_type, text) in enumerate(
        [*(("content_delta", chunk) for chunk in chunks), ("end", "")]
    ):
        processor = type(processor)(**json.loads(json.dumps(vars(processor))))
        yield from processor.feed([Event(seq, event_type, text, None, None)])


@settings(deadline=None, database=None)
@given(chunked_replies())
def test_output_is_independent_of_chunking(reply):
    text, chunks = reply
    assert list(fold_incrementally(replies.LineAssembler(), chunks)) == list(
        enumerate(text.splitlines())
    )
    visible_text = "".join(
        fragment
        for _, fragment, *_ in fold_incrementally(replies.VisibleTextFilter(), chunks)
    )
    assert visible_text == text.partition("<CITATIONS>")[0]


@st.composite
def batched_events(draw):
    """Generate a sequence with terminal events at arbitrary positions, and the same events split into batches."""
    chunks = [
        '{"column_',
        'index":1}',
        '{"column_index":2}',
        "\n",
        " ",
        "junk",
        "<CITA",
        "TIONS>",
    ]
    payloads = [
        *(("content_delta", chunk) for chunk in chunks),
        ("end", ""),
        ("error", ""),
        ("tool_call_start", ""),
    ]
    sampled_payloads = draw(st.lists(st.sampled_from(payloads), min_size=1))
    events = [
        Event(seq, *payload, None, None) for seq, payload in enumerate(sampled_payloads)
    ]
    boundaries = sorted({0, len(events), *draw(st.sets(st.integers(0, len(events))))})
    return events, [events[start:end] for start, end in pairwise(boundaries)]


@settings(deadline=None, database=None, max_examples=500)
@given(batched_events())
def test_output_is_independent_of_batching_with_arbitrary_terminal_events(example):
    def process_batches(batches):
        assembler = replies.LineAssembler()
        text_filter = replies.VisibleTextFilter()
        parsed = [
            (line_no, parse(line))
            for batch in batches
            for line_no, line in assembler.feed(batch)
        ]
        visible_text = "".join(
            fragment for batch in batches for _, fragment, *_ in text_filter.feed(batch)
        )
        return [line for line in parsed if line[1]], visible_text

    events, batches = example
    rows, visible_text = process_batches(batches)
    assert (rows, visible_text) == process_batches([events]) and len(dict(rows)) == len(
        rows
    )


@settings(deadline=None, database=None, max_examples=500)
@given(batched_events())
def test_lines_are_independent_of_chunking_around_terminal_events(example):
    events, _ = example
    single_char_events = [
        event._replace(text=text) for event in events for text in event.text or [""]
    ]
    for chunked_events in (events, single_char_events):
        assert list(replies.LineAssembler().feed(chunked_events)) == get_complete_lines(
            events
        )
