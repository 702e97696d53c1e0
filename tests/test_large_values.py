"""Tests that results stay correct for large files, JSON values, texts and lists. All test data is synthetic."""

import hashlib
import json
import random

import pyarrow as pa
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.operators.common.parsing import with_parsed_json
from clausegrid.operators.redlines import planning
from clausegrid.operators.reviews.generation import recorded_answers
from clausegrid.plans.access.queries import recent_chats
from clausegrid.plans.reviews.queries import split_extraction_requests
from clausegrid.sources.dumps import read_dump, write_dump
from clausegrid.sources.schemas import CELLS, MESSAGES, REVIEWS, VERSIONS
from clausegrid.sources.tables import Tables
from tests.support.compare import rows_of
from tests.support.dataset import column
from tests.support.word import build_plain_docx


def test_16_mb_file_round_trips_through_dump_and_load(spark, data, output):
    content = bytes(range(256)) * 65_536
    data.document("d", content)
    write_dump(Tables(spark, data.write()).read(VERSIONS), VERSIONS, output)
    loaded = read_dump(spark, VERSIONS, output).select(
        "reason", F.sha2("content", 256).alias("digest")
    )
    assert rows_of(loaded) == [(None, hashlib.sha256(content).hexdigest())]


def test_json_parsing_stays_strict_with_a_21_million_character_string(spark):
    endings = spark.createDataFrame(
        [("}",), ("},",), (", 'b': 1}",), (",}",)], "ending string"
    ).coalesce(1)
    text = F.expr(
        """'{"a": "' || lpad('"' || ending, 21000001 + length(ending), 'x')"""
    )
    parsed = with_parsed_json(endings, "value", text)
    lengths = parsed.select(
        "ending", F.length(json_string("value", "a")).alias("length")
    )
    assert dict(rows_of(lengths)) == {
        "}": 21_000_000,
        "},": None,
        ", 'b': 1}": None,
        ",}": None,
    }


def test_split_requests_cover_a_long_text_exactly(spark, data):
    texts = {
        "empty": "",
        "exact": "é" * 120_000,
        "long": "🙂" * 120_000 + "b" * 120_000 + "rest",
    }
    data.add(REVIEWS, "r", columns_config=[column(0)])
    for document_id, text in texts.items():
        data.document(document_id, build_plain_docx(text))
        data.add(CELLS, document_id=document_id)
    parts = rows_of(
        split_extraction_requests(spark, data.write()),
        "document_id",
        "part_no",
        "part_count",
        "prompt",
    )
    assert [part[:3] for part in parts] == [
        ("empty", 0, 1),
        ("exact", 0, 1),
        *(("long", n, 3) for n in range(3)),
    ]
    chunks = (
        prompt.partition("<document>\n")[2].removesuffix("\n</document>\n")
        for *_, prompt in parts
    )
    assert "".join(chunks) == "".join(texts.values())


def test_recent_chats_respects_a_large_limit(spark, data):
    for n in range(150):
        data.add(MESSAGES, chat_id=f"c{n}")
    assert recent_chats(spark, data.write(), limit=120).count() == 120


def test_recorded_answers_are_assembled_only_for_requested_rows(spark, data):
    for document_id in ("open", "finished"):
        data.stream(
            "extract",
            "r",
            json.dumps({"column_index": 0}) + "\n",
            document_id=document_id,
        )
    pending = spark.sql("SELECT 'r' AS review_id, 'open' AS document_id")
    answers = recorded_answers(Tables(spark, data.write()).stream_events, pending)
    assert rows_of(answers, "document_id") == [("open",)]


def planned_outcomes(spark, spans):
    """Plan a replacement for each (start, end) span of one paragraph, in order, and return the outcomes."""
    edits = spark.createDataFrame(
        pa.table([range(len(spans)), *zip(*spans)], ["request_id", "start", "end"])
    )
    span_cols = (
        "'d' AS document_id",
        "0 AS para_idx",
        "int(start) AS start_offset",
        "int(end) AS end_offset",
    )
    text_cols = (
        "repeat('a', int(end - start)) AS found",
        "'b' AS replace",
        "'' AS context_before",
        "'' AS context_after",
    )
    request_cols = (
        "request_id",
        "0 AS edit_no",
        "timestamp_seconds(0) AS ts",
        "'anchored' AS outcome",
    )
    edit_plan = planning.build_edit_plan(
        edits.selectExpr(*span_cols, *text_cols, *request_cols, "0 AS last_revision_id")
    )
    return edit_plan.orderBy("request_id").toArrow()["outcome"].to_pylist()


def test_50_000_spans_skip_the_fold_when_disjoint_and_resolve_when_overlapping(
    spark, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(planning, "_first_come", None)
        patched.setattr(planning, "_granted_by_fold", None)
        assert (
            planned_outcomes(spark, [(2 * n, 2 * n + 2) for n in range(50_000)])
            == ["applied"] * 50_000
        )
    assert (
        planned_outcomes(spark, [(n, n + 2) for n in range(50_000)])
        == ["applied", "overlap"] * 25_000
    )


def test_clustered_span_outcomes_match_brute_force(spark):
    rng, applied_spans, expected = random.Random(0), [], []
    spans = [
        (start := rng.randrange(3_000), start + rng.choice([0, 0, 1, 2, 3, 9]))
        for _ in range(2_000)
    ]
    for start, end in spans:
        is_disjoint = not any(
            other_end > start and other_start < end
            for other_start, other_end in applied_spans
        )
        applied_spans += [(start, end)] * is_disjoint
        expected.append("applied" if is_disjoint else "overlap")
    assert planned_outcomes(spark, spans) == expected
