"""Reassemble recorded model replies from their streamed events.

A stream's events are its distinct rows in `seq` order, from 0 up to the first gap. Its channel and subject come from
row 0. Streams without a row 0 are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.text import count_occurrences
from clausegrid.operators.common.hot_groups import (
    get_max_group_rows,
    with_row_number,
    with_running_sum,
)
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.sources.scratch import materialize

_CHUNK_EXPR = "IF(event_type = 'content_delta', text, NULL) AS chunk"


def get_stream_headers(events: DataFrame, channel: str) -> DataFrame:
    """Return the id and subject columns of each stream on a channel. The result may contain duplicates."""
    first_events = events.filter((F.col("seq") == 0) & (F.col("channel") == channel))
    return first_events.select("stream_id", "target_id", "document_id", "column_index")


def get_latest_attempts(headers: DataFrame, *subject_cols: str) -> DataFrame:
    """Return the highest stream_id for each target and subject."""
    return headers.groupBy("target_id", *subject_cols).agg(
        F.max("stream_id").alias("stream_id")
    )


def assemble_streams(
    events: DataFrame,
    selected_streams: DataFrame,
    target: str,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per selected stream with its subject, `started_at`, `events` and concatenated `reply`.

    `is_complete` means the stream reached an end event, and `is_closed` an end or error event. Each event holds its
    reply `chunk` and the fields defined by the SQL expressions in `extra_exprs`. Only selected streams are aggregated,
    duplicates are dropped before the shuffle, and each stream is a single model reply, so it fits in one row.
    """
    header_expr = (
        f"struct(target_id AS {target}, document_id, column_index, ts AS started_at)"
    )
    event_fields = ", ".join(("seq", _CHUNK_EXPR, *extra_exprs))
    aggregated = (
        _filter_stream_events(events, selected_streams)
        .groupBy("stream_id")
        .agg(
            F.expr(f"any_value(IF(seq = 0, {header_expr}, NULL), true) AS head"),
            F.expr(f"sort_array(collect_set(struct({event_fields}))) AS found"),
            F.expr("min(IF(event_type = 'end', seq, NULL)) AS end_seq"),
            F.expr("min(IF(event_type IN ('end', 'error'), seq, NULL)) AS closing_seq"),
        )
    )
    has_no_gap = "element_at(found, -1).seq = size(found) - 1"
    contiguous_events = F.expr(
        f"IF({has_no_gap}, found, filter(found, (event, n) -> event.seq = n))"
    )
    return with_columns_computed_once(aggregated, events=contiguous_events).selectExpr(
        "stream_id",
        "head.*",
        "events",
        "array_join(events.chunk, '') AS reply",
        "(end_seq < size(events)) IS TRUE AS is_complete",
        "(closing_seq < size(events)) IS TRUE AS is_closed",
    )


def get_recorded_lines(
    events: DataFrame, selected_streams: DataFrame, target: str
) -> DataFrame:
    """Return (target, document_id, line_no, line) for each reply line in the selected streams."""
    # If no stream exceeds the limit, Parquet statistics answer this check without scanning any events.
    if events.filter(
        f"event_type = 'content_delta' AND seq >= {get_max_group_rows(events.sparkSession)}"
    ).isEmpty():
        return split_reply_lines(
            assemble_streams(events, selected_streams, target), target, "document_id"
        )
    return _assemble_long_stream_lines(
        _filter_stream_events(events, selected_streams)
    ).withColumnRenamed("target_id", target)


def split_reply_lines(streams: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each reply into (line_no, line). Text after the last newline is kept only if the stream `is_closed`."""
    complete_lines_expr = "IF(is_closed, lines, slice(lines, 1, size(lines) - 1))"
    split_replies = streams.withColumn("lines", F.split("reply", "\n"))
    return split_replies.selectExpr(
        *keep_cols, f"posexplode({complete_lines_expr}) AS (line_no, line)"
    )


def _filter_stream_events(events: DataFrame, selected_streams: DataFrame) -> DataFrame:
    return events.filter("seq >= 0").join(
        selected_streams.select("stream_id"), "stream_id", "left_semi"
    )


def _assemble_long_stream_lines(events: DataFrame) -> DataFrame:
    """Aggregate chunks per line instead of per stream, deriving line numbers from a running count of newlines."""
    chunks = events.selectExpr(
        "stream_id", "seq", "target_id", "document_id", "event_type", _CHUNK_EXPR
    ).distinct()
    contiguous_chunks = with_row_number(
        materialize(chunks), "rank", ["stream_id"], ["seq"]
    ).filter("seq = rank - 1")
    chunks_with_counts = materialize(
        contiguous_chunks.fillna("", ["chunk"]).withColumn(
            "newlines", count_occurrences("chunk", F.lit("\n"))
        )
    )
    streams = chunks_with_counts.groupBy("stream_id").agg(
        *(F.min_by(name, "seq").alias(name) for name in ("target_id", "document_id")),
        F.expr(
            "sum(newlines) + int(bool_or(event_type IN ('end', 'error'))) AS line_count"
        ),
    )
    lines = (
        with_running_sum(
            chunks_with_counts,
            "newlines_so_far",
            F.col("newlines"),
            ["stream_id"],
            ["seq"],
        )
        .select("*", F.posexplode(F.split("chunk", "\n")).alias("place", "piece"))
        .groupBy(
            "stream_id", F.expr("int(newlines_so_far - newlines + place) AS line_no")
        )
        .agg(F.array_join(collect_in_order("piece", "seq"), "").alias("line"))
    )
    complete_lines = lines.join(prepare_for_skew_join(streams), "stream_id").filter(
        "line_no < line_count"
    )
    return complete_lines.select("target_id", "document_id", "line_no", "line")
