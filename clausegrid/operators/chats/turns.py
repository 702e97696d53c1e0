"""Convert recorded assistant turns into stored messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.citations import text_before_citation_block
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import json_array_text
from clausegrid.functions.lists import collect_in_order
from clausegrid.operators.common.hot_groups import with_row_number, with_running_max
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.models.recordings import assemble_streams, get_stream_headers

# Maps each tool's start event type to its completion event type.
TOOL_COMPLETIONS = {
    "doc_read_start": "doc_read",
    "doc_find_start": "doc_find",
    "doc_edited_start": "doc_edited",
    "doc_created_start": "doc_created",
    "doc_replicate_start": "doc_replicated",
}
# Maps each delta event type to the block type that its consecutive chunks are merged into.
TEXT_BLOCKS = {"content_delta": "content", "reasoning_delta": "reasoning"}


def get_recorded_turns(events: DataFrame, chats: DataFrame) -> DataFrame:
    """Assemble the given chats' streams, adding the chat columns and the `message_id` each will be stored under."""
    event_fields = (
        "event_type",
        "IF(event_type = 'reasoning_delta', text, NULL) AS thought",
        "filename",
        "query",
    )
    streams = assemble_streams(
        events, get_stream_headers(events, "chat"), "chat_id", event_fields
    )
    turns = streams.drop("document_id", "column_index").join(
        prepare_for_skew_join(chats), "chat_id"
    )
    return turns.withColumn("message_id", stable_id("assistant message", "stream_id"))


def get_unsaved_turns(
    events: DataFrame, chats: DataFrame, messages: DataFrame
) -> DataFrame:
    return get_recorded_turns(events, chats).join(
        messages.select("message_id"), "message_id", "left_anti"
    )


def broken_turns(turns: DataFrame) -> DataFrame:
    """Return incomplete turns: those that failed, were truncated or are missing an event."""
    return turns.filter("NOT is_complete").selectExpr(
        "stream_id",
        "chat_id",
        "IF(is_closed, 'failed', 'cut_off') AS reason",
        "size(events) AS event_count",
    )


def build_turn_contents(turns: DataFrame, tool_results: DataFrame) -> DataFrame:
    """Build each turn's visible `answer`, `reasoning`, `tool_calls` count and stored JSON `content`.

    Each tool call starts a new segment. Text from a segment's citation block onward is hidden, even if the
    tag spans several text blocks. Tool events are enriched with fields from `tool_results`.
    """
    visible_text_sql = "left(block.prose, visible_chars - block.earlier_chars)"
    blocks_json_sql = f"""transform(blocks, block -> CASE
        WHEN {visible_text_sql} <> '' THEN to_json(struct('content' AS type, {visible_text_sql} AS text))
        WHEN block.thought <> '' THEN to_json(struct('reasoning' AS type, block.thought AS text))
        WHEN block.event_type IN {tuple(TOOL_COMPLETIONS.values())}
        THEN to_json(struct(
            block.event_type AS type, block.filename AS filename, block.query AS query,
            block.document_id AS document_id, block.version_id AS version_id,
            block.version_number AS version_number, block.edits AS annotations)) END)"""
    blocks = _merge_chunks(turns).join(tool_results, ["stream_id", "seq"], "left")
    segments = _group_into_segments(blocks).withColumn(
        "answer", text_before_citation_block(F.array_join("blocks.prose", ""))
    )
    segments = with_columns_computed_once(
        segments, visible_chars=F.length("answer")
    ).withColumns(
        {
            "reasoning": F.array_join("blocks.thought", ""),
            "stored": F.expr(blocks_json_sql),
        }
    )
    ordered_segments = collect_in_order(
        F.struct("answer", "reasoning", "stored"), "segment"
    )
    return segments.groupBy("stream_id").agg(
        F.array_join(ordered_segments["answer"], "").alias("answer"),
        F.array_join(ordered_segments["reasoning"], "").alias("reasoning"),
        F.max("segment").cast("int").alias("tool_calls"),
        json_array_text(F.flatten(ordered_segments["stored"])).alias("content"),
    )


def with_turn_number(new_messages: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `turn_number` to new assistant messages, continuing from the chat's count of stored assistant messages."""
    stored_counts = messages.filter("role = 'assistant'").groupBy("chat_id").count()
    with_counts = new_messages.join(
        prepare_for_skew_join(stored_counts), "chat_id", "left"
    )
    return with_counts.withColumn(
        "turn_number", F.expr("int(coalesce(count, 0)) + rank")
    )


def build_assistant_messages(
    turns: DataFrame, annotations: DataFrame, tool_results: DataFrame
) -> DataFrame:
    """Convert turns to message rows with their content, annotations and `rank` within the chat."""
    annotations_json = json_array_text(collect_in_order("annotation", "entry_no"))
    turn_annotations = annotations.groupBy("stream_id").agg(
        annotations_json.alias("annotations")
    )
    with_content = turns.drop("events", "created_at").join(
        build_turn_contents(turns, tool_results), "stream_id"
    )
    messages = with_content.join(_assign_creation_times(turns), "stream_id").join(
        turn_annotations, "stream_id", "left"
    )
    return messages.withColumns(
        {"chat_title": F.col("title"), "role": F.lit("assistant")}
    )


def _assign_creation_times(turns: DataFrame) -> DataFrame:
    """Return (stream_id, rank, created_at), using each turn's start time or, if later, just after the previous message."""
    earliest = F.expr(
        "greatest(unix_micros(started_at), unix_micros(last_at) + 1) AS earliest"
    )
    ranked = with_row_number(
        turns.select("chat_id", "stream_id", earliest),
        "rank",
        ["chat_id"],
        ["stream_id"],
    )
    with_base_time = with_running_max(
        ranked, "base", F.expr("earliest - rank"), ["chat_id"], ["stream_id"]
    )
    return with_base_time.selectExpr(
        "stream_id", "rank", "timestamp_micros(base + rank) AS created_at"
    )


def _merge_chunks(turns: DataFrame) -> DataFrame:
    """Return one row per block: a run of consecutive text chunks of the same type, or any other single event."""
    block_starts = F.expr(
        f"""array_compact(transform(events, (event, n) -> IF(
            event.event_type IN {tuple(TEXT_BLOCKS)} AND event.event_type = get(events, n - 1).event_type, NULL, n)))"""
    )
    block_events_sql = (
        "slice(events, start + 1, coalesce(get(starts, n + 1), size(events)) - start)"
    )
    blocks_sql = f"""inline(transform(starts, (start, n) -> named_struct(
        'seq', start,
        'event_type', events[start].event_type,
        'filename', events[start].filename,
        'query', events[start].query,
        'prose', array_join({block_events_sql}.chunk, ''),
        'thought', array_join({block_events_sql}.thought, ''))))"""
    return with_columns_computed_once(
        turns.select("stream_id", "events"), starts=block_starts
    ).selectExpr("stream_id", blocks_sql)


def _group_into_segments(blocks: DataFrame) -> DataFrame:
    """Collect each segment's `blocks` in order, with each block's character offset in the segment's text."""
    turn_window = Window.partitionBy("stream_id").orderBy("seq")
    segment_window = Window.partitionBy("stream_id", "segment").orderBy("seq")
    result_cols = "document_id", "version_id", "version_number", "edits"
    block = F.struct(
        "event_type",
        "prose",
        "thought",
        "filename",
        "query",
        *result_cols,
        "earlier_chars",
    )
    return (
        blocks.withColumn(
            "segment",
            F.count_if(F.col("event_type") == "tool_call_start").over(turn_window),
        )
        .withColumn(
            "earlier_chars",
            F.sum(F.length("prose")).over(segment_window).cast("int")
            - F.length("prose"),
        )
        .groupBy("stream_id", "segment")
        .agg(collect_in_order(block, "seq").alias("blocks"))
    )
