"""Reference implementations that compute the final output of the streaming jobs."""

from tests.brute_force.reviews import generate_reviews
from tests.brute_force.values import first, get, parse_model_answer, parse, trim
from tests.brute_force.world import group_by_key


def stream_review(world):
    computed_rows = (
        row
        for row in generate_reviews(world)
        if row[3] != "kept" and world.live_of[row[0]]
    )
    for key, rows in group_by_key(computed_rows, lambda row: row[:2]).items():
        outcomes = [row[3] for row in rows]
        flags = [row[5] for row in rows]
        yield *key, len(rows), outcomes.count("done"), outcomes.count(
            "error"
        ), flags.count("red")


def get_complete_lines(events):
    text = ""
    for event in events:
        if event.event_type == "content_delta":
            text += event.text or ""
        elif event.event_type in ("end", "error") and text[-1:] not in ("", "\n"):
            text += "\n"
    return list(enumerate(text.split("\n")[:-1]))


def stream_result_lines(world):
    for stream in world.streams("extract"):
        head = stream.head
        for line_no, line in get_complete_lines(stream.events):
            if (
                col_idx := get(record := parse(trim(line)), "column_index", int)
            ) is not None:
                yield head.stream_id, line_no, head.target_id, head.document_id, col_idx, *parse_model_answer(
                    record, "summary"
                )


def stream_visible_text(world):
    for stream in world.streams("chat"):
        visible_segments = [
            segment.partition("<CITATIONS>")[0] for segment in stream.segments
        ]
        hidden_count = sum("<CITATIONS>" in segment for segment in stream.segments)
        if not stream.complete and "<CITATIONS>" not in stream.segments[-1]:
            visible_segments[-1] = visible_segments[-1][:-10]
        yield stream.head.stream_id, stream.head.target_id, "".join(
            visible_segments
        ), hidden_count, stream.complete


def stream_turn_blocks(world):
    for stream in world.streams("chat"):
        blocks, previous_type = [], None
        for event in stream.events:
            event_type, seq = event.event_type, event.seq
            if event_type in ("content_delta", "reasoning_delta"):
                if event_type != previous_type:
                    blocks.append(
                        [event_type.removesuffix("_delta"), "", None, None, seq, None]
                    )
                blocks[-1][1] += event.text or ""
                blocks[-1][5] = seq
            elif event_type.startswith("doc_") and event_type.endswith("_start"):
                completion_type = event_type.removesuffix("_start").replace(
                    "replicate", "replicated"
                )
                blocks.append(
                    [completion_type, None, event.filename, event.query, seq, None]
                )
            else:
                candidates = (
                    b
                    for b in reversed(blocks)
                    if b[5] is None and (b[0], b[2]) == (event_type, event.filename)
                )
                if block := first(
                    b
                    for b in candidates
                    if event_type != "doc_find" or b[3] == event.query
                ):
                    block[5] = seq
            previous_type = event_type
        yield from (
            (stream.head.stream_id, block_no, *block)
            for block_no, block in enumerate(blocks)
        )
