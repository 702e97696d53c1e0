"""Map-side compaction of reply events, reducing the rows that are shuffled and then folded one at a time.

Operates on whole Arrow batches. Batch boundaries affect only the number of output rows.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Sentinel `head` value for streams that are not on the selected channel.
OTHER_CHANNEL_HEAD = "[null]"
_CHUNK_TYPES = ("content_delta", "reasoning_delta")


def in_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicates and other channels, then merge consecutive text chunks of the same stream and type into runs.

    A run is its first row with the concatenated text of all its chunks. The added `lengths` column, null for a single
    event, holds each chunk's length so that the run can be split if another batch duplicates part of it.
    """
    for events in _drop_other_channel_events(map(_sort_and_deduplicate, batches)):
        is_same_type = _increases_by(
            pc.index_in(events["event_type"], pa.array(_CHUNK_TYPES)), by=0
        )
        continues_run = pc.and_(
            pc.and_(_follows_previous_event(events, by=1), is_same_type),
            events["head"].is_null(),
        )
        run_starts = pc.indices_nonzero(pc.invert(continues_run))
        offsets = pa.array([*run_starts.to_pylist(), len(events)], pa.int32())
        texts = events["text"]
        chunks = pa.ListArray.from_arrays(offsets, texts)
        is_single_event = pc.equal(chunks.value_lengths(), 1)
        lengths = pa.ListArray.from_arrays(
            offsets, pc.utf8_length(texts).cast(pa.int32()), mask=is_single_event
        )
        run_texts = pc.binary_join(chunks, pa.scalar("", texts.type))
        runs = events.take(run_starts).set_column(
            events.schema.get_field_index("text"), "text", run_texts
        )
        yield runs.append_column("lengths", lengths)


def _sort_and_deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
    events = batch.sort_by([("stream_id", "ascending"), ("seq", "ascending")])
    return events.filter(pc.invert(_follows_previous_event(events, by=0)))


def _drop_other_channel_events(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only row 0 of each stream on another channel, which tells the stateful step to ignore that stream.

    A stream's channel is determined by row 0 alone, not by each row's own value. An excluded stream is tracked only
    while it appears in every batch, so at most one batch's ids are held in memory.
    """
    excluded_ids = []
    for events in batches:
        stream_ids = events["stream_id"]
        is_other_head = pc.equal(events["head"], OTHER_CHANNEL_HEAD).fill_null(False)
        excluded_ids += stream_ids.filter(is_other_head).to_pylist()
        is_excluded = pc.is_in(
            stream_ids, pa.array(excluded_ids, stream_ids.type), skip_nulls=True
        )
        excluded_ids = stream_ids.filter(is_excluded).unique().to_pylist()
        if filtered := events.filter(pc.or_(is_other_head, pc.invert(is_excluded))):
            yield filtered


def _follows_previous_event(events: pa.RecordBatch, by: int) -> pa.BooleanArray:
    """Return whether each row has the previous row's `stream_id` and a `seq` exactly `by` higher."""
    return pc.and_(
        _increases_by(events["stream_id"], by=0), _increases_by(events["seq"], by)
    )


def _increases_by(values: pa.Array, by: int) -> pa.BooleanArray:
    """Return whether each value equals the previous value plus `by`, or false if either is missing."""
    return pc.equal(pc.pairwise_diff(values), by).fill_null(False)
