"""Deliver each stream's events to a fold exactly once and in order, despite duplicates or out-of-order arrival.

Streams with adjacent ids are bucketed into one Python call, but each has its own map state entry. A micro-batch
reads and rewrites only the entries of streams for which it has new events.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import accumulate, count, pairwise, repeat, starmap
from math import isnan
from operator import attrgetter
from typing import ClassVar, NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from clausegrid.streaming.condensing import OTHER_CHANNEL_HEAD, in_runs
from clausegrid.streaming.state import ExpiringStateProcessor, with_max_delay

# Streams whose ids differ only in this many low-order bits share a bucket.
_BUCKET_BITS = 7


class Event(NamedTuple):
    """A single event, or a run of consecutive text chunks starting at `seq`. Chunk `lengths` are set only for runs."""

    seq: int
    event_type: str
    text: str
    filename: str | None
    query: str | None
    lengths: Sequence[int] | None = None

    @property
    def last_seq(self) -> int:
        return self.seq + len(self.lengths) - 1 if self.lengths else self.seq

    def apart(self) -> Iterator["Event"]:
        """Split a run into its individual events."""
        spans = pairwise(accumulate(self.lengths or [len(self.text)], initial=0))
        for seq, (start, end) in zip(count(self.seq), spans):
            yield self._replace(seq=seq, text=self.text[start:end], lengths=None)


class Fold(Protocol):
    """A dataclass whose JSON-serializable fields hold a stream's state between micro-batches.

    A fold that reads only the reply text lists the other event types it handles in SIGNALS. A fold that needs every
    event in full sets SIGNALS to None.
    """

    OUTPUT: ClassVar[str]
    SIGNALS: ClassVar[tuple[str, ...] | None]

    def feed(self, events: list[Event]) -> Iterable[tuple]:
        """Process the stream's next events and return rows matching the OUTPUT schema."""


@dataclass
class _StreamProgress:
    """Sequencing state for one stream. `head` holds the channel, target and document from its row 0."""

    head: list | None = None
    next_seq: int = 0
    waiting: list = field(default_factory=list)
    fold: dict = field(default_factory=dict)

    def release(self, incoming: Iterable[tuple]) -> list[Event]:
        """Return the next contiguous events, dropping duplicates and buffering events after a sequence gap."""
        pending = [
            event
            for event in starmap(Event, (*self.waiting, *incoming))
            if event.last_seq >= self.next_seq
        ]
        ready_events, self.waiting = [], []
        for event in _iter_unseen_events(pending, self.next_seq):
            if event.seq == self.next_seq:
                ready_events.append(event)
                self.next_seq = event.last_seq + 1
            else:
                self.waiting.append(event)
        return ready_events


def _iter_unseen_events(events: Iterable[Event], next_seq: int) -> Iterator[Event]:
    """Yield deduplicated events in order from `next_seq` onward, splitting runs that are only partly new."""
    for event in sorted(events, key=attrgetter("seq")):
        if (last_seq := event.last_seq) < next_seq:
            continue
        if event.seq >= next_seq:
            yield event
        else:
            yield from (chunk for chunk in event.apart() if chunk.seq >= next_seq)
        next_seq = last_seq + 1


class _StreamBucket:
    """Processes one micro-batch for a bucket of streams with adjacent ids.

    Streams on other channels are tracked by id only, in `others`. `load` fetches the saved progress of a stream in
    `followed`, and `changed` collects the progress to write back.
    """

    def __init__(
        self,
        channel: str,
        load: Callable[[int], str] | None,
        tracked_ids: Iterable[int] = (),
        excluded_ids: Iterable[int] = (),
    ):
        self._channel = channel
        self._load = load
        self.followed = set(tracked_ids)
        self.others = set(excluded_ids)
        self._heads = {}
        self._arrived = defaultdict(set)
        self.changed = {}
        self.latest_ms = 0

    def receive(self, batch: pd.DataFrame) -> None:
        if "ts_ms" in batch:
            self.latest_ms = max(self.latest_ms, int(batch["ts_ms"].max()))
        fields = {
            name: batch[name].tolist() if name in batch else repeat(None)
            for name in Event._fields
        }
        fields["lengths"] = (
            None if lengths is None else tuple(lengths.tolist())
            for lengths in fields["lengths"]
        )
        # A null id turns the whole column into floats. Nulls stay NaN, which never compares equal, so each such row
        # is treated as a separate stream.
        stream_ids = [
            raw_id if isnan(raw_id) else int(raw_id)
            for raw_id in batch["stream_id"].tolist()
        ]
        for stream_id, head, event in zip(
            stream_ids, batch["head"].tolist(), zip(*fields.values())
        ):
            if head is not None:
                self._heads[stream_id] = json.loads(head)
                if self._heads[stream_id][0] != self._channel:
                    self.others.add(stream_id)
            if stream_id not in self.others:
                self._arrived[stream_id].add(event)

    def advance(self, fold_type: type[Fold]) -> Iterator[tuple]:
        for stream_id in self._arrived.keys() - self.others:
            saved_json = self._load(stream_id) if stream_id in self.followed else "{}"
            progress = _StreamProgress(**json.loads(saved_json))
            progress.head = self._heads.get(stream_id, progress.head)
            if ready_events := progress.release(self._arrived[stream_id]):
                fold = fold_type(**progress.fold)
                yield from (
                    (stream_id, *progress.head[1:], *row)
                    for row in fold.feed(ready_events)
                )
                progress.fold = vars(fold)
            if (progress_json := json.dumps(vars(progress))) != saved_json:
                self.changed[stream_id] = progress_json


class _SequencingProcessor(ExpiringStateProcessor):
    def __init__(
        self, channel: str, fold_type: type[Fold], max_delay: timedelta | None
    ):
        super().__init__(max_delay)
        self.output = StructType.fromDDL(
            f"stream_id bigint, target_id string, document_id string, {fold_type.OUTPUT}"
        )
        self._channel = channel
        self._fold_type = fold_type

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._progress = handle.getMapState(
            "progress", "stream_id bigint", "saved string"
        )
        # Tracking which streams have an entry avoids a state lookup for each new stream.
        self._members = handle.getValueState("members", "ids string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        (members_json,) = self._members.get() or ("[]",)
        bucket = _StreamBucket(self._channel, self._load, *json.loads(members_json))
        output_rows = self.folded(bucket, rows)
        for stream_id, progress_json in bucket.changed.items():
            self._progress.updateValue((stream_id,), (progress_json,))
        for stream_id in bucket.followed & bucket.others:
            self._progress.removeKey((stream_id,))
        tracked_ids = (bucket.followed | bucket.changed.keys()) - bucket.others
        if (
            new_members_json := json.dumps([sorted(tracked_ids), sorted(bucket.others)])
        ) != members_json:
            self._members.update((new_members_json,))
        self.keep_after(bucket.latest_ms, timerValues)
        yield output_rows

    def folded(
        self, bucket: _StreamBucket, batches: Iterable[pd.DataFrame]
    ) -> pd.DataFrame:
        for batch in batches:
            bucket.receive(batch)
        return pd.DataFrame(
            list(bucket.advance(self._fold_type)),
            columns=self.output.names,
            dtype=object,
        )

    def forget(self) -> None:
        self._progress.clear()
        self._members.clear()

    def _load(self, stream_id: int) -> str:
        return self._progress.getValue((stream_id,))[0]


def fold_streams(
    events: DataFrame,
    channel: str,
    fold_type: type[Fold],
    output_mode: str,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Apply a fold to each stream on a channel, prefixing its output with stream_id, target_id and document_id.

    Accepts batch or streaming input. Without `max_delay`, late events are always processed and every stream retains a
    small amount of state. With it, rows behind the watermark are dropped and idle streams are evicted, which bounds
    the state size.
    """
    processor = _SequencingProcessor(channel, fold_type, max_delay)
    df = _prune_events(
        with_max_delay(events, max_delay), channel, is_timed=bool(max_delay)
    )
    if fold_type.SIGNALS is not None:
        df = _mask_non_reply_events(df, fold_type.SIGNALS)
    # Lateness is evaluated per row, so events are merged into runs only when there is no watermark.
    if not max_delay:
        df = df.mapInArrow(
            in_runs,
            StructType([*df.schema, StructField("lengths", ArrayType(IntegerType()))]),
        )
    buckets = df.withColumn(
        "bucket", F.zeroifnull(F.shiftright("stream_id", _BUCKET_BITS))
    ).groupBy("bucket")
    if not events.isStreaming:
        return buckets.applyInPandas(
            lambda batch: processor.folded(_StreamBucket(channel, None), [batch]),
            processor.output,
        )
    return buckets.transformWithStateInPandas(
        processor, processor.output, output_mode, processor.time_mode
    )


def _prune_events(events: DataFrame, channel: str, is_timed: bool) -> DataFrame:
    """Select the columns that folds need and exclude grid feeds, the only streams that are not bounded replies.

    Row 0 of a stream on another channel gets OTHER_CHANNEL_HEAD and carries no target, document or text.
    """
    is_head = F.col("seq") == 0
    is_other_head = is_head & ~F.col("channel").eqNullSafe(channel)
    head = F.to_json(F.array("channel", "target_id", "document_id"))
    time_columns = ("ts", F.unix_millis("ts").alias("ts_ms")) if is_timed else ()
    return events.where("channel <> 'grid' OR event_type <> 'line'").select(
        "stream_id",
        "seq",
        "event_type",
        F.when(is_other_head | F.isnull("text"), "")
        .otherwise(F.col("text"))
        .alias("text"),
        "filename",
        "query",
        F.when(is_other_head, OTHER_CHANNEL_HEAD).when(is_head, head).alias("head"),
        *time_columns,
    )


def _mask_non_reply_events(events: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Keep only the reply text and the signal events, without their payloads.

    Other events become empty chunks, which keep the sequence free of gaps and can be merged into runs.
    """
    event_type = F.col("event_type")
    return events.drop("filename", "query").withColumns(
        {
            "event_type": F.when(event_type.isin(*signals), event_type).otherwise(
                "content_delta"
            ),
            "text": F.when(event_type == "content_delta", F.col("text")).otherwise(""),
        }
    )
