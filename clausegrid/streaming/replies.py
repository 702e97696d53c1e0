"""Incremental processing of streamed model replies. On batch input, each operator returns its final rows."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import groupby
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.citations import BLOCK_START
from clausegrid.functions.lists import collect_in_order
from clausegrid.operators.chats.turns import TEXT_BLOCKS, TOOL_COMPLETIONS
from clausegrid.operators.reviews.generation import parse_answer_lines
from clausegrid.streaming.sequencing import Event, fold_streams


def result_lines(events: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Parse cell results from extraction replies, emitting each in append mode as soon as its line is complete."""
    lines = fold_streams(events, "extract", LineAssembler, "append", max_delay)
    return parse_answer_lines(lines.withColumnRenamed("target_id", "review_id"))


def visible_pieces(events: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Emit chat reply text in append mode once it is known to be outside any citation block."""
    return fold_streams(events, "chat", VisibleTextFilter, "append", max_delay).withColumnRenamed("target_id", "chat_id")


def concat_visible_text(pieces: DataFrame) -> DataFrame:
    """Concatenate each stream's emitted pieces in order and return the text with the stream's latest state."""
    return pieces.groupBy("stream_id", "chat_id").agg(
        F.array_join(collect_in_order("text", "last_seq"), "").alias("visible_text"),
        F.max("hidden_segments").alias("hidden_segments"),
        F.max("is_complete").alias("is_complete"),
    )


def turn_blocks(events: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Emit the text, reasoning and tool blocks of chat replies in update mode."""
    return fold_streams(events, "chat", TurnBlockBuilder, "update", max_delay)


@dataclass
class LineAssembler:
    """Reassembles chunks into lines. A line ends at a newline or, if it is not empty, at any end or error event.

    Text after such an event starts a new line, so a line never changes once it has been emitted.
    """

    OUTPUT: ClassVar[str] = "line_no int, line string"
    SIGNALS: ClassVar[tuple[str, ...]] = ("end", "error")

    lines_done: int = 0
    tail: str = ""

    def feed(self, events: list[Event]) -> Iterable[tuple]:
        lines, buffer = [], [self.tail]
        for event in events:
            if event.event_type == "content_delta":
                first, *rest = event.text.split("\n")
                buffer.append(first)
                if rest:
                    lines += "".join(buffer), *rest[:-1]
                    buffer = rest[-1:]
            elif event.event_type in self.SIGNALS and any(buffer):
                lines.append("".join(buffer))
                buffer = []
        first_line_no, self.lines_done, self.tail = self.lines_done, self.lines_done + len(lines), "".join(buffer)
        return enumerate(lines, first_line_no)


@dataclass
class VisibleTextFilter:
    """Emits each segment's text up to its citation tag, buffering trailing characters that could start a tag."""

    OUTPUT: ClassVar[str] = "last_seq int, text string, hidden_segments int, is_complete boolean"
    SIGNALS: ClassVar[tuple[str, ...]] = ("tool_call_start", "end")

    held: str = ""
    is_hiding: bool = False
    hidden_segments: int = 0
    is_complete: bool = False

    def feed(self, events: list[Event]) -> Iterable[tuple]:
        visible_chunks = []
        for run in events:
            # After the end event, text is not buffered between chunks, even if they were merged into one run.
            for event in run.apart() if self.is_complete else [run]:
                if event.event_type == "content_delta" and not self.is_hiding:
                    visible_chunks.append(self._take(event.text))
                elif event.event_type == "tool_call_start":
                    visible_chunks.append(self._flush())
                    self.is_hiding = False
                elif event.event_type == "end":
                    self.is_complete = True
                if self.is_complete:
                    visible_chunks.append(self._flush())
        return [(events[-1].last_seq, "".join(visible_chunks), self.hidden_segments, self.is_complete)]

    def _take(self, chunk: str) -> str:
        text, tag, _ = (self._flush() + chunk).partition(BLOCK_START)
        if tag:
            self.is_hiding = True
            self.hidden_segments += 1
            return text
        self.held = text[1 - len(BLOCK_START) :]
        return text.removesuffix(self.held)

    def _flush(self) -> str:
        buffered_text, self.held = self.held, ""
        return buffered_text


@dataclass
class TurnBlockBuilder:
    """Folds events into blocks and returns those that changed. Only open blocks are kept in state."""

    OUTPUT: ClassVar[str] = (
        "block_no int, kind string, text string, filename string, query string, first_seq int, last_seq int"
    )
    SIGNALS: ClassVar[None] = None

    blocks_opened: int = 0
    open_text: dict | None = None
    open_tools: list[dict] = field(default_factory=list)

    def feed(self, events: list[Event]) -> Iterable[tuple]:
        updated_blocks = []
        for event_type, group in groupby(events, lambda event: event.event_type):
            if event_type in TEXT_BLOCKS:
                updated_blocks.append(self._add_text(TEXT_BLOCKS[event_type], list(group)))
            else:
                self.open_text = None
                updated_blocks += map(self._use_tool, group)
        return {block["block_no"]: tuple(block.values()) for block in updated_blocks if block}.values()

    def _add_text(self, kind: str, chunks: list[Event]) -> dict:
        if not self.open_text or self.open_text["kind"] != kind:
            self.open_text = self._open(kind, chunks[0].seq, text="")
        self.open_text["text"] += "".join([chunk.text for chunk in chunks])
        self.open_text["last_seq"] = chunks[-1].last_seq
        return self.open_text

    def _use_tool(self, event: Event) -> dict | None:
        if kind := TOOL_COMPLETIONS.get(event.event_type):
            self.open_tools.append(self._open(kind, event.seq, filename=event.filename, query=event.query))
            return self.open_tools[-1]
        return self._close_tool(event)

    def _open(self, kind: str, seq: int, **details: str | None) -> dict:
        block = dict.fromkeys(column.split()[0] for column in self.OUTPUT.split(","))
        block.update(details, block_no=self.blocks_opened, kind=kind, first_seq=seq)
        self.blocks_opened += 1
        return block

    def _close_tool(self, event: Event) -> dict | None:
        for block in reversed(self.open_tools):
            query_matches = block["kind"] != "doc_find" or block["query"] == event.query
            if block["kind"] == event.event_type and block["filename"] == event.filename and query_matches:
                self.open_tools.remove(block)
                return block | {"last_seq": event.seq}
        return None
