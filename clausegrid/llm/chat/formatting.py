"""Format a table of chat turns as training text with loss masks, and audit the output."""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from clausegrid.llm.chat.template import INSTRUCT, ChatTemplate, Turn
from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.frames import save
from clausegrid.operators.common.hot_groups import with_running_sum
from clausegrid.session import apply_runtime_defaults

_ROWS_PER_BATCH = 256
# Approximate overhead of the template delimiters per turn.
_TURN_BYTES = 32
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": _SPANS_TYPE, "n_escaped": pa.int64()}
)
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_escaped": pa.int64(),
}


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render turns (conv_id, turn, role, text) as (conv_id, part, whole, text, loss_spans, n_escaped).

    Every `text` is validated by a round-trip parse. `loss_spans` holds one half-open code point range for the text
    of each turn in `loss_roles`. A conversation produces one row with `whole` set to true unless it exceeds roughly
    `part_bytes`. Larger conversations are split at turn boundaries, with spans relative to each part. Concatenating
    the parts in `part` order reproduces the unsplit text exactly, so only the first part has the start token.

    Turns are sorted by turn (nulls last), with ties broken by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null conv_id form one conversation. A turn's text is never split or
    truncated, other columns are ignored, and empty input produces empty output.
    """
    apply_runtime_defaults(turns_df.sparkSession)
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", text_of("role"), text_of()
    ).alias("entry")
    # Wrap conv_id in a struct to make the join key null-safe.
    entries_df = turns_df.select(F.struct("conv_id").alias("chat"), entry)
    entry_bytes = (
        F.octet_length("entry.role") + F.octet_length("entry.text") + _TURN_BYTES
    )

    def render(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for parts in _iter_row_batches(
            pa.record_batch(list(batch), ["entries", "part"]) for batch in batches
        ):
            yield pa.array(
                [_format_conversation(template, loss_roles, **part) for part in parts],
                _FORMATTED_TYPE,
            )

    def format_parts(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name != "entry"]
        grouped_df = (
            df.repartition(*keys)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        )
        part_exprs = (
            ("part", "false AS whole")
            if "part" in keys
            else ("0L AS part", "true AS whole")
        )
        formatted = F.arrow_udf(render, from_arrow_type(_FORMATTED_TYPE))(
            "entries", "part"
        ).alias("formatted")
        rendered_df = grouped_df.selectExpr(
            "chat.conv_id", *part_exprs, "entries"
        ).select("conv_id", "part", "whole", formatted)
        return rendered_df.select("conv_id", "part", "whole", "formatted.*")

    oversized_df = save(
        entries_df.groupBy("chat")
        .agg(F.sum(entry_bytes).alias("size"))
        .where(f"size > {part_bytes}")
        .select("chat")
    )
    if oversized_df.isEmpty():
        return format_parts(entries_df)
    offsets_df = with_running_sum(
        save(entries_df.join(oversized_df, "chat", "left_semi")),
        "end",
        entry_bytes,
        ["chat"],
        ["entry"],
    )
    split_df = format_parts(
        offsets_df.select(
            "chat",
            F.floor((F.col("end") - entry_bytes) / part_bytes).alias("part"),
            "entry",
        )
    )
    return format_parts(entries_df.join(oversized_df, "chat", "left_anti")).unionByName(
        split_df
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Audit formatted conversations using only their text and loss spans. Return one row per conversation.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` parsed turns. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans, and `formatted_chars` is the total text length. Hashing
    is sequential, so a conversation's parts stream through a single task rather than being collected in memory.
    """
    schema = pa.schema(
        {
            "conv_id": to_arrow_type(formatted_df.schema["conv_id"].dataType),
            **_AUDIT_FIELDS,
        }
    )
    audit = partial(_audit_batches, template=template, schema=schema)
    input_df = formatted_df.select(
        "conv_id", "part", "whole", "text", "loss_spans", "n_escaped"
    )
    sorted_parts_df = (
        input_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    whole_df, split_df = (
        df.mapInArrow(audit, from_arrow_schema(schema))
        for df in (input_df.where("whole"), sorted_parts_df)
    )
    return whole_df.unionByName(split_df)


def _iter_row_batches(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _format_conversation(
    template: ChatTemplate, loss_roles: Collection[str], entries: list[dict], part: int
) -> dict:
    turns = [Turn(entry["role"], entry["text"]) for entry in entries]
    text, spans, n_escaped = template.render(turns)
    offset = len(template.start) if part else 0
    loss_spans = [
        (start - offset, end - offset)
        for turn, (start, end) in zip(turns, spans)
        if turn.role in loss_roles
    ]
    return {"text": text[offset:], "loss_spans": loss_spans, "n_escaped": n_escaped}


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for rows in _iter_row_batches(batches) for row in rows),
        itemgetter("conv_id"),
    )
    audit_rows = (
        {"conv_id": conv_id, **_digest(parts, template)}
        for conv_id, parts in conversations
    )
    while rows := list(islice(audit_rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest(parts: Iterator[dict], template: ChatTemplate) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_escaped"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        if (
            turns := template.parse(
                (template.start if part["part"] else "") + part["text"]
            )
        ) is None:
            raise ValueError(
                f"Conversation {part['conv_id']} was not formatted with this template."
            )
        loss_text = "".join(
            template.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, count in zip(
            counts, (len(turns), len(loss_text), len(part["text"]), part["n_escaped"])
        ):
            counts[name] += count
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
