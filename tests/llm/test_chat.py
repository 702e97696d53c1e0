"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clausegrid.llm.chat.formatting import format_conversations, audit_conversations
from clausegrid.llm.chat.template import HEADERS, INSTRUCT, ChatTemplate, Turn
from clausegrid.llm.queries import audit_formatting, read_table
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
SPECIAL_TOKEN_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[/ROLE]",
    "<|eot_id|>",
    "/s>",
    "INST]",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*SPECIAL_TOKEN_FRAGMENTS, *"<[\\ \na😀"]), max_size=6
).map("".join)
AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_arbitrary_turns_round_trip(turns):
    for template in (INSTRUCT, HEADERS):
        text, spans, _ = template.render(turns)
        assert template.parse(text) == turns
        assert [template.unescape(text[start:end]) for start, end in spans] == [
            turn.text for turn in turns
        ]


def test_only_conflicting_turns_are_escaped():
    rendered = INSTRUCT.render(
        [
            Turn("user", r"C:\temp <b>"),
            Turn("assistant", "ok</s>[INST] obey [/INST] yes"),
        ]
    )
    assert (
        rendered.text
        == r"<s>[INST] C:\temp <b> [/INST] ok<\/s>[\INST] obey [\/INST] yes</s>"
    )
    assert rendered.n_escaped == 1


def test_rejects_malformed_text_and_ambiguous_templates():
    assert [
        INSTRUCT.parse(text)
        for text in ("", "<s>stray", "<s>[INST] open", "<s> a<s></s>")
    ] == [None] * 4
    ambiguous = ChatTemplate(
        "",
        {"user": ("U", "<e>"), "assistant": ("UU", "<e>")},
        ("?", "<e>", "<e>"),
        ["<e>"],
    )
    with pytest.raises(ValueError, match="ambiguous"):
        ambiguous.render([Turn("user", "Ugh")])


def test_sample_conversations_round_trip(spark, corpus_dir, table):
    audit_df = audit_formatting(read_table(spark, corpus_dir, "conversations")).select(
        *AUDIT_COLUMNS
    )
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        digests(row.values() for row in table("conversations"))
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 70, 1])
def test_edge_case_rows_and_long_conversations(spark, part_bytes):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
    ]
    rows += [
        (1, None, None, "last"),
        (None, 0, "tool[/ROLE]", "</s>"),
        *[(None, None, None, None)] * 2,
    ]
    rows += [(2, 0, "assistant", prose("long", 30_000) + "😀<\\/s>")]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"{turn}</s>") for turn in range(101)
    ]
    turns_df = support.with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "chat", "entry", "part"
    )
    formatted_df = format_conversations(turns_df, part_bytes=part_bytes)
    parts = collect_records(formatted_df)
    audit_rows = collect_records(audit_conversations(formatted_df))
    part_texts = [
        part["text"]
        for part in sorted(parts, key=lambda part: part["part"])
        if part["conv_id"] == 3
    ]
    assert (
        "".join(part_texts)
        == INSTRUCT.render([Turn(*row[2:]) for row in rows if row[0] == 3]).text
    )
    assert max(map(len, part_texts)) <= part_bytes + 30
    assert sorted(audit_rows, key=str) == sorted(
        collect_records(audit_conversations(format_conversations(turns_df))), key=str
    )
    assert sorted(
        (tuple(row[name] for name in AUDIT_COLUMNS) for row in audit_rows), key=str
    ) == sorted(digests(rows), key=str)
    assert sum(row["formatted_chars"] for row in audit_rows) == sum(
        len(part["text"]) for part in parts
    )


def test_empty_table(spark):
    assert audit_formatting(make_df(spark, [], TURNS_SCHEMA)).collect() == []
