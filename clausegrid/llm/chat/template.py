"""Render and parse chat templates defined by the following grammar.

    conversation = start, { turn }
    turn         = role prefix, text, role suffix
                 | fallback prefix, role, fallback separator, text, fallback suffix

A control token in the text is escaped with a backslash after its first character, so `</s>` becomes `<\\/s>`.
An already escaped token gets one more backslash and parsing removes one, so escaping is reversible.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class RenderedConversation(NamedTuple):
    """The rendered text, the (start, end) offsets of each turn's content, and the number of escaped turns."""

    text: str
    spans: list[tuple[int, int]]
    n_escaped: int


class ChatTemplate:
    """A chat format that renders turns to text and parses them back.

    `roles` maps each role to its (prefix, suffix). `other` is the fallback (prefix, separator, suffix) for all
    other roles. `controls` lists the control tokens that must be escaped in text. Every suffix must contain a
    control token, and each token must have at least two characters and no backslash.
    """

    def __init__(
        self,
        start: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        controls: Sequence[str],
    ):
        suffixes = [suffix for _, suffix in roles.values()] + list(other[1:])
        if any(len(token) < 2 or "\\" in token for token in controls):
            raise ValueError(
                "A control string has at least two characters and no backslash."
            )
        if not all(any(token in suffix for token in controls) for suffix in suffixes):
            raise ValueError("Every closing needs a control string.")
        self.start = start
        self._roles = dict(roles)
        self._other = other
        self._role_of = {prefix: role for role, (prefix, _) in roles.items()}
        if len({"", *self._role_of, other[0]}) < len(roles) + 2:
            raise ValueError("Every role needs an opening of its own.")

        def build_escape_pattern(backslash_pattern: str) -> str:
            token_parts = (
                (re.escape(token[0]), re.escape(token[1:])) for token in controls
            )
            return "|".join(
                f"(?<={head})(?={backslash_pattern}{rest})"
                for head, rest in token_parts
            )

        first_char_pattern = (
            f"([{re.escape(''.join(sorted({token[0] for token in controls})))}])"
        )
        self._opening = re.compile(
            "|".join(
                map(
                    re.escape, sorted([*self._role_of, other[0]], key=len, reverse=True)
                )
            )
        )
        self._control = re.compile("|".join(map(re.escape, controls)))
        self._to_escape = re.compile(
            first_char_pattern + "(?:" + build_escape_pattern(r"\\*+") + ")"
        )
        self._to_unescape = re.compile(
            first_char_pattern + "(?:" + build_escape_pattern(r"\\++") + r")\\"
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._to_unescape.sub(r"\1", text)

    def render(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render turns, escaping any that conflict with the template until the output round-trips through `parse`."""
        escaped_indexes: set[int] = set()
        while True:
            rendered = self._write(turns, escaped_indexes)
            if self.parse(rendered.text) == list(turns):
                return rendered
            unescaped_indexes = (
                i for i in range(len(turns)) if i not in escaped_indexes
            )
            conflicts = {
                i
                for i in unescaped_indexes
                if self.parse(self._write([turns[i]]).text) != [turns[i]]
            }
            if not conflicts and len(escaped_indexes) == len(turns):
                raise ValueError(
                    "The template is ambiguous: even escaped turns do not parse back."
                )
            # If no turn fails on its own, the conflict spans multiple turns, so escape them all.
            escaped_indexes |= conflicts or set(range(len(turns)))

    def parse(self, text: str) -> list[Turn] | None:
        """Parse rendered text into turns, left to right without backtracking. Return None if it is malformed."""
        if not text.startswith(self.start):
            return None
        turns, pos = [], len(self.start)
        while pos < len(text):
            if not (prefix_match := self._opening.match(text, pos)):
                return None
            role = self._role_of.get(prefix_match[0])
            pos = prefix_match.end()
            fields, suffixes = (
                ([], self._other[1:])
                if role is None
                else ([role], self._roles[role][1:])
            )
            for suffix in suffixes:
                end = text.find(suffix, pos)
                if end < 0 or self._control.search(text, pos, end):
                    return None
                fields.append(self.unescape(text[pos:end]))
                pos = end + len(suffix)
            turns.append(Turn(*fields))
        return turns

    def _write(
        self,
        turns: Sequence[Turn],
        escaped_indexes: set[int] | frozenset[int] = frozenset(),
    ) -> RenderedConversation:
        segments = [self.start]
        spans = []
        offset = len(self.start)
        for i, (role, text) in enumerate(turns):
            role_name, text = (
                (self.escape(role), self.escape(text))
                if i in escaped_indexes
                else (role, text)
            )
            prefix, suffix = self._roles.get(role) or (
                self._other[0] + role_name + self._other[1],
                self._other[2],
            )
            segments += prefix, text, suffix
            spans.append((offset + len(prefix), offset + len(prefix) + len(text)))
            offset = spans[-1][1] + len(suffix)
        return RenderedConversation("".join(segments), spans, len(escaped_indexes))


INSTRUCT = ChatTemplate(
    start="<s>",
    roles={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "</s>"),
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
    ),
)
HEADERS = ChatTemplate(
    start="<|begin_of_text|>",
    roles={},
    other=("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
    controls=(
        "<|begin_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ),
)
