"""UDFs that apply edits and revision decisions computed in Spark to Word files."""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from xml.etree.ElementTree import Element

from clausegrid.sources.word.package import (
    INVALID_XML_CHARS,
    REPLACEMENT_CHAR,
    REVISION_TAGS,
    WordFile,
    word_file_udf,
    iter_runs,
)

_REWRITE_RESULT_SCHEMA = "struct<content:binary, text:string, revision_count:int>"
_DELETED_TAGS = {"w:t": "w:delText", "w:instrText": "w:delInstrText"}
_RESTORED_TAGS = {deleted: original for original, deleted in _DELETED_TAGS.items()}


@word_file_udf(_REWRITE_RESULT_SCHEMA)
def settle_revisions(word: WordFile, ordinals: list[int], stays: list[bool]) -> tuple:
    """Resolve the revisions with the given ordinals.

    A revision's content is kept as untracked text if its `stays` flag is true, and removed otherwise.
    """
    revisions = word.revisions()
    parents = {
        child: parent
        for parent in word.root.iter()
        for child in parent
        if child.tag in REVISION_TAGS
    }
    for ordinal, keep_content in sorted(zip(ordinals, stays), reverse=True):
        revision = revisions[ordinal]
        if revision.tag == "w:del":
            for node in revision.iter():
                node.tag = _RESTORED_TAGS.get(node.tag, node.tag)
        parent = parents[revision]
        position = list(parent).index(revision)
        parent[position : position + 1] = list(revision) if keep_content else []
    return _serialize_word_file(word)


@word_file_udf(_REWRITE_RESULT_SCHEMA)
def write_pieces(word: WordFile, pieces: list[dict], author: str, date: str) -> tuple:
    """Replace runs with their pieces (para_idx, child_idx, run_idx, kind, w_id, text), given in reading order.

    Every paragraph child referenced by a piece is rebuilt, which accepts it if it is an existing revision. Pieces
    with a null `child_idx` are appended to their paragraph.
    """
    grouped_pieces = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for piece in pieces:
        grouped_pieces[piece["para_idx"]][piece["child_idx"]][piece["run_idx"]].append(
            piece
        )
    for para_idx, paragraph in enumerate(list(word.paragraphs())):
        if para_idx in grouped_pieces:
            paragraph[:] = _wrap_revisions(
                _rebuild_paragraph(paragraph, grouped_pieces[para_idx]),
                {"w:author": author, "w:date": date},
            )
    return _serialize_word_file(word)


def _serialize_word_file(word: WordFile) -> tuple:
    return word.to_bytes(), "\n".join(word.paragraph_texts()), len(word.revisions())


def _rebuild_paragraph(
    paragraph: Element, pieces_by_child: dict
) -> Iterator[tuple[Element, dict | None]]:
    """Yield the paragraph's new children, each paired with its piece if it is part of a new revision, else None."""
    run_indices = {
        run: run_idx for run_idx, (_, _, run) in enumerate(iter_runs(paragraph))
    }
    edited_indices = [
        child_idx for child_idx in pieces_by_child if child_idx is not None
    ]
    rebuild_range = (
        range(min(edited_indices), max(edited_indices) + 1) if edited_indices else ()
    )
    for child_idx, child in enumerate(paragraph):
        if child_idx not in rebuild_range:
            yield child, None
            continue
        for element in list(child) if child.tag == "w:ins" else [child]:
            if element.tag == "w:r":
                yield from _split_run(
                    element, pieces_by_child[child_idx][run_indices[element]]
                )
            elif element.tag != "w:del":
                yield element, None
    yield from _split_run(Element("w:r"), pieces_by_child[None][None])


def _split_run(
    run: Element, pieces: list[dict]
) -> Iterator[tuple[Element, dict | None]]:
    """Split a run, preserving its formatting. Tabs and breaks are deleted only if they fall inside a deletion."""

    def build_run(children: list[Element]) -> Element:
        new_run = Element("w:r", run.attrib)
        new_run.extend([*run.findall("w:rPr"), *children])
        return new_run

    nodes = deque(
        node for node in run if node.tag != "w:rPr" and (node.tag != "w:t" or node.text)
    )
    for piece in pieces:
        first_text_idx = next(
            (idx for idx, node in enumerate(nodes) if node.tag == "w:t"), 0
        )
        if first_text_idx:
            yield build_run([nodes.popleft() for _ in range(first_text_idx)]), None
        piece_nodes = (
            [_build_text_node(piece["text"])]
            if piece["kind"] == "ins"
            else _take(nodes, len(piece["text"]))
        )
        if piece["kind"] == "del":
            for node in piece_nodes:
                node.tag = _DELETED_TAGS.get(node.tag, node.tag)
        yield build_run(piece_nodes), None if piece["kind"] == "text" else piece
    if nodes:
        yield build_run(list(nodes)), None


def _take(nodes: deque, length: int) -> list[Element]:
    """Remove and return the nodes that hold the next `length` characters."""
    consumed = []
    while length:
        node = nodes.popleft()
        if node.tag == "w:t":
            if len(node.text) > length:
                nodes.appendleft(_build_text_node(node.text[length:]))
            node = _build_text_node(node.text[:length])
            length -= len(node.text)
        consumed.append(node)
    return consumed


def _build_text_node(text: str) -> Element:
    node = Element("w:t", {"xml:space": "preserve"})
    node.text = re.sub(INVALID_XML_CHARS, REPLACEMENT_CHAR, text)
    return node


def _wrap_revisions(
    elements: Iterator[tuple[Element, dict | None]], revision_attrs: dict[str, str]
) -> list[Element]:
    """Wrap consecutive runs of the same new revision in a single w:ins or w:del element."""
    children, current_id = [], None
    for element, piece in elements:
        if piece is None:
            children.append(element)
        else:
            if piece["w_id"] != current_id:
                children.append(
                    Element(
                        f"w:{piece['kind']}", {"w:id": piece["w_id"], **revision_attrs}
                    )
                )
            children[-1].append(element)
        current_id = piece and piece["w_id"]
    return children
