"""UDFs that extract paragraphs, runs and revisions from Word files."""

import re
from collections.abc import Iterable
from xml.etree.ElementTree import Element

from clausegrid.sources.word.package import (
    REVISION_TAGS,
    WordFile,
    word_file_udf,
    iter_runs,
    shown_text,
)

_RUN_KIND_BY_TAG = {"w:r": "text", "w:ins": "ins", "w:del": "del"}
_RUNS_SCHEMA = """array<struct<para_idx:int, run_idx:int, child_idx:int, kind:string, w_id:string, author:string,
    text:string, shown_text:string, bold:boolean, italic:boolean>>"""


@word_file_udf("array<string>")
def word_paragraphs(word: WordFile) -> list[str]:
    """Return the text of each paragraph, including tracked insertions and excluding tracked deletions."""
    return word.paragraph_texts()


@word_file_udf(
    f"struct<paragraphs:array<string>, last_revision_id:bigint, runs:{_RUNS_SCHEMA}>"
)
def word_editing_view(word: WordFile, with_runs: bool) -> tuple:
    """Return paragraph texts, the highest integer revision id (or 0) and optionally runs, parsing the file once."""
    revision_ids = (revision.get("w:id", "") for revision in word.revisions())
    max_id = max(
        (int(w_id) for w_id in revision_ids if re.fullmatch("[0-9]{1,18}", w_id)),
        default=0,
    )
    return word.paragraph_texts(), max_id, _extract_runs(word) if with_runs else None


@word_file_udf(_RUNS_SCHEMA)
def word_runs(word: WordFile) -> list[tuple]:
    """Return the runs of all paragraphs. A paragraph without runs produces one empty run.

    `child_idx` is the index of the run, or of its enclosing revision, among the paragraph's children.
    `shown_text` is the part of `text` that is visible when all revisions are accepted.
    """
    return _extract_runs(word)


@word_file_udf(
    "array<struct<ordinal:int, kind:string, w_id:string, author:string, text:string, nested:int>>"
)
def word_revisions(word: WordFile) -> list[tuple]:
    """Return all tracked insertions and deletions in document order.

    `nested` is the number of revisions that a revision contains. They immediately follow it in the result.
    """
    return [
        (
            ordinal,
            _RUN_KIND_BY_TAG[revision.tag],
            revision.get("w:id"),
            revision.get("w:author"),
            _extract_text(revision.iter()),
            sum(node.tag in REVISION_TAGS for node in revision.iter()) - 1,
        )
        for ordinal, revision in enumerate(word.revisions())
    ]


def _extract_runs(word: WordFile) -> list[tuple]:
    rows = []
    for para_idx, paragraph in enumerate(word.paragraphs()):
        runs = [
            (para_idx, run_idx, *_parse_run(*run))
            for run_idx, run in enumerate(iter_runs(paragraph))
        ]
        rows += runs or [(para_idx, 0, 0, "text", None, None, "", "", False, False)]
    return rows


def _parse_run(child_idx: int, container: Element, run: Element) -> tuple:
    revision_attrs = {} if container is run else container.attrib
    styles = [style.tag for properties in run.findall("w:rPr") for style in properties]
    return (
        child_idx,
        _RUN_KIND_BY_TAG[container.tag],
        revision_attrs.get("w:id"),
        revision_attrs.get("w:author"),
        _extract_text(run),
        "" if container.tag == "w:del" else shown_text(run),
        "w:b" in styles,
        "w:i" in styles,
    )


def _extract_text(nodes: Iterable[Element]) -> str:
    return "".join(
        [node.text or "" for node in nodes if node.tag in ("w:t", "w:delText")]
    )
