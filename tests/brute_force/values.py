"""Text, JSON and DOCX parsing helpers for the brute-force reference implementations."""

import io
import json
import re
import unicodedata
import zipfile
from xml.etree import ElementTree

WHITESPACE_CHARS = "\t\n\v\f\r\u2028\u2029\ufeff" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs"
)
WS = f"[{WHITESPACE_CHARS}]"
FLAGS = ("green", "grey", "yellow", "red")
W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
CITATION = re.compile(
    r"\[\[page:([0-9]+)\|\|(?:quote:)?((?:\[[^\]]*\]|[^\[\]])+)\]\]",
    re.IGNORECASE | re.ASCII,
)
PILL = re.compile(r"\[\[([^\]]+)\]\]")


def trim(text):
    return text.strip(WHITESPACE_CHARS)


def collapse_whitespace(text):
    return trim(re.sub(f"{WS}+", " ", text))


def first(items, default=None):
    return next(iter(items), default)


def present(*values):
    return first(value for value in values if value is not None)


def parse(text):
    """Parse strict JSON, returning None if the text is missing, invalid or JSON null."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def get(value, name, *allowed_types):
    """Return a JSON object's field if it has an allowed type (str by default), otherwise None."""
    field = value.get(name) if type(value) is dict else None
    return field if type(field) in (allowed_types or (str,)) else None


def entries(value, name, element_type=str):
    return [
        entry for entry in get(value, name, list) or [] if type(entry) is element_type
    ]


def as_list(value):
    return value if type(value) is list else []


def distinct(items):
    return list(dict.fromkeys(items))


def clean_emails(emails):
    return distinct(trim(email).lower() for email in emails if email and trim(email))


def columns_by_index(config):
    """Map each column index to its first config entry, preserving list order."""
    columns = {}
    for column in config or []:
        if get(column, "index", int) is not None:
            columns.setdefault(column["index"], column)
    return columns


def decode(content):
    """Decode stored cell content into (form, summary, flag, reasoning)."""
    if not content:
        return "none", None, None, None
    value = parse(content)
    if value is None:
        return "raw", content, "grey", ""
    summary = present(
        get(value, "summary", str, int), get(value, "value", str, int), ""
    )
    flag = get(value, "flag")
    return (
        "json",
        trim(str(summary)),
        flag if flag in FLAGS else None,
        get(value, "reasoning") or "",
    )


def parse_model_answer(value, *summary_fields):
    summary = present(*(get(value, field, str, int) for field in summary_fields), "")
    flag = get(value, "flag")
    return (
        trim(str(summary)) or "Not addressed",
        flag if flag in FLAGS else "grey",
        get(value, "reasoning") or "",
    )


def int64(digits):
    return int(digits) if int(digits) < 2**63 else None


def parse_docx_root(content):
    """Return the root element of a DOCX file's main document, or None if the content is missing or invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        name = min(
            name
            for name in archive.namelist()
            if name in ("word/document.xml", "word\\document.xml")
        )
        root = ElementTree.fromstring(archive.read(name))
    except (zipfile.BadZipFile, ValueError, ElementTree.ParseError):
        return None
    return root if root.find(f"{W}body") is not None else None


def tag(element):
    return element.tag.removeprefix(W)


def paragraphs(element):
    if tag(element) == "p":
        return [element]
    is_container = tag(element) in (
        "document",
        "body",
        "tbl",
        "tr",
        "tc",
        "sdt",
        "sdtContent",
    )
    return [
        paragraph
        for child in element
        if is_container
        for paragraph in paragraphs(child)
    ]


def runs(paragraph):
    """Yield (child, kind, run) for each run in a paragraph."""
    for child in paragraph:
        if tag(child) == "r":
            yield child, "text", child
        elif tag(child) in ("ins", "del"):
            yield from ((child, tag(child), run) for run in child.findall(f"{W}r"))


def extract_text(nodes, tags=("t", "delText")):
    return "".join(node.text or "" for node in nodes if tag(node) in tags)


def style(run):
    return run.find(f"{W}rPr/{W}b") is not None, run.find(f"{W}rPr/{W}i") is not None


def paragraph_texts(root):
    return [
        "".join(extract_text(run, ("t",)) for _, kind, run in runs(p) if kind != "del")
        for p in paragraphs(root)
    ]


def word_text(content):
    root = parse_docx_root(content)
    return None if root is None else "\n".join(paragraph_texts(root))


def revisions(root):
    return (
        []
        if root is None
        else [element for element in root.iter() if tag(element) in ("ins", "del")]
    )


def get_page_texts(version):
    if version is None:
        return []
    if version.page_items is not None:
        return [
            " ".join(item for item in page or [] if item is not None)
            for page in version.page_items
        ]
    text = word_text(version.content)
    return [] if text is None else [text]


def chat_text(version):
    if version is None or version.page_items is None:
        return version and word_text(version.content)
    pages = (" ".join(item or "" for item in page or []) for page in version.page_items)
    return "\n\n".join(f"[Page {n}]\n{page}" for n, page in enumerate(pages, 1))


def review_text(version):
    if version is None or version.page_items is None:
        return first(get_page_texts(version), "")
    return "\n\n".join(
        f"## Page {n}\n\n{trim(page)}"
        for n, page in enumerate(get_page_texts(version), 1)
        if trim(page)
    )
