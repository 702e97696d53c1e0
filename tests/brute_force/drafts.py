"""Reference implementations of draft layout and clause numbering."""

import re

from tests.brute_force.values import WS, entries, get, present, trim

NUMERIC_PREFIX_PATTERN = re.compile(rf"([0-9]+(?:\.[0-9]+)*)[.)]?{WS}+")
LETTER_PREFIX_PATTERN = re.compile(rf"(?:\(([A-Za-z]+)\)|([A-Za-z]+)[.)]){WS}+")
DOCUMENT_TYPE_WORDS = {
    "agreement",
    "contract",
    "deed",
    "terms",
    "policy",
    "notice",
    "nda",
    "disclosure",
}
GENERIC_TITLES = {
    "agreement",
    "contract",
    "non disclosure agreement",
    "mutual non disclosure agreement",
    "employment agreement",
    "service level agreement",
}


def _to_roman(number):
    numeral = "i" * number
    for old, new in zip(("iiiii", "vv", "xxxxx", "ll", "ccccc", "dd"), "vxlcdm"):
        numeral = numeral.replace(old, new)
    for one, five, ten in ("cdm", "xlc", "ivx"):
        numeral = numeral.replace(five + one * 4, one + ten).replace(
            one * 4, one + five
        )
    return numeral


ROMAN_MARKERS = {"i"} | {
    numeral for numeral in map(_to_roman, range(5000)) if len(numeral) > 1
}


def _words(text):
    return " ".join(re.findall("[A-Za-z0-9]+", text)).lower()


def _parse_heading(section, section_no, title):
    """Return (treatment, clause_level, text) for the section's heading, or None if it has no heading."""
    if not get(section, "heading"):
        return None
    text = trim(section["heading"])
    prefix_match = NUMERIC_PREFIX_PATTERN.match(text)
    text = text[prefix_match.end() :] if prefix_match else text
    words, title = _words(text), _words(title or "")
    if (
        section_no == 0
        and words
        and (
            words == title
            or (words in title and DOCUMENT_TYPE_WORDS & set(words.split()))
        )
    ):
        return "dropped", None, text
    if words in ("", "signature", "signatures") or (
        section_no == 0 and words in GENERIC_TITLES
    ):
        return "unnumbered", None, text
    level = min(
        max(
            (
                prefix_match[1].count(".")
                if prefix_match
                else present(get(section, "level", int), 1) - 1
            ),
            0,
        ),
        3,
    )
    return "numbered", level, text if level else text.upper()


def _content_lines(section):
    return [
        trim(line) for line in (get(section, "content") or "").split("\n") if trim(line)
    ]


def _table_headers(section):
    return [
        trim(header)
        for header in entries(get(section, "table", dict), "headers")
        if trim(header)
    ]


def _enumerate_sections(body):
    return enumerate(get(body, "sections", list) or [])


def draft_headings(world):
    for request, body in world.requests("generate_docx"):
        for section_no, section in _enumerate_sections(body):
            if heading := _parse_heading(section, section_no, get(body, "title")):
                yield request.request_id, section_no, *heading


def _assign_clause_levels(body):
    base_level = None
    for section_no, section in _enumerate_sections(body):
        if heading := _parse_heading(section, section_no, get(body, "title")):
            treatment, base_level, text = heading
            if treatment != "dropped":
                yield section_no, 0, base_level, text
        signature_fields = sum(
            line.lower().startswith(("by:", "name:", "title:", "date:"))
            for line in _content_lines(section)
        )
        is_unnumbered = (
            base_level is None
            or signature_fields >= 2
            or "signature" in (get(section, "heading") or "").lower()
        )
        for line_no, line in enumerate(_content_lines(section), 1):
            if marker := re.match(f"[-•*]{WS}+", line):
                level = (base_level or 0) + 2
            elif marker := LETTER_PREFIX_PATTERN.match(line):
                level = (
                    (base_level or 0)
                    + 2
                    + ((marker[1] or marker[2]).lower() in ROMAN_MARKERS)
                )
            elif marker := NUMERIC_PREFIX_PATTERN.match(line):
                level = marker[1].count(".")
            else:
                level = (base_level or 0) + min(line_no, 2)
            yield section_no, line_no, None if is_unnumbered else min(level, 4), line[
                marker.end() if marker else 0 :
            ]


def number_clauses(world):
    for request, body in world.requests("generate_docx"):
        counters = [0] * 5
        for section_no, line_no, level, text in _assign_clause_levels(body):
            label = None
            if level is not None:
                n = counters[level] + 1
                counters[level:] = [n] + [0] * (4 - level)
                letters = chr(ord("a") + (n - 1) % 26) * ((n - 1) // 26 + 1)
                labels = (
                    f"{n}.",
                    f"{counters[0] or 1}.{n}",
                    f"({letters})",
                    f"({_to_roman(n)})",
                    f"({letters.upper()})",
                )
                label = labels[level]
            yield request.request_id, section_no, line_no, level, label, text


def normalize_draft_tables(world):
    for request, body in world.requests("generate_docx"):
        for section_no, section in _enumerate_sections(body):
            headers = _table_headers(section)
            for row_no, row in enumerate(
                [headers, *entries(get(section, "table", dict), "rows", list)]
            ):
                for col_no, (header, text) in enumerate(
                    zip(headers, row + [""] * len(headers))
                ):
                    yield request.request_id, section_no, row_no, col_no, header, (
                        text if type(text) is str else ""
                    )


def generate_drafts(world):
    for request, body in world.requests("generate_docx"):
        title, sections = get(body, "title"), get(body, "sections", list)
        if title is None or sections is None:
            yield request.request_id, "invalid", *(None,) * 6
            continue
        yield (
            request.request_id,
            "created",
            (re.sub("[^A-Za-z0-9 -]", "", title).strip()[:64] or "document") + ".docx",
            title.upper(),
            bool(get(body, "landscape", bool)),
            sum(bool(get(section, "pageBreak", bool)) for section in sections),
            sum(bool(_table_headers(section)) for section in sections),
            sum(len(_content_lines(section)) for section in sections),
        )
