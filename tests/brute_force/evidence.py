"""Reference implementations of quote verification."""

import re
from collections import Counter
from functools import cache

from tests.brute_force.reviews import generate_reviews
from tests.brute_force.values import (
    CITATION,
    WS,
    as_list,
    decode,
    first,
    get,
    get_page_texts,
    parse,
    trim,
)


def _normalize_text(text):
    return re.sub("[^A-Za-z0-9]", "", text).lower()


def _verify_quote(pages, cited, quote):
    """Search the pages for a quote and return (verdict, found_page, start_offset, is_exact)."""
    parts = [
        part
        for part in map(_normalize_text, quote.replace("…", "...").split("..."))
        if part
    ]
    matches = [
        n
        for n, page in enumerate(map(_normalize_text, pages), 1)
        if any(part[:30] in page for part in parts)
    ]
    if not matches:
        return "not_found" if pages else "no_text", None, None, False
    page_no = cited if cited in matches else matches[0]
    page = _normalize_text(pages[page_no - 1])
    offsets = [
        match.start() for match in re.finditer("[A-Za-z0-9]", pages[page_no - 1])
    ]
    start_offset = offsets[
        first(page.index(part[:30]) for part in parts if part[:30] in page)
    ]
    return (
        "on_page" if page_no == cited else "other_page",
        page_no,
        start_offset,
        all(part in page for part in parts),
    )


def _make_quote_verifier(world):
    get_pages = cache(lambda doc_id: get_page_texts(world.current(doc_id)))
    return lambda doc_id, text: [
        _verify_quote(get_pages(doc_id), int(n), q)
        for n, q in CITATION.findall(text or "")
    ]


def audit_cell_quotes(world):
    verify_quotes = _make_quote_verifier(world)
    for cell_id, cell in world.cells.items():
        _, summary, _, reasoning = decode(cell.content)
        for field, text in (("summary", summary), ("reasoning", reasoning)):
            yield from (
                (cell_id, field, n, *result)
                for n, result in enumerate(verify_quotes(cell.document_id, text))
            )


def split_quote(citation, quote, default_page=None):
    """Return (part_no, page, text) for each part of a quote, splitting at the page break if it cites a page range."""
    page = get(citation, "page") or ""
    page_range = re.fullmatch(f"([0-9]+){WS}*-{WS}*([0-9]+)", page)
    if page_range and "[[PAGE_BREAK]]" in quote:
        parts = enumerate(map(trim, quote.split("[[PAGE_BREAK]]")[:2]))
        return [(n, int(page_range[n + 1]), part) for n, part in parts if part]
    prefix_match = re.match(f"{WS}*([+-]?[0-9]+)", page)
    page_no = int(prefix_match[1]) if prefix_match else get(citation, "page", int)
    return [(0, default_page if page_no is None else page_no, quote)]


def audit_chat_quotes(world):
    for message_id, message in world.messages.items():
        for annotation_no, annotation in enumerate(as_list(parse(message.annotations))):
            document_id, version_id, quote = (
                get(annotation, key) for key in ("document_id", "version_id", "quote")
            )
            if get(annotation, "type") != "citation_data" or quote is None:
                continue
            version = (
                world.current(document_id)
                if version_id is None
                else world.own_version(document_id, version_id)
            )
            for part_no, page, text in split_quote(annotation, quote):
                verdict, found_page, _, is_exact = _verify_quote(
                    get_page_texts(version), page, text
                )
                yield message_id, annotation_no, part_no, verdict, found_page, is_exact


def review_and_verify(world):
    verify_quotes = _make_quote_verifier(world)
    stats_by_review = {review_id: Counter() for review_id in world.reviews}
    for (
        review_id,
        document_id,
        col_idx,
        outcome,
        summary,
        flag,
        reasoning,
    ) in generate_reviews(world):
        if outcome == "kept":
            _, summary, flag, reasoning = decode(
                world.live[review_id, document_id, col_idx].content
            )
        results = verify_quotes(document_id, summary) + verify_quotes(
            document_id, reasoning
        )
        verified_count = sum(
            verdict == "on_page" and is_exact for verdict, _, _, is_exact in results
        )
        stats_by_review[review_id].update(
            [outcome, flag], cited=len(results), verified=verified_count
        )
        stats_by_review[review_id]["bare"] += flag == "red" and not verified_count
    for review_id, stats in stats_by_review.items():
        counts = (
            stats[name]
            for name in ("kept", "done", "error", "red", "cited", "verified", "bare")
        )
        yield review_id, *counts, (
            stats["verified"] / stats["cited"] if stats["cited"] else None
        )
