"""Brute-force reference implementations of phrase search and pairwise filename similarity."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

from tests.brute_force.values import (
    WS,
    chat_text,
    get,
    get_page_texts,
    present,
    collapse_whitespace,
    trim,
)
from tests.brute_force.world import sort_by_created_at, group_by_key

PHRASES = (
    "change of control",
    "liability is unlimited",
    "written notice",
    "force majeure",
    "section 4.2",
    "café fittings",
)


def _find_match_spans(text, query):
    """Match the lowercased query against the lowercased text and return (start, end) offsets in the original."""
    offsets = [
        offset for offset, character in enumerate(text) for _ in character.lower()
    ]
    pattern = f"{WS}+".join(
        map(re.escape, collapse_whitespace(query).lower().split(" "))
    )
    return [
        (offsets[hit.start()], offsets[hit.end() - 1] + 1)
        for hit in re.finditer(pattern, text.lower())
    ]


def _parse_search_requests(world):
    for request, body in world.requests("find_in_document"):
        limit = present(get(body, "max_results", int), 20)
        context_chars = present(get(body, "context_chars", int), 80)
        text = chat_text(world.current(request.target_id))
        yield request.request_id, trim(get(body, "query") or ""), text, max(
            limit, 0
        ), max(context_chars, 0)


def find_in_documents(world):
    for request_id, query, text, limit, context_chars in _parse_search_requests(world):
        for hit_no, (start, end) in enumerate(
            _find_match_spans(text, query)[:limit] if query and text else []
        ):
            snippet = collapse_whitespace(
                text[max(start - context_chars, 0) : end + context_chars]
            )
            context = (
                "…" * (start > context_chars)
                + snippet
                + "…" * (end + context_chars < len(text))
            )
            yield request_id, hit_no, start, text[start:end], context


def find_match_counts(world):
    for request_id, query, text, limit, _ in _parse_search_requests(world):
        if query and text:
            total = len(_find_match_spans(text, query))
            yield request_id, "ok", total, min(total, limit), total > limit
        else:
            yield request_id, "unreadable" if query else "empty_query", None, None, None


def corpus_phrase_sweep(world):
    for document_id, document in world.documents.items():
        pages = (
            get_page_texts(world.current(document_id))
            if document.status == "ready"
            else []
        )
        for phrase in PHRASES:
            hit_pages = [
                page_no
                for page_no, page in enumerate(pages, 1)
                for _ in _find_match_spans(page, phrase)
            ]
            if hit_pages:
                yield document_id, phrase, document.project_id, len(hit_pages), len(
                    set(hit_pages)
                ), min(hit_pages)


def _normalize_filename(name):
    return re.sub("[^a-z0-9]", "", name.lower())


def _dice_coefficient(name_a, name_b):
    a = _normalize_filename(name_a)
    b = _normalize_filename(name_b)
    if a == b or min(len(a), len(b)) < 2:
        return Fraction(a == b)
    return Fraction(
        2 * (Counter(pairwise(a)) & Counter(pairwise(b))).total(), len(a) + len(b) - 2
    )


def _group_documents_by_project(world):
    return group_by_key(
        (d for d in world.documents.values() if d.project_id is not None),
        lambda d: d.project_id,
    )


def similar_filenames(world, threshold=Fraction(7, 10)):
    for project_id, documents in _group_documents_by_project(world).items():
        for a, b in combinations(
            sorted({document.filename for document in documents} - {""}), 2
        ):
            if (score := _dice_coefficient(a, b)) >= threshold:
                yield project_id, a, b, float(score)


def filename_families(world):
    for project_id, documents in _group_documents_by_project(world).items():
        unvisited = sort_by_created_at(documents)
        while unvisited:
            component = [unvisited.pop(0)]
            for member in component:
                candidates = (
                    (other, other.filename, member.filename) for other in unvisited
                )
                neighbors = [
                    other
                    for other, a, b in candidates
                    if a and b and _dice_coefficient(a, b) >= Fraction(7, 10)
                ]
                component += neighbors
                unvisited = [other for other in unvisited if other not in neighbors]
            yield from (
                (
                    member.document_id,
                    project_id,
                    component[0].document_id,
                    len(component),
                )
                for member in component
            )
