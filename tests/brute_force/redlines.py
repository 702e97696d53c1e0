"""Brute-force reference implementations of the tracked-change queries, evaluated per edit and per character."""

import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from types import SimpleNamespace

from tests.brute_force import values
from tests.brute_force.values import (
    WHITESPACE_CHARS,
    W,
    first,
    get,
    present,
    collapse_whitespace,
    tag,
    parse_docx_root,
)
from tests.brute_force.world import group_by_key

ASCII_PUNCTUATION_MAP = str.maketrans("‘’′“”″–—", "'''\"\"\"--")


def _normalize_with_offsets(text):
    """Return the normalized text and the source offset of each character, followed by the end offset."""
    matches = list(re.finditer(f"([{WHITESPACE_CHARS}\u200b]+)|.", text, re.DOTALL))
    normalized = "".join(" " if match[1] else match[0] for match in matches).translate(
        ASCII_PUNCTUATION_MAP
    )
    return normalized, [match.start() for match in matches] + [len(text)]


def _current_root(world, document_id):
    version = world.current(document_id)
    return parse_docx_root(version and version.content)


def _find_anchor(paragraphs, find, before, after):
    """Locate an edit in normalized paragraphs and return (outcome, tier, para_idx, start, end)."""
    find, before, after = (
        _normalize_with_offsets(text)[0] for text in (find, before, after)
    )
    candidates = [
        (
            para_idx,
            offsets[pos],
            offsets[pos + len(find) - 1] + 1 if find else offsets[pos],
            text,
            pos,
        )
        for para_idx, (text, offsets) in enumerate(paragraphs)
        for pos in range(len(text) + 1)
        if text.startswith(find, pos)
    ]
    for tier, (left, right) in enumerate(
        [(before, after), (before, ""), ("", after), ("", "")], 1
    ):
        matches = [
            span
            for *span, text, pos in candidates
            if text.endswith(left, 0, pos) and text.startswith(find + right, pos)
        ]
        if len(matches) == 1:
            return "anchored", tier, *matches[0]
    return "ambiguous" if candidates else "not_found", None, None, None, None


def _edits_by_document(world):
    """Yield (document_id, root, ordered edits) for each document that has edit requests."""
    for document_id, requests in group_by_key(
        world.requests("edit_document"), lambda pair: pair[0].target_id
    ).items():
        is_docx = (
            document_id in world.documents
            and world.documents[document_id].file_type == "docx"
        )
        root = _current_root(world, document_id) if is_docx else None
        paragraphs = (
            []
            if root is None
            else list(map(_normalize_with_offsets, values.paragraph_texts(root)))
        )
        edits = []
        for request, body in requests:
            for edit_no, entry in enumerate(get(body, "edits", list) or []):
                fields = ("find", "replace", "context_before", "context_after")
                find, replace, before, after = (
                    get(entry, field) or "" for field in fields
                )
                checks = {
                    "no_file": root is None,
                    "empty": not find + replace,
                    "no_context": not find + before + after,
                }
                error = first(name for name, failed in checks.items() if failed)
                anchor = (
                    (error, None, None, None, None)
                    if error
                    else _find_anchor(paragraphs, find, before, after)
                )
                if type(entry) is dict:
                    edits.append(
                        SimpleNamespace(
                            key=(request.request_id, edit_no),
                            anchor=anchor,
                            replace=replace,
                        )
                    )
        yield document_id, root, edits


def anchor_edits(world):
    return (
        (*edit.key, *edit.anchor)
        for _, _, edits in _edits_by_document(world)
        for edit in edits
    )


def _build_edit_plans(world):
    """Extend `_edits_by_document` with each edit's outcome and diff, plus the applied edits sorted by offset."""
    for document_id, root, edits in _edits_by_document(world):
        ids = (revision.get(f"{W}id", "") for revision in values.revisions(root))
        last_id, applied = (
            max((int(w_id) for w_id in ids if re.fullmatch("[0-9]+", w_id)), default=0),
            [],
        )
        for edit in edits:
            edit.outcome, _, edit.para, start, end = edit.anchor
            if edit.outcome != "anchored":
                continue
            old = values.paragraph_texts(root)[edit.para][start:end]
            prefix = commonprefix([old, edit.replace])
            old = old.removeprefix(prefix)
            new = edit.replace.removeprefix(prefix)
            suffix = commonprefix([old[::-1], new[::-1]])[::-1]
            edit.deleted, edit.inserted = old.removesuffix(suffix), new.removesuffix(
                suffix
            )
            edit.start, edit.end = start + len(prefix), end - len(suffix)
            edit.del_id = str(last_id := last_id + 1) if edit.deleted else None
            edit.ins_id = str(last_id := last_id + 1) if edit.inserted else None
            overlaps = any(
                a.para == edit.para and a.end > edit.start and a.start < edit.end
                for a in applied
            )
            edit.outcome = "overlap" if overlaps else "applied"
            applied += [] if overlaps else [edit]
        yield document_id, root, edits, sorted(
            applied, key=lambda edit: (edit.start, edit.end)
        )


def plan_edits(world):
    fields = ("para", "start", "end", "deleted", "inserted", "del_id", "ins_id")
    for _, _, edits, _ in _build_edit_plans(world):
        for edit in edits:
            yield *edit.key, edit.outcome, *(
                getattr(edit, f) if edit.outcome == "applied" else None for f in fields
            )


def _redlined_characters(paragraph, edits):
    """Return ((kind, w_id, bold, italic), character) for each character of an edited paragraph."""
    characters = [
        SimpleNamespace(
            child=list(paragraph).index(child),
            mark=(kind, child.get(f"{W}id")),
            style=values.style(run),
            text=text,
        )
        for child, kind, run in values.runs(paragraph)
        for text in values.extract_text(
            run, ("t", "delText") if kind == "del" else ("t",)
        )
    ]
    visible = [character for character in characters if character.mark[0] != "del"]
    edited_children = [
        c.child
        for e in edits
        for c in visible[e.start : e.end] or visible[: e.start + 1][-1:]
    ]
    for character in characters:
        character.before, character.after = [], []
        if edited_children and min(edited_children) <= character.child <= max(
            edited_children
        ):
            character.mark = None if character.mark[0] == "del" else ("text", None)
    trailing = []
    for edit in edits:
        anchor = first(visible[: edit.start + 1][-1:])
        target = (
            trailing
            if anchor is None
            else anchor.before if edit.start < len(visible) else anchor.after
        )
        target += [
            (("ins", edit.ins_id, *(anchor.style if anchor else (False, False))), c)
            for c in edit.inserted
        ]
        for character in visible[edit.start : edit.end]:
            character.mark = "del", edit.del_id
    retained = (character for character in characters if character.mark)
    return [
        entry
        for c in retained
        for entry in (*c.before, ((*c.mark, *c.style), c.text), *c.after)
    ] + trailing


def redline_runs(world):
    for document_id, root, _, applied in _build_edit_plans(world):
        for para_idx, edits in group_by_key(applied, lambda edit: edit.para).items():
            runs = groupby(
                _redlined_characters(values.paragraphs(root)[para_idx], edits),
                lambda entry: entry[0],
            )
            for piece_no, (attributes, run) in enumerate(runs):
                yield document_id, para_idx, piece_no, *attributes, "".join(
                    text for _, text in run
                )


def redline_documents(world):
    for document_id, root, _, applied in _build_edit_plans(world):
        if applied:
            texts = values.paragraph_texts(root)
            for edit in reversed(applied):
                texts[edit.para] = (
                    texts[edit.para][: edit.start]
                    + edit.inserted
                    + texts[edit.para][edit.end :]
                )
            name = present(
                world.versions_of[document_id][-1].display_name,
                world.documents[document_id].filename,
            )
            yield document_id, world.last_number(document_id) + 1, name, len(
                applied
            ), "\n".join(texts)


def resolve_revisions(element, ids, accept):
    """Accept or reject descendant revisions with the given IDs in place, and return whether any matched."""
    found, children = False, []
    for child in element:
        found |= resolve_revisions(child, ids, accept)
        if tag(child) not in ("ins", "del") or child.get(f"{W}id") not in ids:
            children.append(child)
            continue
        found = True
        for node in child.iter(f"{W}delText") if tag(child) == "del" else ():
            node.tag = f"{W}t"
        children += list(child) if accept == (tag(child) == "ins") else []
    element[:] = children
    return found


def resolve_edits(world):
    pending = {
        edit_id: edit
        for edit_id, edit in world.edits.items()
        if edit.status == "pending"
    }
    roots, counts = {}, Counter()
    for request, _ in world.requests("accept_edit", "reject_edit"):
        edit = pending.get(request.target_id)
        if edit and world.reads_document(edit.document_id, request.user_id):
            root = present(
                roots.get(edit.document_id), _current_root(world, edit.document_id)
            )
            if root is not None:
                roots[pending.pop(request.target_id).document_id] = root
                matched = resolve_revisions(
                    root,
                    {edit.del_w_id, edit.ins_w_id} - {None, ""},
                    request.action == "accept_edit",
                )
                counts.update(
                    [(edit.document_id, request.action), (edit.document_id, matched)]
                )
    for document_id, root in roots.items():
        totals = (
            counts[document_id, key] for key in ("accept_edit", "reject_edit", False)
        )
        pending_count = sum(
            edit.document_id == document_id for edit in pending.values()
        )
        yield document_id, *totals, pending_count, len(
            values.revisions(root)
        ), "\n".join(values.paragraph_texts(root))


def list_tracked_changes(world):
    for version_id, version in world.versions.items():
        revisions_with_id = (
            r
            for r in values.revisions(parse_docx_root(version.content))
            if f"{W}id" in r.attrib
        )
        for ordinal, r in enumerate(revisions_with_id):
            yield version_id, ordinal, tag(r), r.get(f"{W}id"), r.get(
                f"{W}author"
            ), values.extract_text(r.iter())


def _locate_revision(revisions, kind, own_id, text):
    candidates = [
        (
            ordinal,
            revision.get(f"{W}id"),
            collapse_whitespace(values.extract_text(revision.iter())),
        )
        for ordinal, revision in enumerate(revisions)
        if tag(revision) == kind
    ]
    matches = [
        ("id", n, w_id) for n, w_id, _ in candidates if own_id and w_id == own_id
    ]
    matches += [
        ("equal", n, w_id)
        for n, w_id, revision_text in candidates
        if text and text == revision_text
    ]
    matches += [
        ("contains", n, w_id)
        for n, w_id, revision_text in candidates
        if text and text in revision_text
    ]
    return first(matches, ("none", None, None))


def locate_changes(world):
    for edit in (edit for edit in world.edits.values() if edit.status == "pending"):
        revisions = values.revisions(_current_root(world, edit.document_id))
        if edit.inserted_text:
            yield edit.edit_id, "ins", *_locate_revision(
                revisions, "ins", edit.ins_w_id, collapse_whitespace(edit.inserted_text)
            )
        if edit.deleted_text:
            yield edit.edit_id, "del", *_locate_revision(
                revisions, "del", edit.del_w_id, collapse_whitespace(edit.deleted_text)
            )
