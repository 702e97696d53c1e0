"""Reference implementations of the chat queries."""

import re
from collections import Counter
from itertools import count

from tests.brute_force.evidence import split_quote
from tests.brute_force.values import (
    WS,
    as_list,
    entries,
    first,
    get,
    int64,
    parse,
    present,
    trim,
)
from tests.brute_force.world import parse_message_events, message_text


def _complete_turns(world, chat_ids):
    return [
        stream
        for stream in world.streams("chat")
        if stream.complete and stream.head.target_id in chat_ids
    ]


def answer_chats(world):
    turn_counts = Counter(
        message.chat_id
        for message in world.messages.values()
        if message.role == "assistant"
    )
    for stream in _complete_turns(world, world.document_chats):
        chat_id = stream.head.target_id
        call_count = len(stream.segments) - 1
        turn_counts[chat_id] += 1
        answer = "".join(
            segment.partition("<CITATIONS>")[0] for segment in stream.segments
        )
        reasoning = "".join(
            event.text or ""
            for event in stream.events
            if event.event_type == "reasoning_delta"
        )
        yield stream.head.stream_id, chat_id, turn_counts[
            chat_id
        ], answer, reasoning, call_count, len(stream.block())


def answer_review_chats(world):
    def get_name(names, index, prefix):
        return (
            None
            if index is None
            else present(dict(enumerate(names)).get(index), f"{prefix} {index}")
        )

    review_by_chat = {
        chat_id: world.reviews.get(messages[0].review_id)
        for chat_id, messages in world.chats.items()
    }
    for stream in _complete_turns(
        world, {chat_id for chat_id in review_by_chat if review_by_chat[chat_id]}
    ):
        rows, columns = world.grid(review_by_chat[stream.head.target_id])
        for entry_no, entry in enumerate(stream.block()):
            ref, col_idx, row_idx = (
                get(entry, field, int) for field in ("ref", "col_index", "row_index")
            )
            names = get_name([c["name"] for c in columns], col_idx, "Col"), get_name(
                [r.filename for r in rows], row_idx, "Row"
            )
            if type(entry) is dict:
                yield stream.head.stream_id, entry_no, ref, col_idx, row_idx, *names, get(
                    entry, "quote"
                )


def _valid_entries(stream):
    for entry_no, entry in enumerate(stream.block()):
        marker = re.fullmatch(r"\[([0-9]+)\]", get(entry, "marker") or "")
        ref = present(get(entry, "ref", int), marker and int(marker[1]))
        doc_id = get(entry, "doc_id")
        quote = present(get(entry, "quote"), get(entry, "text"))
        if ref is not None and doc_id is not None and quote:
            yield entry_no, entry, ref, doc_id, quote


def answer_citations(world):
    for stream in _complete_turns(world, world.document_chats):
        for entry_no, entry, ref, doc_id, quote in _valid_entries(stream):
            cited_doc = world.chat_labels(stream.head.target_id).get(doc_id)
            ids = (
                (cited_doc.document_id, cited_doc.current_version_id)
                if cited_doc
                else (None, None)
            )
            filename = cited_doc.filename if cited_doc else doc_id
            for part_no, page, text in split_quote(entry, quote, default_page=1):
                yield stream.head.stream_id, entry_no, part_no, ref, page, text, *ids, filename


def annotate_turns(world):
    results = {
        (row.stream_id, row.seq): row
        for row in world.rows("tool_results")
        if row.version_id is not None
    }
    for stream in _complete_turns(world, world.document_chats):
        edit_keys = (
            (event.stream_id, event.seq)
            for event in stream.events
            if event.event_type == "doc_edited"
        )
        edits, annotations = [results[key] for key in edit_keys if key in results], []
        for _, _, ref, doc_id, _ in _valid_entries(stream):
            cited_doc = world.chat_labels(stream.head.target_id).get(doc_id)
            record = cited_doc and first(
                (r for r in edits[::-1] if r.document_id == cited_doc.document_id),
                world.current(cited_doc.document_id),
            )
            version = (
                (record.document_id, record.version_id, record.version_number)
                if record
                else (None,) * 3
            )
            annotations.append(("citation_data", ref, None, *version, None, None, None))
        for record in edits:
            for entry in filter(None, record.annotations or []):
                version = (record.version_id, record.version_number)
                texts = (entry["deleted_text"], entry["inserted_text"])
                annotations.append(
                    (
                        "edit_data",
                        None,
                        entry["edit_id"],
                        record.document_id,
                        *version,
                        *texts,
                        "pending",
                    )
                )
        yield from (
            (stream.head.stream_id, n, *annotation)
            for n, annotation in enumerate(annotations)
        )


def title_chats(world):
    model_titles = {
        stream.head.target_id: trim(stream.reply)
        for stream in world.streams("title")
        if stream.complete
    }
    for chat_id, messages in world.chats.items():
        stored_title = messages[0].chat_title
        model_title = model_titles.get(chat_id)
        first_prompt = first(
            (message_text(message) for message in messages if message.role == "user"),
            "",
        )
        if messages[0].review_id is not None:
            title = "" if stored_title else (model_title or "")[:80]
            source = "model"
        elif model_title is None:
            title = "" if stored_title else first_prompt[:120]
            source = "message"
        else:
            title, source = (
                (model_title, "model")
                if model_title
                else (trim(first_prompt)[:60], "message")
            )
        yield (chat_id, title, source) if title else (chat_id, stored_title, "stored")


def hydrate_messages(world):
    for message_id, message in world.messages.items():
        indexed_annotations = [
            (-1, n, annotation)
            for n, annotation in enumerate(as_list(parse(message.annotations)))
        ]
        for event_no, event in enumerate(as_list(parse(message.content))):
            if get(event, "type") == "doc_edited":
                event_annotations = enumerate(
                    [event, *(get(event, "annotations", list) or [])], -1
                )
                indexed_annotations += [
                    (event_no, n, annotation) for n, annotation in event_annotations
                ]
        for event_no, annotation_no, annotation in indexed_annotations:
            edit_id = get(annotation, "edit_id")
            version_id = get(annotation, "version_id")
            edit = world.edits.get(edit_id)
            version = world.versions.get(version_id)
            status = (
                edit.status
                if edit and edit.status in ("pending", "accepted", "rejected")
                else get(annotation, "status")
            )
            version_number = (
                version.version_number
                if version
                else get(annotation, "version_number", int)
            )
            if type(annotation) is dict:
                yield message_id, event_no, annotation_no, edit_id, version_id, status, version_number


def link_markers(world):
    for message in (
        message for message in world.messages.values() if message.role == "assistant"
    ):
        markers = re.findall(rf"\[[0-9]+(?:,{WS}*[0-9]+)*\]", message_text(message))
        annotations = list(enumerate(as_list(parse(message.annotations))))
        for ordinal, ref in enumerate(
            map(int64, re.findall("[0-9]+", " ".join(markers)))
        ):
            matches = (
                (n, entry)
                for n, entry in annotations
                if ref is not None and get(entry, "ref", int) == ref
            )
            n, entry = first(matches, (None, None))
            yield message.message_id, ordinal, ref, n is not None, n, get(
                entry, "document_id"
            ), get(entry, "quote")


def label_documents(world):
    for (kind, scope_id), labels in world.labels.items():
        next_label = first(f"doc-{n}" for n in count() if f"doc-{n}" not in labels)
        for label, document in labels.items():
            folders = (
                world.walk_up(document.folder_id, scope_id)[0]
                if kind == "project"
                else []
            )
            display_path = " / ".join(
                [*(folder.name for folder in reversed(folders)), document.filename]
            )
            yield kind, scope_id, document.document_id, label, document.current_version_id, display_path, next_label


def turn_activity(world):
    for chat_id, messages in world.document_chats.items():
        last_reply = first(
            message for message in reversed(messages) if message.role == "assistant"
        )
        lines = []
        for event in parse_message_events(last_reply) if last_reply else []:
            event_type, filename = get(event, "type"), get(event, "filename")
            if event_type in ("doc_created", "doc_edited", "doc_read"):
                lines.append(
                    (
                        event_type.removeprefix("doc_"),
                        filename,
                        get(event, "document_id"),
                        None,
                    )
                )
            elif event_type == "doc_replicated":
                copies = entries(event, "copies", dict)
                lines += [
                    (
                        "copied",
                        get(copy, "new_filename"),
                        get(copy, "document_id"),
                        filename,
                    )
                    for copy in copies
                ]
            elif event_type == "workflow_applied":
                lines.append(("workflow", get(event, "title"), None, None))
        for line_no, (activity, name, document_id, source_filename) in enumerate(lines):
            yield chat_id, line_no, activity, name, world.label_of(
                chat_id, document_id
            ), source_filename


def build_chat_context(world):
    for chat_id, messages in world.document_chats.items():
        for turn_no, message in enumerate(messages):
            files, workflow = (
                (message.files, message.workflow)
                if message.role == "user"
                else (None, None)
            )
            lines = []
            for file in filter(None, files or []):
                label = world.label_of(chat_id, file["document_id"])
                lines.append(
                    "- " + (f"{label}: " if label else "") + (file["filename"] or "")
                )
            context_fields = (
                "\n".join(lines) or None,
                get(workflow, "title"),
                len(world.chat_labels(chat_id)),
            )
            yield chat_id, turn_no, message.message_id, message.role, *context_fields


def build_review_chat_context(world):
    for chat_id, messages in world.chats.items():
        if review := world.reviews.get(messages[0].review_id):
            rows, columns = world.grid(review)
            preamble = f'This chat is about the review "{review.title or ""}", which has {len(rows)} rows.'
            lines = [f"{preamble} Cite its cells by position, from 0."]
            lines += [
                f"Col {n}: {column['name'] or ''}" for n, column in enumerate(columns)
            ]
            yield chat_id, 0, "system", "\n".join(lines)
            yield from (
                (chat_id, n, message.role, message_text(message))
                for n, message in enumerate(messages, 1)
            )
