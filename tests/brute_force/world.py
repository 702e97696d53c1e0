"""In-memory view of a directory's input tables, with lookups shared by the reference queries."""

import re
from collections import defaultdict
from functools import cached_property
from itertools import count, takewhile
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.values import (
    as_list,
    columns_by_index,
    first,
    get,
    parse_model_answer,
    parse,
    trim,
)


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_by_created_at(documents):
    return sorted(
        documents, key=lambda document: (document.created_at, document.document_id)
    )


def is_finished(cell):
    return bool(cell and cell.status == "done" and cell.content)


def parse_message_events(message):
    return as_list(parse(message.content)) if message.role == "assistant" else []


def message_text(message):
    if message.role == "user":
        return get({"text": parse(message.content)}, "text") or ""
    return "".join(
        get(event, "text") or ""
        for event in parse_message_events(message)
        if get(event, "type") == "content"
    )


class Stream:
    def __init__(self, rows):
        by_seq = {row.seq: row for row in rows}
        self.events = [by_seq[seq] for seq in takewhile(by_seq.__contains__, count())]
        self.head = first(self.events)
        types = {event.event_type for event in self.events}
        self.complete = "end" in types
        self.closed = bool(types & {"end", "error"})
        self.segments = [""]
        for event in self.events:
            if event.event_type == "content_delta":
                self.segments[-1] += event.text or ""
            elif event.event_type == "tool_call_start":
                self.segments.append("")
        self.reply = "".join(self.segments)

    def results(self):
        """Yield (line_no, column_index, answer) for each reply line that parses as a cell result."""
        for line_no, line in enumerate(
            self.reply.split("\n")[: None if self.closed else -1]
        ):
            value = parse(trim(line))
            if get(value, "column_index", int) is not None:
                yield line_no, value["column_index"], parse_model_answer(
                    value, "summary"
                )

    def block(self):
        match = re.search("(?s)<CITATIONS>(.*?)</CITATIONS>", self.reply)
        return as_list(match and parse(match[1]))


def _keyed(table_name):
    return cached_property(
        lambda world: {first(vars(row).values()): row for row in world.rows(table_name)}
    )


class World:
    users = _keyed("user_profiles")
    projects = _keyed("projects")
    folders = _keyed("project_subfolders")
    documents = _keyed("matter_documents")
    versions = _keyed("document_versions")
    edits = _keyed("document_edits")
    workflows = _keyed("workflows")
    reviews = _keyed("tabular_reviews")
    cells = _keyed("tabular_cells")
    messages = _keyed("chat_messages")
    log = _keyed("request_log")
    change_log = _keyed("change_log")

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        ]

    def requests(self, *actions, log="log"):
        """Return (request, body) pairs for the given actions in request order, skipping malformed bodies."""
        matching = (
            request
            for request in getattr(self, log).values()
            if request.action in actions
        )
        sorted_requests = sorted(
            matching, key=lambda request: (request.ts, request.request_id)
        )
        return [
            (r, parse(r.body))
            for r in sorted_requests
            if r.body is None or type(parse(r.body)) is dict
        ]

    def changes(self, action):
        return self.requests(action, log="change_log")

    def email(self, user_id):
        user = self.users.get(user_id)
        return user and user.email

    def own_email(self, user_id):
        email = self.email(user_id)
        return None if email is None else trim(email).lower()

    def is_invited(self, resource, user_id):
        email = self.email(user_id)
        return bool(email) and any(
            entry and entry.lower() == email.lower() for entry in resource.shared_with
        )

    def is_member(self, project_id, user_id):
        project = self.projects.get(project_id)
        return bool(project) and (
            project.user_id == user_id or self.is_invited(project, user_id)
        )

    @cached_property
    def members(self):
        return {
            project_id: {
                user
                for user in (*self.users, project.user_id)
                if self.is_member(project_id, user)
            }
            for project_id, project in self.projects.items()
        }

    def route(self, resource, user_id):
        """Return the source of a user's read access to a document, chat or review, or None if access is denied."""
        if resource is None:
            return None
        if resource.user_id == user_id:
            return "owner"
        if self.is_member(resource.project_id, user_id):
            return "project"
        return (
            "direct"
            if hasattr(resource, "shared_with") and self.is_invited(resource, user_id)
            else None
        )

    def readers(self, resource):
        share_candidates = self.users if hasattr(resource, "shared_with") else ()
        candidates = {
            resource.user_id,
            *self.members.get(resource.project_id, ()),
            *share_candidates,
        }
        return {
            user: self.route(resource, user)
            for user in candidates
            if self.route(resource, user)
        }

    def reads_document(self, document_id, user_id):
        return bool(self.route(self.documents.get(document_id), user_id))

    def share(self, workflow, user_id):
        email = self.own_email(user_id)
        return first(
            s
            for s in workflow.shares or []
            if s and email is not None and s["shared_with_email"] == email
        )

    def own_version(self, document_id, version_id):
        version = self.versions.get(version_id)
        return version if version and version.document_id == document_id else None

    def current(self, document_id):
        document = self.documents.get(document_id)
        return document and self.own_version(document_id, document.current_version_id)

    @cached_property
    def versions_of(self):
        sorted_versions = sorted(
            self.versions.values(),
            key=lambda version: (version.created_at, version.version_id),
        )
        return group_by_key(sorted_versions, lambda version: version.document_id)

    def last_number(self, document_id):
        eligible = (
            v
            for v in self.versions_of[document_id]
            if v.source in ("upload", "user_upload", "assistant_edit")
        )
        return max(
            (v.version_number for v in eligible if v.version_number is not None),
            default=1,
        )

    def walk_up(self, folder_id, project_id):
        """Traverse a folder and its ancestors, returning the visited folders and the termination reason."""
        visited = []
        while folder_id is not None:
            folder = self.folders.get(folder_id)
            if folder is None or folder.project_id != project_id:
                return visited, "missing_parent"
            if folder in visited:
                return visited, "loop"
            visited.append(folder)
            folder_id = folder.parent_folder_id
        return visited, "root"

    @cached_property
    def live(self):
        sorted_cells = sorted(
            self.cells.values(), key=lambda cell: (cell.created_at, cell.cell_id)
        )
        return {
            (cell.review_id, cell.document_id, cell.column_index): cell
            for cell in sorted_cells
        }

    @cached_property
    def live_of(self):
        return group_by_key(self.live.values(), lambda cell: cell.review_id)

    def cell_documents(self, review_id):
        return {cell.document_id for cell in self.live_of[review_id]}

    def grid(self, review):
        """Return the review's documents and columns in grid order."""
        rows = sort_by_created_at(
            self.documents[d]
            for d in self.cell_documents(review.review_id)
            if d in self.documents
        )
        return rows, [
            column
            for _, column in sorted(columns_by_index(review.columns_config).items())
        ]

    def run_rows(self):
        """Yield every (review, document_id) pair to process when running all reviews."""
        for review in self.reviews.values():
            if document_ids := self.cell_documents(review.review_id):
                yield from (
                    (review, d)
                    for d in document_ids
                    if self.reads_document(d, review.user_id)
                )
            elif review.project_id is not None:
                yield from (
                    (review, d)
                    for d, row in self.documents.items()
                    if row.project_id == review.project_id
                )

    @cached_property
    def all_streams(self):
        by_id = sorted(
            group_by_key(
                self.rows("stream_events"), lambda event: event.stream_id
            ).items()
        )
        return [stream for stream in (Stream(rows) for _, rows in by_id) if stream.head]

    def streams(self, channel):
        return [stream for stream in self.all_streams if stream.head.channel == channel]

    @cached_property
    def recorded_answers(self):
        latest = {
            (stream.head.target_id, stream.head.document_id): stream
            for stream in self.streams("extract")
        }
        return {
            (*key, index): answer
            for key, stream in latest.items()
            for _, index, answer in stream.results()
        }

    @cached_property
    def chats(self):
        """Messages grouped by chat ID in creation order. The first message supplies the chat's metadata."""
        sorted_messages = sorted(
            self.messages.values(),
            key=lambda message: (message.created_at, message.message_id),
        )
        return dict(group_by_key(sorted_messages, lambda message: message.chat_id))

    @cached_property
    def document_chats(self):
        return {
            chat_id: messages
            for chat_id, messages in self.chats.items()
            if messages[0].review_id is None
        }

    def mentions(self, messages):
        """Map each document ID in a standalone chat's scope to the sources that reference it."""
        refs = [
            (file["document_id"], "files")
            for m in messages
            for file in m.files or []
            if file
        ]
        refs += [
            (get(event, "document_id"), f"{get(event, 'type')}!")
            for m in messages
            for event in parse_message_events(m)
        ]
        sources_by_document = defaultdict(set)
        for document_id, source in refs:
            document = self.documents.get(document_id)
            is_eligible = (
                document
                and document.status == "ready"
                and document.user_id == messages[0].user_id
            )
            if is_eligible and source in ("files", "doc_created!", "doc_edited!"):
                sources_by_document[document_id].add(source.rstrip("!"))
        return sources_by_document

    @cached_property
    def labels(self):
        """Label-to-document mappings for each (scope_kind, scope_id), in label order."""
        ready = (
            d
            for d in self.documents.values()
            if d.status == "ready" and d.project_id is not None
        )
        scopes = group_by_key(ready, lambda document: ("project", document.project_id))
        for chat_id, messages in self.document_chats.items():
            if messages[0].project_id is None:
                scopes["chat", chat_id] = [
                    self.documents[d] for d in self.mentions(messages)
                ]
        return {
            scope: {
                f"doc-{n}": d
                for n, d in enumerate(sort_by_created_at(documents))
                if self.current(d.document_id)
            }
            for scope, documents in scopes.items()
        }

    def chat_labels(self, chat_id):
        project_id = self.chats[chat_id][0].project_id
        return self.labels.get(
            ("chat", chat_id) if project_id is None else ("project", project_id), {}
        )

    def label_of(self, chat_id, document_id):
        return first(
            label
            for label, d in self.chat_labels(chat_id).items()
            if d.document_id == document_id
        )
