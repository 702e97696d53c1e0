"""Reference implementations of catalog mutations, applying requests sequentially."""

import re
from collections import Counter
from copy import copy
from datetime import timedelta

from tests.brute_force.values import clean_emails, entries, first, get, present, trim


def cascade_delete(world):
    chats = {chat_id: messages[0] for chat_id, messages in world.chats.items()}
    entities = {
        "project": world.projects,
        "folder": world.folders,
        "document": world.documents,
        "version": world.versions,
        "edit": world.edits,
        "workflow": world.workflows,
        "review": world.reviews,
        "cell": world.cells,
        "chat": chats,
        "message": world.messages,
    }
    deleted = set()
    for request, _ in world.requests(*(f"delete_{kind}" for kind in entities)):
        kind = request.action.removeprefix("delete_")
        target = entities[kind].get(request.target_id)
        if target and not getattr(target, "is_system", False):
            is_owner = target.user_id == request.user_id
            if (
                world.is_member(target.project_id, request.user_id)
                if kind == "folder"
                else is_owner
            ):
                deleted.add((kind, request.target_id))

    cascade_fks = {
        "folder": ("project_id", "parent_folder_id"),
        "document": ("project_id",),
        "version": ("document_id",),
        "edit": ("document_id", "version_id"),
        "review": ("project_id",),
        "cell": ("document_id", "review_id"),
        "chat": ("project_id", "review_id"),
        "message": ("chat_id",),
    }
    set_null_fks = {
        "document": ("folder_id", "current_version_id"),
        "edit": ("chat_message_id",),
        "review": ("workflow_id",),
    }

    def find_orphans(fks):
        return {
            (kind, row_id)
            for kind in fks
            for row_id, row in entities[kind].items()
            if any(
                (re.search("([a-z]+)_id", column)[1], getattr(row, column)) in deleted
                for column in fks[kind]
            )
        }

    while orphans := find_orphans(cascade_fks) - deleted:
        deleted |= orphans

    tables = {
        "project": "projects",
        "folder": "project_subfolders",
        "document": "matter_documents",
        "version": "document_versions",
        "edit": "document_edits",
        "workflow": "workflows",
        "review": "tabular_reviews",
        "cell": "tabular_cells",
        "message": "chat_messages",
    }
    yield from (
        (tables[kind], row_id, "deleted") for kind, row_id in deleted if kind != "chat"
    )
    yield from (
        (tables[kind], row_id, "unlinked")
        for kind, row_id in find_orphans(set_null_fks) - deleted
    )
    versions = [world.versions[row_id] for kind, row_id in deleted if kind == "version"]
    yield from {
        ("storage", path, "purge")
        for v in versions
        for path in (v.storage_path, v.pdf_storage_path)
        if path
    }


def move_into_folders(world):
    parents = {
        "move_folder": {
            folder_id: folder.parent_folder_id
            for folder_id, folder in world.folders.items()
        },
        "move_document": {
            document_id: document.folder_id
            for document_id, document in world.documents.items()
        },
    }
    for request, body in world.requests(*parents):
        is_folder = request.action == "move_folder"
        target = (world.folders if is_folder else world.documents).get(
            request.target_id
        )
        destination = get(body, "parent_folder_id" if is_folder else "folder_id")
        outcome = (
            "moved"
            if target and world.is_member(target.project_id, request.user_id)
            else "denied"
        )
        ancestor_id = destination
        visited = {request.target_id}
        while outcome == "moved" and ancestor_id is not None:
            if (
                ancestor_id not in world.folders
                or world.folders[ancestor_id].project_id != target.project_id
            ):
                outcome = "bad_destination"
            elif is_folder and ancestor_id in visited:
                outcome = "cycle"
            visited.add(ancestor_id)
            ancestor_id = parents["move_folder"].get(ancestor_id) if is_folder else None
        if outcome == "moved":
            parents[request.action][request.target_id] = destination
        yield request.request_id, outcome, parents[request.action].get(
            request.target_id
        )


def patch_projects(world):
    state = {
        p.project_id: [p.name, p.cm_number, p.shared_with, p.updated_at, 0]
        for p in world.projects.values()
    }
    for request, body in world.requests("update_project"):
        project = world.projects.get(request.target_id)
        emails = (
            None
            if get(body, "shared_with", list) is None
            else clean_emails(entries(body, "shared_with"))
        )
        if (
            project
            and project.user_id == request.user_id
            and world.own_email(request.user_id) not in (emails or [])
        ):
            current = state[request.target_id]
            updates = (
                get(body, "name"),
                get(body, "cm_number"),
                emails,
                request.ts,
                current[-1] + 1,
            )
            state[request.target_id] = list(map(present, updates, current))
    return ((project_id, *fields) for project_id, fields in state.items())


def patch_workflows(world):
    state = {
        workflow_id: dict(vars(workflow))
        for workflow_id, workflow in world.workflows.items()
    }
    counts = Counter()
    for request, body in world.requests("update_workflow"):
        if workflow := world.workflows.get(request.target_id):
            is_editor = (world.share(workflow, request.user_id) or {}).get(
                "allow_edit"
            ) is True
            accepted = not workflow.is_system and (
                workflow.user_id == request.user_id or is_editor
            )
            counts[request.target_id, accepted] += 1
            for field, value in (body or {}).items():
                if accepted and (
                    type(value) is str or (field, value) == ("practice", None)
                ):
                    state[request.target_id][field] = value
    for key, row in state.items():
        yield key, row["title"], row["prompt_md"], row["practice"], counts[
            key, True
        ], counts[key, False]


def share_workflows(world):
    existing_shares = {}
    for workflow_id, workflow in world.workflows.items():
        for email, shared_by, allow_edit in (
            share.values() for share in workflow.shares or [] if share
        ):
            if email is not None:
                existing_shares.setdefault(
                    (workflow_id, email), (shared_by, allow_edit, "kept")
                )
    shares = dict(existing_shares)
    for request, body in world.requests("share_workflow"):
        workflow, emails = world.workflows.get(request.target_id), clean_emails(
            entries(body, "emails")
        )
        can_share = (
            workflow and workflow.user_id == request.user_id and not workflow.is_system
        )
        if can_share and world.own_email(request.user_id) not in emails:
            for key in ((request.target_id, email) for email in emails):
                change_type = "replaced" if key in existing_shares else "inserted"
                shares[key] = (
                    request.user_id,
                    bool(get(body, "allow_edit", bool)),
                    change_type,
                )
    return ((*key, *share) for key, share in shares.items())


def hide_workflows(world):
    hidden = {
        (u.user_id, w): None
        for u in world.users.values()
        for w in u.hidden_workflow_ids or []
        if w is not None
    }
    for request, _ in world.requests("hide_workflow", "unhide_workflow"):
        if not trim(request.target_id or ""):
            continue
        if request.action == "hide_workflow":
            hidden.setdefault((request.user_id, request.target_id), request.ts)
        else:
            hidden.pop((request.user_id, request.target_id), None)
    return ((*key, hidden_at) for key, hidden_at in hidden.items())


def patch_reviews(world):
    reviews = {key: copy(review) for key, review in world.reviews.items()}
    counts = Counter()
    for request, body in world.changes("patch_review"):
        review, project_id = reviews.get(request.target_id), get(body, "project_id")
        emails = (
            None
            if get(body, "shared_with", list) is None
            else clean_emails(entries(body, "shared_with"))
        )
        accepted = bool(world.route(review, request.user_id)) and project_id in (
            None,
            *world.projects,
        )
        if accepted and emails is not None:
            accepted = (
                review.user_id == request.user_id
                and world.own_email(request.user_id) not in emails
            )
        counts[request.target_id, accepted] += 1
        if accepted:
            review.title, review.updated_at = (
                present(get(body, "title"), review.title),
                request.ts,
            )
            review.shared_with = present(emails, review.shared_with)
            if project_id is not None or (body or {}).get("project_id", "") is None:
                review.project_id = project_id
    for key, r in reviews.items():
        yield key, r.title, r.project_id, r.shared_with, r.updated_at, counts[
            key, True
        ], counts[key, False]


def patch_profiles(world):
    fields = ("displayName", "organisation")
    counts = Counter()
    state = {
        key: [
            u.display_name,
            u.organisation,
            u.tier,
            u.message_credits_used,
            u.credits_reset_date,
            False,
        ]
        for key, u in world.users.items()
    }
    for request, body in world.changes("update_profile"):
        accepted = body is not None and all(
            k in fields and (v is None or type(v) is str) for k, v in body.items()
        )
        counts[request.user_id, accepted] += 1
        if accepted:
            profile = state.setdefault(
                request.user_id,
                [None, None, "Free", 0, request.ts + timedelta(days=30), True],
            )
            for field, value in body.items():
                profile[fields.index(field)] = trim(value or "") or None
    return (
        (key, *profile, counts[key, True], counts[key, False])
        for key, profile in state.items()
    )


def _verdict(success_outcome, **rejections):
    return first(
        (reason for reason, applies in rejections.items() if applies), success_outcome
    )


def _name(body, field):
    return trim(get(body, field) or "") or None


def create_projects(world):
    for request, body in world.changes("create_project"):
        self_share = world.own_email(request.user_id) in clean_emails(
            entries(body, "shared_with")
        )
        yield request.request_id, _verdict(
            "created", blank=not _name(body, "name"), self_share=self_share
        )


def create_folders(world):
    for request, body in world.changes("create_folder"):
        parent_id = get(body, "parent_folder_id")
        denied = not world.is_member(request.target_id, request.user_id)
        no_parent = (
            parent_id
            and getattr(world.folders.get(parent_id), "project_id", None)
            != request.target_id
        )
        yield request.request_id, _verdict(
            "created", blank=not _name(body, "name"), denied=denied, no_parent=no_parent
        )


def create_workflows(world):
    for request, body in world.changes("create_workflow"):
        unknown_type = get(body, "type") not in ("assistant", "tabular")
        yield request.request_id, _verdict(
            "created", blank=not _name(body, "title"), unknown_type=unknown_type
        )


def rename_folders(world):
    for request, body in world.changes("rename_folder"):
        folder = world.folders.get(request.target_id)
        name = _name(body, "name")
        denied = not (folder and world.is_member(folder.project_id, request.user_id))
        yield request.request_id, request.target_id, name, _verdict(
            "renamed", blank=not name, denied=denied
        )


def rename_chats(world):
    for request, body in world.changes("rename_chat"):
        messages = world.document_chats.get(request.target_id)
        title = _name(body, "title")
        denied = not messages or messages[0].user_id != request.user_id
        yield request.request_id, request.target_id, title, _verdict(
            "renamed", blank=not title, denied=denied
        )


def unshare_workflows(world):
    revoked_shares = {
        (request.target_id, request.user_id, email)
        for request, body in world.changes("unshare_workflow")
        for email in clean_emails([get(body, "shared_with_email")])
    }
    for key, workflow in world.workflows.items():
        for email in {
            get(share, "shared_with_email") for share in workflow.shares or []
        } - {None}:
            yield key, email, (
                "withdrawn"
                if (key, workflow.user_id, email) in revoked_shares
                else "kept"
            )
