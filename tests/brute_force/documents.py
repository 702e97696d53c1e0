"""Reference implementations of document upload, copy, rename, export and text processing queries."""

import math
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np

from tests.brute_force import values
from tests.brute_force.values import W, distinct, entries, first, get, present, trim

MAX_BYTES = 104857600
EXTENSION = re.compile(r"\.[A-Za-z0-9]{1,6}\Z")


def _file_extension(filename):
    return filename.rpartition(".")[2].lower() if "." in filename else ""


def ingest_uploads(world):
    for request, _ in world.requests("upload_document"):
        metadata = (None,) * 4
        if (request.size_bytes or 0) > MAX_BYTES:
            outcome = "too_large"
        elif request.target_id is not None and not world.is_member(
            request.target_id, request.user_id
        ):
            outcome = "denied"
        elif request.content is None or request.filename is None:
            outcome = "no_file"
        elif _file_extension(request.filename) not in ("pdf", "docx", "doc"):
            outcome = "bad_type"
        else:
            outcome = "ready"
            metadata = (
                _file_extension(request.filename),
                len(request.content),
                sha256(request.content).hexdigest(),
                1,
            )
        yield request.request_id, outcome, *metadata


def upload_versions(world):
    uploads_by_document = {}
    for request, body in world.requests("upload_version"):
        if (request.size_bytes or 0) > MAX_BYTES:
            outcome = "too_large"
        elif request.content is None or request.filename is None:
            outcome = "no_file"
        elif not world.reads_document(request.target_id, request.user_id):
            outcome = "denied"
        elif (
            len(
                {
                    _file_extension(request.filename),
                    world.documents[request.target_id].file_type,
                }
                - {"", None}
            )
            == 2
        ):
            outcome = "type_mismatch"
        else:
            name = trim(get(body, "display_name") or "")[:200] or request.filename
            uploads_by_document.setdefault(request.target_id, []).append(
                (request.request_id, name)
            )
            continue
        yield request.request_id, outcome, None, None, None
    for document_id, uploads in uploads_by_document.items():
        for n, (request_id, name) in enumerate(uploads, 1):
            yield request_id, "added", world.last_number(
                document_id
            ) + n, name, n == len(uploads)


def replicate_documents(world):
    ext_regex = re.compile(r"\.[^./\\]+\Z")
    for request, body in world.requests("replicate_document"):
        document = world.documents.get(request.target_id)
        version = world.current(request.target_id)
        if not version or version.content is None or document.status != "ready":
            continue
        copy_count = min(
            max(math.floor(present(get(body, "count", int, float), 1)), 1), 20
        )
        name = trim(get(body, "new_filename") or "")
        stem = ext_regex.sub("", name or document.filename)
        extension = first(ext_regex.findall(document.filename), "")
        for n in (
            range(1, copy_count + 1)
            if world.is_member(document.project_id, request.user_id)
            else ()
        ):
            suffix = f" ({n})" if copy_count > 1 else "" if name else " (copy)"
            yield request.request_id, n, stem + suffix + extension, document.project_id, version.version_id


def assign_documents(world):
    project_by_document = {
        document_id: document.project_id
        for document_id, document in world.documents.items()
    }
    for request, body in world.requests("assign_document"):
        document, version = world.documents.get(request.target_id), world.current(
            request.target_id
        )
        project_id = get(body, "project_id")
        copy_metadata = (None,) * 3
        if (
            not document
            or document.user_id != request.user_id
            or not world.is_member(project_id, request.user_id)
        ):
            outcome = "denied"
        elif project_by_document[request.target_id] == project_id:
            outcome = "unchanged"
        elif project_by_document[request.target_id] is None:
            outcome, project_by_document[request.target_id] = "moved", project_id
        elif version and version.content is None:
            outcome = "failed"
        else:
            outcome = "copied"
            if version:
                name = present(version.display_name, document.filename)
                copy_metadata = present(version.version_number, 1), version.source, name
        yield request.request_id, outcome, *copy_metadata


def copy_renditions(world):
    replicas = [
        (request_id, copy_no, False)
        for request_id, copy_no, *_ in replicate_documents(world)
    ]
    assigned = [
        (request_id, 1, True)
        for request_id, outcome, *_ in assign_documents(world)
        if outcome == "copied"
    ]
    for request_id, copy_no, is_assigned in replicas + assigned:
        version = world.current(world.log[request_id].target_id)
        path = version and version.pdf_storage_path or None
        rendition = (
            "none"
            if path is None
            else "same_file" if is_assigned and path == version.storage_path else "copy"
        )
        yield request_id, copy_no, rendition, path


def tokenize_version(version):
    return re.findall(
        f"[^{values.WHITESPACE_CHARS}]+", " ".join(values.get_page_texts(version))
    )


def common_subsequence_length(old, new):
    token_ids = {token: token_id for token_id, token in enumerate(new)}
    new_ids = np.array([token_ids[token] for token in new])
    dp_row = np.zeros(len(new) + 1, int)
    for token in old:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (new_ids == token_ids.get(token, -1)))
        )
    return int(dp_row[-1])


def compare_versions(world):
    for document_id in world.documents:
        for old_version, new_version in pairwise(world.versions_of[document_id]):
            result = "no_text", None, None, None
            if values.get_page_texts(old_version) and values.get_page_texts(
                new_version
            ):
                old = tokenize_version(old_version)
                new = tokenize_version(new_version)
                lcs_length = common_subsequence_length(old, new)
                result = (
                    "same" if old == new else "changed",
                    lcs_length,
                    len(old) - lcs_length,
                    len(new) - lcs_length,
                )
            yield new_version.version_id, document_id, old_version.version_id, *result


def rename_documents(world):
    filenames = {
        document_id: document.filename
        for document_id, document in world.documents.items()
    }
    for request, body in world.requests("rename_document"):
        document, name = (
            world.documents.get(request.target_id),
            trim(get(body, "filename") or "")[:200],
        )
        if not document or not world.is_member(document.project_id, request.user_id):
            yield request.request_id, "denied", None
        elif not name:
            yield request.request_id, "blank", None
        else:
            if not EXTENSION.search(name):
                name += first(EXTENSION.findall(filenames[request.target_id]), "")
            filenames[request.target_id] = name
            yield request.request_id, "renamed", name
    for request, body in world.requests("rename_version"):
        version = world.versions.get(request.target_id)
        name = trim(get(body, "display_name") or "")[:200]
        if not version or not world.reads_document(
            version.document_id, request.user_id
        ):
            yield request.request_id, "denied", None
        else:
            yield request.request_id, "renamed" if name else "cleared", name or None


def export_documents(world):
    for request, body in world.requests("download_documents"):
        for document_id in distinct(entries(body, "document_ids")):
            version = world.current(document_id)
            if (
                not version
                or version.content is None
                or not world.reads_document(document_id, request.user_id)
            ):
                continue
            name = filename = world.documents[document_id].filename
            dot_idx = filename.rfind(".")
            stem, extension = (
                (filename[:dot_idx], filename[dot_idx:])
                if dot_idx > 0
                else (filename, "")
            )
            if display_name := trim(version.display_name or ""):
                name = (
                    display_name
                    if EXTENSION.search(display_name, 1)
                    else display_name + extension
                )
            elif (version.version_number or 0) >= 1:
                name = (
                    f"{stem} [Edited V{version.version_number}]{extension or '.docx'}"
                )
            name = re.sub(r"[/\\\x00-\x1f\x7f]", "_", trim(name) or "download")
            digest = sha256(version.content).hexdigest()
            yield request.request_id, document_id, filename, name, len(
                version.content
            ), digest


def _parse_docx_versions(world):
    docx_versions = (
        version
        for version in world.versions.values()
        if version.storage_path.endswith(".docx")
    )
    return (
        (version.version_id, values.parse_docx_root(version.content))
        for version in docx_versions
    )


def docx_runs(world):
    for version_id, root in _parse_docx_versions(world):
        if root is None:
            yield version_id, -1, -1, "error", None, None, None, None, None
            continue
        for para_idx, paragraph in enumerate(values.paragraphs(root)):
            rows = [
                (
                    kind,
                    child.get(f"{W}id"),
                    child.get(f"{W}author"),
                    values.extract_text(run),
                    *values.style(run),
                )
                for child, kind, run in values.runs(paragraph)
            ]
            for run_idx, row in enumerate(
                rows or [("text", None, None, "", False, False)]
            ):
                yield version_id, para_idx, run_idx, *row


def docx_text(world):
    for version_id, root in _parse_docx_versions(world):
        if root is None:
            yield version_id, False, None, None
        else:
            yield version_id, True, len(values.paragraphs(root)), "\n".join(
                values.paragraph_texts(root)
            )


def html_to_markdown(world):
    def replace_tags(tag_pattern, formatter, text):
        pattern = f"<({tag_pattern})[^>]*>([^\n\r\u2028\u2029]*?)</\\1>"
        return re.sub(
            pattern,
            lambda match: formatter(*match.groups()),
            text,
            flags=re.IGNORECASE | re.ASCII,
        )

    for page in world.rows("pages"):
        if page.html is None:
            yield page.page_id, None
            continue
        text = replace_tags(
            "h[1-6]", lambda tag, inner: f"{'#' * int(tag[1])} {inner}\n\n", page.html
        )
        text = replace_tags("strong", lambda _, inner: f"**{inner}**", text)
        text = replace_tags("li", lambda _, inner: f"- {inner}\n", text)
        text = re.sub(
            "<[^>]+>", "", replace_tags("p", lambda _, inner: f"{inner}\n\n", text)
        )
        for entity, character in {
            "nbsp": " ",
            "amp": "&",
            "lt": "<",
            "gt": ">",
        }.items():
            text = text.replace(f"&{entity};", character)
        yield page.page_id, trim(re.sub("\n\n+", "\n\n", text))


def document_outline(world):
    for document_id in world.documents:
        version, nodes = world.current(document_id), []
        if version and version.page_items is None:
            lines = (values.word_text(version.content) or "").split("\n")
            nodes = [(line[:100], None) for line in lines if trim(line)][:30]
        elif version and len(version.page_items) > 5:
            nodes = [
                (present(title, f"Item {n}"), None)
                for n, title in enumerate(version.bookmarks or [], 1)
            ]
            nodes = nodes or [
                (f"Page {n}", n) for n in range(1, len(version.page_items) + 1)
            ]
        yield from ((document_id, node_no, *node) for node_no, node in enumerate(nodes))


def refresh_document_texts(world):
    for version_id, version in world.versions.items():
        yield version_id, version.document_id, "added", values.get_page_texts(version)
