"""Synthetic edge-case rows for the stored tables."""

from clausegrid.sources import schemas
from tests.brute_force.values import word_text
from tests.support.dataset import at_minute
from tests.support.odd_values import (
    EMAILS,
    FORMATS,
    OVERSIZED_NUMBER,
    FILENAMES,
    ID_POOL_SIZES,
    TOOLS,
)

HTML_PARTS = "<h1> </h1> <H2> </h2> <p> </p> <pre> <li> </li> <link> <strong> </STRONG> <> < > &amp;lt; &nbsp;".split()
HTML_PARTS += [
    "<p\nclass='x'>",
    "\n",
    "\n\n",
    " ",
    "\x85",
    "\ufdd01",
    "\ufdd0n",
    " ",
    "$1",
    "#",
    "text",
    "text",
]


def add_stored_tables(dice, data):
    row_factories = {
        schemas.PROFILES: ("u", _random_profile),
        schemas.PROJECTS: ("p", _project),
        schemas.FOLDERS: ("f", _folder),
        schemas.WORKFLOWS: ("w", _random_workflow),
        schemas.VERSIONS: ("v", _random_version),
        schemas.DOCUMENTS: ("d", _random_document),
        schemas.EDITS: ("e", _random_edit),
        schemas.REVIEWS: ("r", _random_review),
        schemas.CELLS: ("cell", _random_cell),
        schemas.MESSAGES: ("m", _random_message),
    }
    for table, (id_prefix, factory) in row_factories.items():
        for n in range(ID_POOL_SIZES.get(id_prefix, 700)):
            timestamps = {
                "created_at": at_minute(-dice.randrange(6)),
                "updated_at": at_minute(-dice.randrange(3)),
            }
            data.add(
                table,
                f"{id_prefix}{n}",
                **{"user_id": dice.user(), **timestamps, **factory(dice, n)},
            )
    for page_id in range(300):
        data.add(
            schemas.HTML_PAGES,
            page_id,
            html=dice.mostly("".join(dice.choices(HTML_PARTS, k=16))),
        )


def _random_profile(dice, _):
    return {
        "email": dice.choice(EMAILS),
        "display_name": dice.one("Sam", "", None),
        "message_credits_used": dice.one(0, 5, 2_000_000, -(2**31)),
        "credits_reset_date": at_minute(7 * 24 * 60 + dice.randint(-1, 1)),
        "hidden_workflow_ids": dice.holey(lambda: dice.ref("w")),
    }


def _project(dice, _):
    return {
        "name": dice.name(),
        "cm_number": dice.one("A-100%", None),
        "shared_with": dice.emails(),
    }


def _folder(dice, n):
    parent_id = dice.one(f"f{n - 1}", f"f{n - 1}", dice.ref("f"), None)
    return {
        "project_id": dice.mostly("p0", "p1", "p9"),
        "name": dice.name(),
        "parent_folder_id": parent_id,
    }


def _random_workflow(dice, n):
    def make_share():
        shared_by = dice.mostly(dice.user())
        allow_edit = dice.one(True, False, None)
        return {
            "shared_with_email": dice.choice(EMAILS),
            "shared_by_user_id": shared_by,
            "allow_edit": allow_edit,
        }

    return {
        "user_id": dice.mostly(dice.user()),
        "type": dice.mostly(dice.one("tabular", "assistant"), "Tabular"),
        "prompt_md": dice.mostly("List the risks.", "", None),
        "columns_config": dice.holey(dice.column, 8),
        "practice": dice.one("Tax", "Leases", "", None),
        "is_system": n == 1,
        "shares": dice.holey(make_share, 6),
    }


def _random_version(dice, n):
    document_id = f"d{n // 2}"
    is_pdf = n // 2 % 4 == 3
    content = b"%PDF" if is_pdf else dice.word_content()
    pages = dice.some(lambda: dice.holey(dice.prose, 3), 8) if is_pdf else None
    dice.texts[document_id] = word_text(content) or " ".join(
        item or "" for page in pages or [] for item in page or []
    )
    return {
        "document_id": document_id,
        "storage_path": dice.mostly(
            f"files/{n}.{'pdf' if is_pdf else 'docx'}", "", "../shared.docx"
        ),
        "pdf_storage_path": dice.one(f"renditions/{n}.pdf", "", None),
        "source": dice.one(
            "upload", "user_upload", "assistant_edit", "generated", "user_accept"
        ),
        "version_number": dice.one(0, 1, 2, 2, 7, None),
        "display_name": dice.one(None, dice.name()),
        "content": content,
        "page_items": pages,
        "bookmarks": dice.holey(lambda: "Part", 2),
    }


def _random_document(dice, n):
    return {
        "project_id": dice.one("p0", "p0", dice.ref("p"), None),
        "filename": dice.choice(FILENAMES),
        "file_type": dice.mostly("pdf" if n % 4 == 3 else "docx", "doc", "", None),
        "size_bytes": dice.randrange(2**40),
        "status": dice.mostly("ready", "error", "Ready"),
        "folder_id": dice.mostly(dice.ref("f")),
        "current_version_id": dice.mostly(f"v{2 * n + 1}", None, dice.ref("v")),
    }


def _random_edit(dice, n):
    return {
        "document_id": dice.one(f"d{n % 3}", dice.ref("d")),
        "version_id": dice.ref("v"),
        "chat_message_id": dice.mostly(dice.ref("m")),
        "del_w_id": dice.mostly(str(dice.randrange(10)), None, ""),
        "ins_w_id": dice.mostly(str(dice.randrange(10)), None, ""),
        "deleted_text": dice.mostly(dice.prose(1), " "),
        "inserted_text": dice.prose(2),
        "status": dice.mostly("pending", "accepted", "rejected", "Pending"),
        "resolved_at": dice.one(None, at_minute(-n)),
    }


def _random_review(dice, _):
    return {
        "project_id": dice.mostly(dice.ref("p")),
        "title": dice.mostly(dice.prose(2)),
        "columns_config": dice.holey(dice.column, 24),
        "document_ids": dice.one(None, dice.holey(lambda: dice.ref("d"), 8)),
        "workflow_id": dice.mostly(dice.ref("w")),
        "shared_with": dice.emails(),
    }


def _random_cell(dice, _):
    document_id = dice.ref("d")
    index = dice.randrange(len(FORMATS))
    return {
        "review_id": dice.one("r0", "r1", "r2", "r3", "r4", "r9"),
        "document_id": document_id,
        "column_index": index,
        "content": dice.mostly(
            dice.dumped(dice.answer(document_id, index)), None, "", "42", "$5", '"text"'
        ),
        "status": dice.mostly("done", "error", "pending", "generating", "Done"),
    }


def _random_message(dice, _):
    def make_event():
        return dice.fields(
            type=dice.one(
                "content", dice.one("reasoning", "workflow_applied", "files", *TOOLS)
            ),
            text=dice.prose(2)
            + dice.one(
                "[1]", "[0, 2]", "[ 1]", "[1 ,2]", f"[{OVERSIZED_NUMBER}]", "[", "03]"
            ),
            filename=dice.name(),
            document_id=dice.ref("d"),
            version_id=dice.ref("v"),
            title="Template",
            copies=dice.entries(
                lambda: dice.fields(new_filename="b.docx", document_id=dice.ref("d")), 2
            ),
            annotations=dice.entries(dice.annotation, 2),
        )

    def make_attachment():
        return {
            "filename": dice.mostly("a.docx"),
            "document_id": dice.mostly(dice.ref("d")),
        }

    role = dice.mostly(dice.one("user", "assistant"), "system")
    content = (
        dice.prose(50)
        if (role == "user") == dice.mostly(True, False)
        else dice.entries(make_event, 8)
    )
    return {
        "chat_id": dice.ref("c"),
        "project_id": dice.one(None, dice.ref("p")),
        "review_id": dice.one(None, None, dice.ref("r")),
        "chat_title": dice.one(None, "", "Stored"),
        "role": role,
        "content": dice.mostly(dice.dumped(content)),
        "files": dice.one(None, dice.holey(make_attachment)),
        "workflow": dice.one(
            None, {"id": dice.mostly(dice.ref("w")), "title": dice.mostly("Template")}
        ),
        "annotations": dice.mostly(dice.dumped(dice.entries(dice.annotation))),
    }
