"""Synthetic edge-case rows for the request log and recorded event streams."""

from clausegrid.sources import schemas
from tests.support.dataset import at_minute
from tests.support.odd_values import EMAILS, FORMATS, TOOLS

# Maps each action to its target's ID prefix and the number of requests to generate.
ACTIONS = {
    "upload_document": ("p", 40),
    "upload_version": ("d", 60),
    "open_document": ("d", 40),
    "download_documents": ("p", 20),
    "rename_document": ("d", 80),
    "rename_version": ("v", 30),
    "move_document": ("d", 40),
    "move_folder": ("f", 50),
    "assign_document": ("d", 120),
    "accept_edit": ("e", 50),
    "reject_edit": ("e", 50),
    "create_review": ("p", 20),
    "update_review": ("r", 20),
    "apply_workflow": ("w", 30),
    "clear_cells": ("r", 10),
    "regenerate_cell": ("r", 200),
    "update_project": ("p", 30),
    "update_workflow": ("w", 40),
    "share_workflow": ("w", 50),
    "hide_workflow": ("w", 40),
    "unhide_workflow": ("w", 20),
    "search_directory": ("p", 30),
    "delete_project": ("p", 1),
    "delete_folder": ("f", 3),
    "delete_document": ("d", 8),
    "delete_review": ("r", 4),
    "delete_chat": ("c", 8),
    "delete_workflow": ("w", 8),
    "read_document": ("p", 50),
    "find_in_document": ("d", 120),
    "read_table_cells": ("r", 30),
    "replicate_document": ("d", 50),
    "edit_document": ("d", 120),
    "generate_docx": ("p", 40),
}
CHANGES = {
    "patch_review": ("r", 400),
    "update_profile": ("u", 60),
    "rename_chat": ("c", 40),
    "create_project": ("p", 20),
    "create_folder": ("p", 30),
    "rename_folder": ("f", 30),
    "create_workflow": ("w", 20),
    "unshare_workflow": ("w", 40),
}
HEADINGS = (
    "Supply Agreement",
    "Agreement",
    "Signatures",
    "Signature page",
    "§",
    " ",
    "",
)
MARKERS = [
    "",
    "",
    "- 1. ",
    *(
        f"{m} "
        for m in "- • (a) i. IV) v. mix. Mr. (a. 3) 1.2. 2.1.3.4.5.6 By: NAME:".split()
    ),
]


def add_requests(dice, data):
    for action, (id_prefix, count) in ACTIONS.items():
        for _ in range(count):
            target_id = dice.ref(id_prefix)
            fields = _body(dice, action, target_id)
            data.request(
                action,
                target_id if dice.random() < 0.95 else dice.one(None, " "),
                (
                    dice.dumped(dice.fields(**fields))
                    if fields
                    else dice.mostly(None, "{}", "{")
                ),
                ts=at_minute(dice.randrange(70)),
                user_id=dice.user(),
                client_ip=dice.mostly("192.0.2.1", None, "192.0.2.2"),
                filename=dice.mostly(dice.name()),
                size_bytes=dice.mostly(3, None, 104857600, 104857601),
                content=dice.mostly(b"abc", b"", None),
            )


def add_streams(dice, data):
    def add_stream(channel, target_id, events, **common_fields):
        terminal_events = dice.mostly(
            [{"event_type": "end"}], [], [{"event_type": "error"}]
        )
        rows = data.stream(
            channel, target_id, *events, *terminal_events, **common_fields
        )
        if rows and dice.random() < 0.1:
            data.rows[schemas.STREAM_EVENTS].remove(dice.choice(rows))

    for _ in range(150):
        document_id = dice.ref("d")
        answers = [
            dice.answer(document_id, dice.randrange(len(FORMATS)))
            for _ in range(dice.randrange(10))
        ]
        response = "".join(
            dice.dumped(a) + dice.one("\n", "\n", "\r\n", " \n\n", "\n```\n", "")
            for a in answers
        )
        add_stream(
            "extract",
            dice.ref("r"),
            _random_chunks(dice, response),
            document_id=dice.mostly(document_id),
        )
    for _ in range(200):
        document_id, index = f"d{dice.randrange(4)}", dice.randrange(4)
        response = dice.mostly(
            dice.dumped(dice.answer(document_id, index)), "", " ", "12", dice.prose(200)
        )
        fenced = (
            dice.one("", "", "```JSON\n", "```", " ```")
            + response
            + dice.one("", "", "\n```", "```\n")
        )
        add_stream(
            "cell",
            dice.ref("r"),
            _random_chunks(dice, fenced),
            document_id=document_id,
            column_index=index,
        )
    for _ in range(24):
        add_stream(
            "title", dice.ref("c"), _random_chunks(dice, dice.one(" ", dice.prose(40)))
        )
    for _ in range(120):
        add_stream(
            "chat",
            dice.ref("c"),
            [
                event
                for step in dice.some(lambda: _random_turn_step(dice), 10)
                for event in step
            ],
        )
    for _ in range(30):
        add_stream(
            "grid", dice.ref("r"), dice.some(lambda: _random_grid_line(dice), 80)
        )


def add_changes(dice, data):
    for action, (id_prefix, count) in CHANGES.items():
        for _ in range(count):
            fields = {
                name: value
                for name, value in _random_change(dice, action).items()
                if dice.random() < 0.7
            }
            body = dice.mostly(dice.dumped(dice.fields(**fields)))
            data.change(
                action,
                dice.ref(id_prefix),
                body,
                ts=at_minute(dice.randrange(70)),
                user_id=dice.ref("u"),
            )


def add_tool_results(dice, data):
    def make_edit_annotation():
        return {
            "edit_id": dice.mostly(dice.ref("e")),
            "deleted_text": dice.prose(2),
            "inserted_text": dice.mostly("new"),
        }

    for _ in range(60):
        citations = [
            {"ref": n, "doc_id": f"doc-{n}", "quote": "words"} for n in range(4)
        ]
        tool_events = [
            {"event_type": dice.one("doc_edited", dice.choice(TOOLS))} for _ in range(6)
        ]
        data.stream(
            "chat",
            dice.ref("c"),
            *tool_events,
            f"<CITATIONS>{dice.dumped(citations)}</CITATIONS>",
            {"event_type": "end"},
        )
    for event in data.rows[schemas.STREAM_EVENTS]:
        if event["event_type"] in TOOLS and dice.random() < 0.9:
            version_fields = {
                "version_id": dice.mostly(f"new-{dice.randrange(999)}"),
                "version_number": dice.mostly(event["seq"]),
            }
            result_fields = {
                "seq": event["seq"],
                "document_id": dice.mostly(dice.ref("d")),
                "annotations": dice.holey(make_edit_annotation),
            }
            data.add(
                schemas.TOOL_RESULTS,
                event["stream_id"],
                **version_fields,
                **result_fields,
            )


def add_list_searches(dice, data):
    for search_id in range(300):
        data.add(
            schemas.LIST_SEARCHES,
            search_id,
            ts=at_minute(0),
            user_id=dice.ref("u"),
            list_name=dice.one("reviews", "chats", "workflows"),
            query=dice.one("A", " night ", "%", "", None),
            tab=dice.one(
                "all",
                "in-project",
                "standalone",
                "builtin",
                "custom",
                "hidden",
                "",
                None,
            ),
            project_id=dice.one(None, None, "", dice.ref("p")),
            practice=dice.mostly(None, "", "Tax"),
            workflow_type=dice.one(None, "", "assistant", "tabular"),
        )


def _random_change(dice, action):
    match action:
        case "patch_review":
            sharing_fields = dice.one({}, {"shared_with": [*dice.emails()[:2], 7]})
            return {
                "title": dice.name(),
                "project_id": dice.mostly(dice.ref("p")),
                **sharing_fields,
            }
        case "update_profile":
            return {
                "displayName": dice.name(),
                "organisation": dice.mostly(" Firm "),
                **dice.mostly({}, {"tier": None}),
            }
        case "unshare_workflow":
            return {"shared_with_email": dice.choice(EMAILS)}
    base_fields = {
        "name": dice.name(),
        "title": dice.name(),
        "type": dice.mostly("tabular", "Tabular"),
    }
    return {
        **base_fields,
        "parent_folder_id": dice.ref("f"),
        "shared_with": dice.emails(),
    }


def _body(dice, action, target_id):
    match action:
        case "upload_version" | "rename_version" | "rename_document":
            return {"display_name": dice.name(), "filename": dice.name()}
        case "open_document":
            return {
                "version_id": dice.one("", dice.ref("v"), f"v{2 * int(target_id[1:])}")
            }
        case "move_document" | "move_folder" | "assign_document":
            return {
                "folder_id": dice.ref("f"),
                "parent_folder_id": dice.ref("f"),
                "project_id": dice.ref("p"),
            }
        case (
            "download_documents"
            | "create_review"
            | "update_review"
            | "apply_workflow"
            | "clear_cells"
        ):
            document_ids = dice.entries(lambda: dice.ref("d"), 8)
            columns = dice.entries(lambda: dice.fields(**dice.column()), 6)
            return {
                "title": "Grid",
                "document_ids": dice.mostly(document_ids),
                "columns_config": dice.mostly(columns),
            }
        case "regenerate_cell":
            return {
                "document_id": f"d{dice.randrange(4)}",
                "column_index": dice.randrange(4),
            }
        case "update_project":
            return {
                "name": dice.name(),
                "cm_number": dice.name(),
                "shared_with": [*dice.emails(), 7],
            }
        case "update_workflow":
            return {
                "title": dice.name(),
                "prompt_md": dice.name(),
                "practice": dice.one(None, "Tax", 7),
            }
        case "share_workflow":
            return {
                "emails": dice.emails(),
                "allow_edit": dice.one(True, False, "true"),
            }
        case "search_directory":
            return {
                "query": dice.one("A", " night ", "%", "é", ""),
                "file_type": dice.one(None, "pdf"),
            }
        case "read_document":
            return {
                "doc_id": dice.one(
                    f"doc-{dice.randrange(12)}", dice.name(), dice.ref("d")
                )
            }
        case "find_in_document":
            excerpt = dice.excerpt(target_id, 9)
            return {
                "query": dice.one(
                    excerpt, excerpt.upper(), excerpt.lower(), "aa", "i", " "
                ),
                "max_results": dice.one(None, None, -1, 0, 2, 10**12),
                "context_chars": dice.one(None, -1, 0, 3, 10**12),
            }
        case "read_table_cells":
            return {
                field: dice.some(lambda: dice.randint(-1, 9))
                for field in ("col_indices", "row_indices")
            }
        case "replicate_document":
            return {
                "count": dice.one(None, -4, 1, 2.9, 25, 1e30),
                "new_filename": dice.name(),
            }
        case "edit_document":
            return {"edits": dice.entries(lambda: _random_edit(dice, target_id), 6)}
        case "generate_docx":
            return {
                "title": dice.mostly("Supply Agreement", "ß & <é>", "", "a " * 40),
                "landscape": dice.one(True, False),
                "sections": dice.entries(lambda: _random_section(dice), 6),
            }
    return None


def _random_edit(dice, document_id):
    text = dice.choice(dice.texts.get(document_id, "").split("\n"))
    start = dice.randint(0, len(text))
    end = start + dice.one(0, 1, 3, 9, 25)
    search_text = dice.mostly(
        text[start:end], text[start:end].replace("’", "'").replace(" ", " "), "absent"
    )
    return dice.fields(
        find=search_text,
        replace=dice.one(
            dice.prose(2),
            dice.prose(1),
            f"{search_text}!",
            search_text[1:],
            search_text,
            "",
            "a\r\n\tb",
        ),
        context_before=dice.mostly(text[max(start - 12, 0) : start], "", "wrong"),
        context_after=dice.mostly(text[end : end + 12], "", "wrong"),
    )


def _random_section(dice):
    def make_cells():
        return dice.entries(lambda: dice.prose(1))

    lines = dice.some(lambda: dice.choice(MARKERS) + dice.prose(2), 6)
    return dice.fields(
        heading=dice.one("", "", "2. ", "1.2 ", "1.2.3.4.5) ")
        + dice.one("Price ß", dice.choice(HEADINGS)),
        level=dice.one(None, -1, 1, 2, 3, 9),
        content=dice.one("\n", "\r\n").join(
            dice.mostly(lines, [dice.one("- x", "ii. x", "1.1.1.1.1 x")] * 55)
        ),
        pageBreak=dice.one(True, False),
        table=dice.fields(headers=make_cells(), rows=dice.entries(make_cells)),
    )


def _random_chunks(dice, text):
    offsets = [0, *sorted(dice.some(lambda: dice.randint(0, len(text)))), len(text)]
    return [
        {"event_type": "content_delta", "text": text[start:end] or None}
        for start, end in zip(offsets, offsets[1:])
    ]


def _random_turn_step(dice):
    tool = dice.one("doc_find", dice.choice(TOOLS))
    tool_fields = {"filename": dice.one("a.docx", None), "query": dice.one("fee", None)}
    citations_block = f"<CITATIONS>{dice.dumped(dice.entries(dice.annotation))}{dice.mostly('</CITATIONS>', '')}"
    return dice.one(
        _random_chunks(dice, dice.prose()),
        _random_chunks(dice, dice.prose(2) + citations_block),
        ["<CITA", {"event_type": "reasoning_delta", "text": "hm"}, "TIONS>"][
            : dice.randint(1, 3)
        ],
        [{"event_type": "reasoning_delta", "text": dice.mostly(dice.prose(2))}] * 2,
        [
            {
                "event_type": dice.mostly("tool_call_start", "reasoning_block_end"),
                "text": "tool",
            }
        ],
        [
            {
                "event_type": tool.replace("replicated", "replicate") + "_start",
                **tool_fields,
            }
        ]
        * dice.one(1, 2),
        [{"event_type": tool, **tool_fields}],
    )


def _random_grid_line(dice):
    update = dice.fields(
        type=dice.mostly("cell_update", "other"),
        document_id=f"d{dice.randrange(3)}",
        column_index=dice.randrange(3),
        content=dice.mostly(dice.answer("d0", 0)),
        status=dice.one("done", "generating"),
    )
    prefix = dice.mostly("data: ", "data: ", " data:", "")
    return {"event_type": "line", "text": dice.mostly(prefix + dice.dumped(update))}
