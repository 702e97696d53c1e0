"""Brute-force reference implementations of the tabular review and cell queries."""

import re
from datetime import datetime
from decimal import Decimal
from hashlib import sha256

from tests.brute_force import values
from tests.brute_force.values import (
    CITATION,
    PILL,
    WS,
    columns_by_index,
    decode,
    distinct,
    entries,
    first,
    get,
    parse,
    trim,
)
from tests.brute_force.world import is_finished

NUMERAL = r"(-?(?:[0-9]{1,30}|[0-9]{1,3}(?:,[0-9]{3}){1,9})(?:\.[0-9]{1,6})?)"
RULES = (
    [("laws of [A-Z][a-z]+", None, "grey")],
    [
        ("liability is unlimited", "Unlimited", "red"),
        (r"[$€£¥][0-9][0-9,]*(\.[0-9]+)?", None, "green"),
    ],
    [
        ("renews automatically", "[[Yes]]", "yellow"),
        ("does not renew", "[[No]]", "green"),
    ],
)


def _readable(world, request, body):
    return [
        d
        for d in distinct(entries(body, "document_ids"))
        if world.reads_document(d, request.user_id)
    ]


def create_reviews(world):
    for request, body in world.requests("create_review"):
        if request.target_id is None or world.is_member(
            request.target_id, request.user_id
        ):
            for document_id in _readable(world, request, body):
                for index, column in columns_by_index(
                    get(body, "columns_config", list)
                ).items():
                    yield request.request_id, document_id, index, get(
                        column, "name"
                    ), "pending"


def apply_workflows(world):
    for request, body in world.requests("apply_workflow"):
        workflow = world.workflows.get(request.target_id)
        user_id = request.user_id
        if not (
            workflow
            and (
                workflow.is_system
                or workflow.user_id == user_id
                or world.share(workflow, user_id)
            )
        ):
            yield request.request_id, "denied", None, None, None, None
        elif workflow.type != "tabular":
            yield request.request_id, "not_tabular", None, None, None, None
        else:
            indexes = sorted(columns_by_index(workflow.columns_config))
            count = len(_readable(world, request, body))
            yield request.request_id, "created", workflow.title, indexes, count, count * len(
                indexes
            )


def reconcile_reviews(world):
    latest_updates = {}
    for request, body in world.requests("update_review"):
        ids = get(body, "document_ids", list)
        config = get(body, "columns_config", list)
        if world.route(world.reviews.get(request.target_id), request.user_id) and (
            ids,
            config,
        ) != (None, None):
            latest_updates[request.target_id] = request, body, ids, config
    for review_id, (request, body, ids, config) in latest_updates.items():
        documents = world.cell_documents(review_id)
        if ids is not None:
            documents = documents.intersection(entries(body, "document_ids")).union(
                _readable(world, request, body)
            )
        indexes = columns_by_index(
            world.reviews[review_id].columns_config if config is None else config
        )
        grid = {
            (document_id, index): ("added", "pending")
            for document_id in documents
            for index in indexes
        }
        for cell in world.live_of[review_id]:
            is_retained = cell.document_id in documents
            grid[cell.document_id, cell.column_index] = (
                ("kept", cell.status) if is_retained else ("removed", None)
            )
        yield from (
            (review_id, *cell_key, *change) for cell_key, change in grid.items()
        )


def generate_reviews(world):
    for review, document_id in world.run_rows():
        for cell_key in (
            (review.review_id, document_id, index)
            for index in columns_by_index(review.columns_config)
        ):
            if is_finished(world.live.get(cell_key)):
                yield *cell_key, "kept", None, None, None
            elif cell_key in world.recorded_answers:
                yield *cell_key, "done", *world.recorded_answers[cell_key]
            else:
                yield *cell_key, "error", None, None, None


def regenerate_cells(world):
    streams = {
        (s.head.target_id, s.head.document_id, s.head.column_index): s
        for s in world.streams("cell")
    }
    cell_keys = set()
    for request, body in world.requests("regenerate_cell"):
        review = world.reviews.get(request.target_id)
        document_id = get(body, "document_id")
        index = get(body, "column_index", int)
        has_access = world.route(review, request.user_id) and world.reads_document(
            document_id, request.user_id
        )
        if has_access and index in columns_by_index(review.columns_config):
            cell_keys.add((request.target_id, document_id, index))
    for cell_key in cell_keys:
        stream = streams.get(cell_key)
        if not stream or not stream.complete or not trim(stream.reply):
            yield *cell_key, "error", None, None, None
        elif (
            value := parse(
                trim(re.sub("(?i)^```(json)?", "", stream.reply).removesuffix("```"))
            )
        ) is None:
            yield *cell_key, "done", trim(stream.reply)[:500], "grey", ""
        else:
            yield *cell_key, "done", *values.parse_model_answer(
                value, "summary", "value"
            )


def rule_review(world):
    for document_id in (
        d for d, document in world.documents.items() if document.status == "ready"
    ):
        pages = values.get_page_texts(world.current(document_id))
        for index, rules in enumerate(RULES):
            findings = (
                (
                    "done",
                    f"{value or match[0]} [[page:{page_no}||quote:{match[0]}]]",
                    flag,
                    page_no,
                )
                for page_no, page in enumerate(pages, 1)
                for pattern, value, flag in rules
                if (match := re.search(pattern, page))
            )
            fallback = (
                ("done", "Not Found", "grey", None)
                if pages
                else ("error", None, None, None)
            )
            yield document_id, index, *first(findings, fallback)


def build_extraction_requests(world):
    for review, document_id in world.run_rows():
        indexes = columns_by_index(review.columns_config)
        if pending := [
            i
            for i in indexes
            if not is_finished(world.live.get((review.review_id, document_id, i)))
        ]:
            text = values.review_text(world.current(document_id))
            payload = text[:120000]
            yield review.review_id, document_id, pending, len(payload), sha256(
                payload.encode()
            ).hexdigest(), payload != text


def split_extraction_requests(world):
    for review_id, document_id, pending, *_ in build_extraction_requests(world):
        text = values.review_text(world.current(document_id))
        chunks = {
            start: text[start : start + 120000]
            for start in range(0, len(text) or 1, 120000)
        }
        for n, (start, chunk) in enumerate(chunks.items()):
            yield review_id, document_id, n, len(chunks), pending, start, len(
                chunk
            ), sha256(chunk.encode()).hexdigest()


def slice_cells(world):
    def select_by_index(body, field, items):
        select_all = not get(body, field, list)
        indexes = entries(body, field, int)
        return [(n, item) for n, item in enumerate(items) if select_all or n in indexes]

    for request, body in world.requests("read_table_cells"):
        rows, columns = (
            world.grid(world.reviews[request.target_id])
            if request.target_id in world.reviews
            else ([], [])
        )
        selected = [
            (c, r)
            for c in select_by_index(body, "col_indices", columns)
            for r in select_by_index(body, "row_indices", rows)
        ]
        for entry_no, ((col_idx, column), (row_idx, document)) in enumerate(selected):
            cell = world.live.get(
                (request.target_id, document.document_id, column["index"])
            )
            _, summary, flag, _ = decode(cell and cell.content)
            answer = (summary, flag) if summary else ("(not yet generated)", None)
            yield request.request_id, entry_no, col_idx, row_idx, column[
                "name"
            ], document.filename, *answer


def _display_summaries(world, review, document_id):
    """Yield each column's summary, using None for failed cells and an empty string when no summary is available."""
    for index in sorted(columns_by_index(review.columns_config)):
        cell = world.live.get((review.review_id, document_id, index))
        if cell is None or cell.status in ("pending", "generating"):
            yield ""
        else:
            yield None if cell.status == "error" else decode(cell.content)[1] or ""


def _strip_markup(summary):
    return trim(
        re.sub(
            "[ \t]+",
            " ",
            PILL.sub(r"\1", re.sub("§[0-9]+§", "", CITATION.sub("", summary))),
        )
    )


def cell_previews(world):
    for cell_key, cell in world.live.items():
        if is_finished(cell):
            _, summary, flag, _ = decode(cell.content)
            first_line, *remaining_lines = _strip_markup(summary).split("\n")
            yield *cell_key, trim(re.sub(f"^[-*•]{WS}+", "", first_line)), bool(
                remaining_lines
            ), flag


def export_reviews(world):
    for review_id, review in world.reviews.items():
        headers = [column["name"] or "" for column in world.grid(review)[1]]
        document_ids = (
            world.cell_documents(review_id)
            if review.document_ids is None
            else set(review.document_ids)
        )
        for document_id in document_ids & world.documents.keys():
            answers = [
                "Error" if s is None else _strip_markup(s)
                for s in _display_summaries(world, review, document_id)
            ]
            yield review_id, document_id, world.documents[
                document_id
            ].filename, headers, answers


def review_markdown(world, answer_chars=None):
    def format_cell(summary):
        if not summary:
            return "(error)" if summary is None else "(not yet generated)"
        return (
            summary
            if summary[:answer_chars] == summary
            else f"{summary[:answer_chars]}…"
        )

    for review_id, review in world.reviews.items():
        rows, columns = world.grid(review)
        table = [
            [
                "Document",
                *(
                    f"Col {n}: {column['name'] or ''}"
                    for n, column in enumerate(columns)
                ),
            ]
        ]
        table.append(["---"] * len(table[0]))
        for n, row in enumerate(rows):
            table.append(
                [
                    f"Row {n}: {row.filename}",
                    *map(
                        format_cell, _display_summaries(world, review, row.document_id)
                    ),
                ]
            )
        for line_no, cells in enumerate(table):
            escaped = (
                re.sub("[\r\n]", " ", cell).replace("|", "\\|") for cell in cells
            )
            yield review_id, line_no, f"| {' | '.join(escaped)} |"


def _replace_citations_with_placeholders(text):
    ordinals = iter(range(len(text)))
    return CITATION.sub(lambda _: f"§{next(ordinals)}§", text)


def cell_citations(world):
    for cell_id, cell in world.cells.items():
        _, summary, _, reasoning = decode(cell.content)
        for field, text in (("summary", summary), ("reasoning", reasoning)):
            for ordinal, (page, quote) in enumerate(CITATION.findall(text or "")):
                yield cell_id, field, ordinal, values.int64(page), trim(
                    quote
                ), _replace_citations_with_placeholders(text)


def _get_column_config(world, cell):
    review = world.reviews.get(cell.review_id)
    return review and columns_by_index(review.columns_config).get(cell.column_index)


def _match_tag(column, pill):
    tags = column["tags"] or [] if column and column["format"] == "tag" else []
    return first(
        ((n, tag) for n, tag in enumerate(tags) if tag and tag.lower() == pill.lower()),
        (None, None),
    )


def cell_pills(world):
    for cell_id, cell in world.cells.items():
        for ordinal, pill in enumerate(
            PILL.findall(
                _replace_citations_with_placeholders(decode(cell.content)[1] or "")
            )
        ):
            yield cell_id, ordinal, pill, *_match_tag(
                _get_column_config(world, cell), pill
            )


def _parse_date(text):
    for pattern in (
        ("%d %B %Y", "%d %b %Y")
        if re.fullmatch("[0-9]{1,2} [A-Za-z]+ [0-9]{4}", text)
        else ()
    ):
        try:
            return datetime.strptime(text, pattern).date()
        except ValueError:
            continue
    return None


def _parse_typed_fields(value, column):
    """Parse a value into typed fields. The result is falsy if the value does not match the column format."""
    patterns = {
        "number": f"(){NUMERAL}",
        "percentage": f"(){NUMERAL}%",
        "monetary_amount": f"([$€£¥]){NUMERAL}",
    }
    match column["format"]:
        case name if name in patterns:
            matched = re.fullmatch(patterns[name], value)
            return matched and {
                "amount": Decimal(matched[2].replace(",", "")),
                "symbol": matched[1] or None,
            }
        case "yes_no":
            return {"[[yes]]": {"truth": True}, "[[no]]": {"truth": False}}.get(
                value.lower()
            )
        case "date":
            dates = [_parse_date(part) for part in re.split(f"{WS}*—{WS}*", value)]
            return (
                len(dates) <= 2
                and all(dates)
                and {"date_from": dates[0], "date_to": dates[-1]}
            )
        case "tag":
            tag = PILL.fullmatch(value) and _match_tag(column, value[2:-2])[1]
            return tag and {"entries": [tag]}
        case "currency":
            codes = re.split("[ ,]+", value)
            is_valid = all(re.fullmatch(r"\[\[[A-Za-z]{3}\]\]", code) for code in codes)
            return is_valid and {"entries": [code[2:-2].upper() for code in codes]}
        case "bulleted_list":
            lines = [line for line in value.split("\n") if trim(line)]
            return all(line.startswith("* ") for line in lines) and {
                "entries": [trim(line[2:]) for line in lines]
            }
    return {"entries": [value]}


def typed_cells(world):
    for cell_id, cell in world.cells.items():
        if is_finished(cell) and (column := _get_column_config(world, cell)):
            value = trim(CITATION.sub("", decode(cell.content)[1]))
            parsed = (value and _parse_typed_fields(value, column)) or {}
            fields = ("amount", "symbol", "truth", "date_from", "date_to", "entries")
            yield cell_id, bool(parsed), *map(parsed.get, fields)
