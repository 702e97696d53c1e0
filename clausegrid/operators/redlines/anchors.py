"""Resolve each requested edit to a unique location in its document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import is_json_object, json_list, json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import (
    SPACE,
    ColumnOrName,
    collapse_spaces,
    joined,
    count_occurrences,
    empty_if_null,
    slice_text,
)
from clausegrid.operators.common.keyed import semi_join
from clausegrid.operators.common.parallelism import repartition_if_small
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import with_text
from clausegrid.operators.documents.versions import get_current_version_ids
from clausegrid.sources.word.reading import word_editing_view

EDIT_ORDER = (*REQUEST_ORDER, "edit_no")
EDIT_FIELDS = ("find", "replace", "context_before", "context_after")
# Unicode characters that are normalised to their ASCII equivalents when matching edits.
CHAR_REPLACEMENTS = {
    "‘": "'",
    "’": "'",
    "′": "'",
    "“": '"',
    "”": '"',
    "″": '"',
    "–": "-",
    "—": "-",
    "\u200b": " ",
}

# The context that each match tier requires before and after the search text.
_MATCH_TIERS = {
    1: ("before", "after"),
    2: ("before", "''"),
    3: ("''", "after"),
    4: ("''", "''"),
}


def parse_edit_requests(request_log: DataFrame) -> DataFrame:
    """Return one row per edit in edit_document requests, with its `edit_no` and four text fields (empty if missing)."""
    edits = parse_requests(request_log, "edit_document", target="document_id").select(
        *REQUEST_ORDER,
        "document_id",
        F.posexplode(json_list("body", "edits")).alias("edit_no", "edit"),
    )
    text_cols = {
        field: empty_if_null(json_string("edit", field)) for field in EDIT_FIELDS
    }
    return edits.filter(is_json_object("edit")).withColumns(text_cols).drop("edit")


def get_editable_files(
    document_ids: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Return (document_id, content) for the current version of each docx document in `document_ids`."""
    editable = semi_join(
        documents.filter("file_type = 'docx'"), document_ids, "document_id"
    )
    return files.of(get_current_version_ids(editable), "content").select(
        "document_id", "content"
    )


def read_editing_views(files: DataFrame, with_runs: bool = False) -> DataFrame:
    """Parse each file once into (document_id, paragraphs, last_revision_id, runs). Non-Word files get null view fields."""
    parsed = with_columns_computed_once(
        repartition_if_small(files), view=word_editing_view("content", F.lit(with_runs))
    )
    return parsed.select("document_id", "view.*")


def resolve_edit_anchors(edits: DataFrame, views: DataFrame) -> DataFrame:
    """Add each edit's outcome and, if it is anchored, its match tier, location and original text (`found`).

    Tiers are tried in order: both contexts, preceding context only, following context only, then no context. The
    first tier with exactly one match in the document is used. Each document is normalised once, to one line per
    paragraph. The normalised search text has no line breaks, so it cannot match across paragraphs.
    """
    lines = F.when(
        F.size("paragraphs") > 0,
        F.array_join(F.transform("paragraphs", _normalise_text), "\n"),
    )
    search_fields = {
        "needle": "find",
        "before": "context_before",
        "after": "context_after",
    }
    rejection_reason = first_matching_condition(
        no_file=F.isnull("paragraphs"),
        empty=F.expr("find = '' AND replace = ''"),
        no_context=F.expr("find = '' AND context_before = '' AND context_after = ''"),
    )
    normalised_edits = edits.withColumns(
        {name: _normalise_text(field) for name, field in search_fields.items()}
    )
    edits_with_text = with_text(
        normalised_edits, views.withColumn("lines", lines), ["request_id"]
    ).withColumn("refusal", rejection_reason)

    match = F.coalesce(
        *(
            _find_unique_match(tier, *contexts)
            for tier, contexts in _MATCH_TIERS.items()
        )
    )
    edits_with_match = with_columns_computed_once(
        edits_with_text, match=F.when(F.isnull("refusal"), match)
    ).withColumns(
        {
            "para_idx": count_occurrences("match.head", F.lit("\n")),
            "at": F.length(F.substring_index("match.head", "\n", -1)),
        }
    )
    paragraph = F.expr("paragraphs[para_idx]")
    last_char_offset = F.expr("at + greatest(length(needle) - 1, 0)")
    offsets = {
        "start_offset": _to_original_offset(paragraph, F.col("at")),
        "end_offset": _to_original_offset(paragraph, last_char_offset)
        + F.expr("int(needle <> '')"),
    }
    match_status = first_matching_condition(
        anchored=F.isnotnull("match"),
        ambiguous=F.contains("lines", "needle"),
        otherwise="not_found",
    )
    return edits_with_match.withColumns(offsets).select(
        *edits.columns,
        F.coalesce("refusal", match_status).alias("outcome"),
        "match.tier",
        "para_idx",
        *offsets,
        slice_text(paragraph, *offsets).alias("found"),
        "last_revision_id",
    )


def _normalise_text(text: ColumnOrName) -> Column:
    return collapse_spaces(
        F.translate(
            text, "".join(CHAR_REPLACEMENTS), "".join(CHAR_REPLACEMENTS.values())
        )
    )


def _find_unique_match(tier: int, before: str, after: str) -> Column:
    """Return (tier, head) if `needle` occurs exactly once in this context, otherwise null.

    Overlapping occurrences count separately. `head` is the text preceding `needle`.
    """
    search_text = f"concat({before}, needle, {after})"
    first_position = f"instr(lines, {search_text})"
    is_unique = f"IF({search_text} = '', lines = '', contains(lines, {search_text}) AND locate({search_text}, lines, {first_position} + 1) = 0)"
    prefix = f"left(lines, {first_position} - 1 + length({before}))"
    return F.expr(f"IF({is_unique}, struct({tier} AS tier, {prefix} AS head), NULL)")


def _to_original_offset(paragraph: Column, offset: Column) -> Column:
    """Map an offset in the normalised paragraph back to the original, accounting for collapsed whitespace."""
    pattern = joined(rf"(?s)\A(?:[{SPACE}\u200b]++|.){{", offset, "}+")
    return F.length(F.get(F.regexp_extract_all(paragraph, pattern, F.lit(0)), 0))
