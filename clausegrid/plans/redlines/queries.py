"""Read-only queries on requested edits and the tracked changes in stored files."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.documents.texts import extract_numbered_revisions
from clausegrid.operators.redlines import decisions, pieces
from clausegrid.operators.redlines.anchors import (
    resolve_edit_anchors,
    get_editable_files,
    read_editing_views,
    parse_edit_requests,
)
from clausegrid.operators.redlines.planning import CHANGE_COLUMNS, build_edit_plan
from clausegrid.sources.scratch import materialize
from clausegrid.sources.tables import Tables


def anchor_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each requested edit's unique location in its document, or the reason it could not be resolved."""
    anchors = _load_edit_anchors(Tables(spark, input_dir))
    return anchors.select(
        "request_id",
        "edit_no",
        "outcome",
        "tier",
        "para_idx",
        "start_offset",
        "end_offset",
    )


def plan_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each requested edit's planned deletion, insertion and revision ids, or its rejection reason."""
    return build_edit_plan(_load_edit_anchors(Tables(spark, input_dir))).select(
        "request_id", "edit_no", "outcome", *CHANGE_COLUMNS
    )


def redline_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each edited paragraph as formatted runs of unchanged, inserted and deleted text."""
    tables = Tables(spark, input_dir)
    edits = materialize(parse_edit_requests(tables.request_log))
    views = materialize(
        read_editing_views(
            get_editable_files(edits, tables.documents, tables.files), with_runs=True
        )
    )
    applied_edits = materialize(
        build_edit_plan(resolve_edit_anchors(edits, views)).filter(
            "outcome = 'applied'"
        )
    )
    return pieces.merge_adjacent_pieces(pieces.split_edited_runs(applied_edits, views))


def list_tracked_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every tracked insertion and deletion that has an id, across all Word versions, in document order."""
    return extract_numbered_revisions(Tables(spark, input_dir).files)


def locate_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each pending edit to its revision in the current file by id, falling back to a text match."""
    tables = Tables(spark, input_dir)
    return decisions.match_edits_to_revisions(
        tables.edits, tables.documents, tables.files
    )


def edit_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count pending and resolved edits per document and per chat message."""
    return decisions.count_edits_by_status(Tables(spark, input_dir).edits)


def _load_edit_anchors(tables: Tables) -> DataFrame:
    edits = materialize(parse_edit_requests(tables.request_log))
    return resolve_edit_anchors(
        edits,
        read_editing_views(get_editable_files(edits, tables.documents, tables.files)),
    )
