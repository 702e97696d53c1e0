"""Split the runs of edited paragraphs into unchanged, inserted and deleted pieces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.logic import holds
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.redlines.planning import PARAGRAPH_KEY

# A change is anchored to the visible character at its start offset, or to the last one if it starts at the paragraph's end.
_ANCHOR_OFFSET = "least(change.start_offset, para_length - 1)"
_OVERLAPS_CHANGE = f"""run_start < run_end AND exists(changes, change ->
    {_ANCHOR_OFFSET} < run_end AND greatest(change.end_offset, {_ANCHOR_OFFSET} + 1) > run_start)"""

# The run's start and end offsets, plus any change boundaries between them.
_SPLIT_OFFSETS = """sort_array(array_union(
    array(run_start, run_end),
    filter(concat(changes.start_offset, changes.end_offset), cut -> cut > run_start AND cut < run_end)))"""
# The run's text between consecutive split offsets, marked as deleted if a change covers it.
_SEGMENTS = """transform(slice(cuts, 1, size(cuts) - 1), (cut, n) -> named_struct(
    'offset', cut, 'turn', size(changes), 'inserted', false,
    'w_id', get(filter(changes, change -> change.start_offset <= cut AND cut < change.end_offset), 0).del_w_id,
    'text', substring(shown_text, cut - run_start + 1, cuts[n + 1] - cut)))"""
# The insertions anchored to the run. In a paragraph without visible text, they follow the last run.
_INSERTIONS = f"""array_compact(transform(changes, (change, n) -> IF(
    change.ins_id IS NOT NULL AND IF(para_length = 0, is_last, {_ANCHOR_OFFSET} >= run_start AND {_ANCHOR_OFFSET} < run_end),
    named_struct('offset', change.start_offset, 'turn', n, 'inserted', true,
                 'w_id', string(change.ins_id), 'text', change.inserted_text),
    NULL)))"""
_WHOLE_RUN = """array(named_struct(
    'offset', -1, 'turn', 0, 'inserted', false, 'w_id', w_id, 'text', IF(kind = 'del', text, shown_text)))"""


def split_edited_runs(applied_edits: DataFrame, views: DataFrame) -> DataFrame:
    """Split every edited paragraph into pieces, with reading order given by (run_idx, piece_idx).

    All runs from the first to the last one affected by a change are `rebuilt`: they are split at change boundaries
    and their existing revisions are accepted. An insertion is placed directly before its deletion and inherits the
    formatting of its anchor character. It is `detached` if the paragraph has no visible character to anchor to.
    """
    pieces_sql = (
        f"sort_array(concat(IF(rebuilt, {_SEGMENTS}, {_WHOLE_RUN}), {_INSERTIONS}))"
    )
    exploded_pieces = (
        with_columns_computed_once(
            _get_runs_with_offsets(applied_edits, views), cuts=F.expr(_SPLIT_OFFSETS)
        )
        .selectExpr("*", f"posexplode({pieces_sql}) AS (piece_idx, piece)")
        .selectExpr("*", "piece.inserted AND para_length = 0 AS detached")
    )
    return exploded_pieces.selectExpr(
        *PARAGRAPH_KEY,
        "child_idx",
        "run_idx",
        "piece_idx",
        "rebuilt",
        "detached",
        """CASE WHEN piece.inserted THEN 'ins' WHEN NOT rebuilt THEN kind
                WHEN piece.w_id IS NULL THEN 'text' ELSE 'del' END AS kind""",
        "piece.w_id",
        "bold AND NOT detached AS bold",
        "italic AND NOT detached AS italic",
        "piece.text",
    )


def merge_adjacent_pieces(pieces: DataFrame) -> DataFrame:
    """Merge consecutive non-empty pieces with the same kind, revision and formatting, numbered by `piece_no`."""
    merge_columns = ("kind", "w_id", "bold", "italic")
    piece_window = Window.partitionBy(*PARAGRAPH_KEY).orderBy("run_idx", "piece_idx")
    numbered_pieces = (
        pieces.filter("text <> ''")
        .withColumn(
            "starts_stretch",
            ~F.equal_null(
                F.struct(*merge_columns),
                F.lag(F.struct(*merge_columns)).over(piece_window),
            ),
        )
        .withColumn(
            "piece_no",
            (F.count_if("starts_stretch").over(piece_window) - 1).cast("int"),
        )
    )
    merged_text = F.array_join(collect_in_order("text", "run_idx", "piece_idx"), "")
    return numbered_pieces.groupBy(*PARAGRAPH_KEY, "piece_no", *merge_columns).agg(
        merged_text.alias("text")
    )


def _get_runs_with_offsets(applied_edits: DataFrame, views: DataFrame) -> DataFrame:
    """Return the runs of edited paragraphs with their visible-text offsets and their paragraph's `changes`.

    Insertion ids follow edit order, so sorting the changes puts them in write order. A file's runs are already
    in a single row, so changes are joined before exploding them and all later steps reuse that one shuffle.
    """
    change = F.expr(
        "struct(start_offset, end_offset, bigint(ins_w_id) AS ins_id, del_w_id, inserted_text)"
    )
    by_paragraph = repartition_by_key(applied_edits, "document_id").groupBy(
        *PARAGRAPH_KEY
    )
    by_document = by_paragraph.agg(
        F.sort_array(F.collect_set(change)).alias("changes")
    ).groupBy("document_id")
    document_changes = by_document.agg(
        F.map_from_entries(F.collect_list(F.struct("para_idx", "changes"))).alias(
            "changes"
        )
    )
    edited_runs_sql = "inline(filter(runs, run -> changes[run.para_idx] IS NOT NULL))"
    runs = (
        views.hint("merge")
        .join(document_changes, "document_id")
        .selectExpr("document_id", "changes", edited_runs_sql)
    )

    paragraph_window = Window.partitionBy(*PARAGRAPH_KEY)
    run_length = F.length("shown_text")
    window_columns = {
        "run_end": F.sum(run_length)
        .over(paragraph_window.orderBy("run_idx"))
        .cast("int"),
        "para_length": F.sum(run_length).over(paragraph_window).cast("int"),
        "is_last": F.col("run_idx") == F.max("run_idx").over(paragraph_window),
    }
    needs_rebuild = F.col("child_idx").between(
        F.min("touched").over(paragraph_window), F.max("touched").over(paragraph_window)
    )
    return (
        runs.withColumn("changes", F.expr("changes[para_idx]"))
        .withColumns(window_columns)
        .withColumn("run_start", F.col("run_end") - run_length)
        .withColumn("touched", F.expr(f"IF({_OVERLAPS_CHANGE}, child_idx, NULL)"))
        .withColumn("rebuilt", holds(needs_rebuild))
    )
