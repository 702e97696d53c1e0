"""Plan anchored edits: compute character spans, resolve overlaps and assign revision ids."""

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.text import ColumnOrName
from clausegrid.operators.common.hot_groups import has_skewed_group, with_running_sum
from clausegrid.operators.common.keyed import prepare_for_skew_join, union_all
from clausegrid.operators.common.parallelism import map_groups
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.redlines.anchors import EDIT_ORDER
from clausegrid.sources.scratch import materialize

PARAGRAPH_KEY = ["document_id", "para_idx"]
CHANGE_COLUMNS = (
    "para_idx",
    "start_offset",
    "end_offset",
    "deleted_text",
    "inserted_text",
    "del_w_id",
    "ins_w_id",
)

_SPAN_KEY = [*PARAGRAPH_KEY, "start_offset", "end_offset"]
# If no document has more edits than this, one array fold per paragraph is the cheapest way to resolve overlaps.
_EDIT_COUNT_THRESHOLD = 500


def build_edit_plan(anchors: DataFrame) -> DataFrame:
    """Return each edit with its final outcome and, if applied, the change it makes to the stored text.

    Revision ids are assigned in edit order after the file's highest id, deletion before insertion. An edit that
    overlaps an earlier applied edit is not applied but still consumes its ids.
    """
    edits = materialize(_trim_common_affixes(anchors))
    anchored_edits = edits.filter("outcome = 'anchored'").withColumns(
        {
            "deletes": F.col("deleted_text") != "",
            "inserts": F.col("inserted_text") != "",
            "turn": F.struct(*EDIT_ORDER),
        }
    )
    # The first edit on a span determines the outcome of the rest, so only distinct spans need overlap checks.
    claims = anchored_edits.groupBy(*_SPAN_KEY).agg(F.min("turn").alias("claimed_by"))
    id_count = F.expr("int(deletes) + int(inserts)")
    if has_skewed_group(anchored_edits, ["document_id"], _EDIT_COUNT_THRESHOLD):
        with_id_counts = with_running_sum(
            anchored_edits, "ids_used", id_count, ["document_id"], EDIT_ORDER
        )
        selected_spans = _resolve_overlaps_by_cluster(cluster_overlapping_spans(claims))
    else:
        with_id_counts = anchored_edits.withColumn(
            "ids_used",
            F.sum(id_count).over(Window.partitionBy("document_id").orderBy("turn")),
        )
        selected_spans = _granted_by_fold(claims)
    with_revision_ids = with_id_counts.selectExpr(
        "*",
        "IF(deletes, string(last_revision_id + ids_used - int(inserts)), NULL) AS del_w_id",
        "IF(inserts, string(last_revision_id + ids_used), NULL) AS ins_w_id",
    )
    is_applied_sql = "claimed_by = turn OR claimed_by IS NOT NULL AND NOT deletes"
    metadata_columns = (*EDIT_ORDER, "document_id", "context_before", "context_after")
    planned_edits = with_revision_ids.join(
        selected_spans, _SPAN_KEY, "left"
    ).selectExpr(
        *metadata_columns,
        f"IF({is_applied_sql}, 'applied', 'overlap') AS outcome",
        *(f"IF({is_applied_sql}, {name}, NULL) AS {name}" for name in CHANGE_COLUMNS),
    )
    return union_all(
        [
            planned_edits,
            edits.filter("outcome <> 'anchored'").select(*metadata_columns, "outcome"),
        ]
    )


def cluster_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Assign a `cluster` number to each paragraph's distinct spans so that different clusters never overlap.

    A sweep line counts open spans and starts a new cluster when none is open. Events at the same offset are
    ordered as span ends, then any zero-length span, then span starts.
    """
    endpoints_sql = "array(struct(start_offset AS at, 1 AS step), struct(end_offset AS at, -1 AS step))"
    events_sql = f"inline(IF(start_offset = end_offset, array(struct(start_offset AS at, 0 AS step)), {endpoints_sql}))"
    event_order = ["at", "step", "start_offset", "end_offset"]
    sweep_events = with_running_sum(
        materialize(spans.selectExpr("*", events_sql)),
        "open",
        F.col("step"),
        PARAGRAPH_KEY,
        event_order,
    )
    start_events = materialize(sweep_events.filter("step >= 0"))
    clustered_spans = with_running_sum(
        start_events, "cluster", F.expr("int(open = step)"), PARAGRAPH_KEY, event_order
    )
    return materialize(clustered_spans.select(*spans.columns, "cluster"))


def _trim_common_affixes(anchors: DataFrame) -> DataFrame:
    """Narrow each edit by trimming the prefix and suffix shared by the matched text and its replacement."""
    prefix_trimmed = with_columns_computed_once(
        anchors, lead=_common_prefix_length("found", "replace")
    ).withColumns(
        {name: F.expr(f"substring({name}, lead + 1)") for name in ("found", "replace")}
    )
    trimmed_edits = with_columns_computed_once(
        prefix_trimmed,
        trail=_common_prefix_length(F.reverse("found"), F.reverse("replace")),
    ).withColumns(
        {
            "start_offset": F.expr("start_offset + lead"),
            "end_offset": F.expr("end_offset - trail"),
            "deleted_text": F.expr("left(found, length(found) - trail)"),
            "inserted_text": F.expr("left(replace, length(replace) - trail)"),
        }
    )
    return trimmed_edits.drop("find", "found", "replace", "lead", "trail")


def _common_prefix_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: F.equal_null(a, b)
    )
    first_difference = F.array_position(F.array_append(char_matches, False), False)
    return F.least((first_difference - 1).cast("int"), F.length(left))


def _resolve_overlaps_by_cluster(claims: DataFrame) -> DataFrame:
    """Select the spans that do not overlap an earlier selected span. Single-span clusters skip the check."""
    with_cluster_key = claims.withColumn(
        "cluster", F.concat_ws(" ", *PARAGRAPH_KEY, "cluster")
    )
    with_cluster_size = with_cluster_key.join(
        prepare_for_skew_join(with_cluster_key.groupBy("cluster").count()), "cluster"
    )
    overlapping_spans = with_cluster_size.filter("count > 1")
    span_schema = "document_id string, para_idx int, start_offset int, end_offset int"
    selected_spans = overlapping_spans.join(
        map_groups(
            overlapping_spans, "cluster", ["claimed_by"], _first_come, span_schema
        ),
        _SPAN_KEY,
    )
    return (
        with_cluster_size.filter("count = 1")
        .unionByName(selected_spans)
        .select(*_SPAN_KEY, "claimed_by")
    )


def _first_come(claims: Iterator[dict]) -> Iterator[dict]:
    """Greedily select non-overlapping spans in input order.

    Selected spans never overlap, so only the last one that starts before a candidate's end needs to be checked.
    """
    selected_spans: list[tuple[int, int]] = []
    for claim in claims:
        insert_index = bisect_left(selected_spans, (claim["end_offset"],))
        if (
            insert_index == 0
            or selected_spans[insert_index - 1][1] <= claim["start_offset"]
        ):
            selected_spans.insert(
                insert_index, (claim["start_offset"], claim["end_offset"])
            )
            yield claim


def _granted_by_fold(claims: DataFrame) -> DataFrame:
    """Select non-overlapping spans in edit order with an array fold, which is quadratic in spans per paragraph."""
    ordered_claims = collect_in_order(
        F.struct("start_offset", "end_offset", "claimed_by"), "claimed_by"
    )
    selected_spans_sql = """inline(aggregate(claims, slice(claims, 1, 0), (taken, claim) -> IF(
        exists(taken, other -> other.end_offset > claim.start_offset AND other.start_offset < claim.end_offset),
        taken,
        array_append(taken, claim))))"""
    return (
        claims.groupBy(*PARAGRAPH_KEY)
        .agg(ordered_claims.alias("claims"))
        .selectExpr(*PARAGRAPH_KEY, selected_spans_sql)
    )
