"""Assistant turn annotations: the document versions a turn created or cited, and the edits it proposed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.lists import build_struct
from clausegrid.operators.common.keyed import union_all

ANNOTATION_COLUMNS = (
    "type",
    "ref",
    "edit_id",
    "document_id",
    "version_id",
    "version_number",
    "deleted_text",
    "inserted_text",
    "status",
)

_VERSION_COLUMNS = ("version_id", "version_number")


def get_turn_results(turns: DataFrame, tool_results: DataFrame) -> DataFrame:
    """Return the version created by each doc_created or doc_edited event, plus the `edits` for doc_edited events."""
    events = turns.selectExpr("stream_id", "inline(events)").filter(
        "event_type IN ('doc_created', 'doc_edited')"
    )
    new_versions = tool_results.filter(F.isnotnull("version_id")).dropDuplicates(
        ["stream_id", "seq"]
    )

    def build_edit_annotation(edit: Column) -> Column:
        edit_fields = {
            name: edit[name]
            for name in ("edit_id", "deleted_text", "inserted_text", "reason")
        }
        version_fields = {name: name for name in ("document_id", *_VERSION_COLUMNS)}
        return build_struct(
            type=F.lit("edit_data"),
            **edit_fields,
            **version_fields,
            status=F.lit("pending"),
        )

    edit_annotations = F.coalesce(
        F.transform(F.array_compact("annotations"), build_edit_annotation), F.array()
    )
    edits = F.when(F.col("event_type") == "doc_edited", edit_annotations).alias("edits")
    return events.join(new_versions, ["stream_id", "seq"]).select(
        "stream_id", "seq", "document_id", *_VERSION_COLUMNS, edits
    )


def build_turn_annotations(
    citations: DataFrame, turn_results: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each turn's resolved citations followed by its edits, numbered by `entry_no`.

    Each row has the ANNOTATION_COLUMNS and a JSON-serialized `annotation`. A citation references the version created
    by the turn's last edit to the cited document, falling back to the current version. Its page is a number or a
    range "N-M".
    """
    edit_results = turn_results.filter(F.isnotnull("edits"))
    latest_edits = edit_results.groupBy("stream_id", "document_id").agg(
        F.max_by(F.struct(*_VERSION_COLUMNS), "seq").alias("made")
    )
    versioned_citations = (
        citations.join(versions.select(*_VERSION_COLUMNS), "version_id", "left")
        .join(latest_edits, ["stream_id", "document_id"], "left")
        .withColumns(
            {name: F.nvl2("made", f"made.{name}", name) for name in _VERSION_COLUMNS}
        )
        .withColumn("type", F.lit("citation_data"))
    )
    page = F.expr(
        "coalesce(CAST(page || '-' || last_page AS variant), CAST(page AS variant)) AS page"
    )
    citation_json = F.to_json(
        F.struct(
            "type",
            "ref",
            "doc_id",
            "document_id",
            *_VERSION_COLUMNS,
            "filename",
            page,
            "quote",
        )
    )
    proposed_edits = edit_results.selectExpr(
        "stream_id", "seq", "posexplode(edits) AS (entry_no, edit)"
    )
    proposed_edits = proposed_edits.selectExpr(
        "stream_id", "seq", "entry_no", "edit.*", "to_json(edit) AS annotation"
    )

    # A turn is one model reply, so each window partition is small. Citations have a null seq and sort first.
    entry_no = (
        F.row_number().over(Window.partitionBy("stream_id").orderBy("seq", "entry_no"))
        - 1
    )
    annotations = union_all(
        [versioned_citations.withColumn("annotation", citation_json), proposed_edits]
    )
    return annotations.select(
        "stream_id", entry_no.alias("entry_no"), *ANNOTATION_COLUMNS, "annotation"
    )
