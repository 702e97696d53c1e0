"""Parse citation blocks in assistant replies and resolve them to documents or grid positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.citations import (
    extract_citation_block,
    parse_cited_pages,
    split_quote_by_page,
)
from clausegrid.functions.json_values import (
    is_json_object,
    json_int,
    json_list,
    json_string,
)
from clausegrid.operators.chats.scopes import SCOPE_KEY
from clausegrid.operators.common.parsing import (
    with_columns_computed_once,
    with_parsed_json,
)


def with_citation_block(replies: DataFrame) -> DataFrame:
    """Add a `block` column with the parsed citation entries of `reply`, or null if it has no citation block."""
    return with_parsed_json(
        replies, "block", extract_citation_block("reply")
    ).withColumn("block", json_list("block"))


def parse_citations(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each reply's valid document citations as entry_no, ref, doc_id, page, last_page and quote."""
    marker_ref = F.regexp_extract(
        json_string("entry", "marker"), r"\A\[(\d++)\]\z", 1
    ).try_cast("int")
    parsed = with_columns_computed_once(
        _explode_citation_entries(replies, *passthrough_cols),
        ref=F.coalesce(json_int("entry", "ref"), marker_ref),
        doc_id=json_string("entry", "doc_id"),
        quote=F.coalesce(json_string("entry", "quote"), json_string("entry", "text")),
        **parse_cited_pages("entry"),
    )
    return (
        parsed.filter("ref IS NOT NULL AND doc_id IS NOT NULL AND quote <> ''")
        .fillna(1, ["page"])
        .drop("entry")
    )


def resolve_citations(turns: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Join each turn's citations to documents by scope and label (`doc_id`). The filename defaults to the label."""
    documents = labelled_docs.selectExpr(
        *SCOPE_KEY, "label AS doc_id", "document_id", "version_id", "filename"
    )
    resolved = parse_citations(turns, "stream_id", *SCOPE_KEY).join(
        documents, [*SCOPE_KEY, "doc_id"], "left"
    )
    return resolved.withColumn("filename", F.coalesce("filename", "doc_id"))


def split_citations_by_page(citations: DataFrame) -> DataFrame:
    """Explode each citation into one row per quoted page, numbered by `piece_no`."""
    passthrough_cols = [
        name for name in citations.columns if name not in ("page", "last_page", "quote")
    ]
    page_quotes = citations.select(*passthrough_cols, F.inline(split_quote_by_page()))
    return page_quotes.selectExpr(
        *passthrough_cols,
        "portion_no AS piece_no",
        "try_cast(page AS int) AS page",
        "quote",
    )


def resolve_grid_citations(
    turns: DataFrame, grid_columns: DataFrame, grid_rows: DataFrame
) -> DataFrame:
    """Return each citation object in review chat turns with its column name, row name and JSON `annotation`."""
    citations = (
        _explode_citation_entries(turns, "stream_id", "review_id")
        .filter(is_json_object("entry"))
        .withColumns(
            {
                field: json_int("entry", field)
                for field in ("ref", "col_index", "row_index")
            }
        )
        .join(
            grid_columns.withColumnRenamed("col_position", "col_index"),
            ["review_id", "col_index"],
            "left",
        )
        .join(
            grid_rows.withColumnRenamed("row_position", "row_index"),
            ["review_id", "row_index"],
            "left",
        )
    )
    enriched = citations.withColumns(
        {
            "col_name": F.expr("coalesce(column_name, 'Col ' || col_index)"),
            "doc_name": F.expr("coalesce(filename, 'Row ' || row_index)"),
            "quote": json_string("entry", "quote"),
            "type": F.lit("tabular_citation"),
        }
    )
    fields = ("ref", "col_index", "row_index", "col_name", "doc_name", "quote")
    return enriched.select(
        "stream_id",
        "entry_no",
        *fields,
        F.to_json(F.struct("type", *fields)).alias("annotation"),
    )


def _explode_citation_entries(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    return with_citation_block(replies).select(
        *passthrough_cols, F.posexplode("block").alias("entry_no", "entry")
    )
