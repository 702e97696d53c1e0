"""Build Word files from drafts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.filenames import draft_filename
from clausegrid.functions.ids import stable_id
from clausegrid.functions.lists import collect_in_order, build_struct
from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.documents.versions import as_new_documents
from clausegrid.operators.drafts.sections import (
    LINE_ORDER,
    parse_draft_sections,
    number_lines,
)
from clausegrid.sources.word.authoring import (
    PAGE_BREAK_XML,
    list_item_xml,
    paragraph_xml,
    table_xml,
    build_word_file,
)

# The order of the blocks within a section.
BLOCK_KINDS = ["page_break", "heading", "table", "line"]

_COUNTED_BLOCKS = {
    "page_breaks": "page_break",
    "table_count": "table",
    "body_lines": "line",
}


def validate_drafts(drafts: DataFrame) -> DataFrame:
    """Add each draft's `outcome`: invalid if `title` or `sections` is null, otherwise created."""
    return drafts.withColumn(
        "outcome", F.expr("IF(title IS NULL OR sections IS NULL, 'invalid', 'created')")
    )


def build_draft_documents(drafts: DataFrame) -> DataFrame:
    """Build a new document for each valid draft, with its Word file and page break, table and body line counts."""
    sort_keys = (
        "section_no",
        F.array_position(F.lit(BLOCK_KINDS), F.col("kind")),
        "line_no",
    )
    block_counts = (
        F.expr(f"int(count_if(kind = '{kind}')) AS {alias}")
        for alias, kind in _COUNTED_BLOCKS.items()
    )
    blocks = _render_blocks(parse_draft_sections(drafts))
    bodies = blocks.groupBy("request_id").agg(
        collect_in_order("xml", *sort_keys).alias("blocks"), *block_counts
    )
    document_columns = {
        "document_id": stable_id("draft", "request_id"),
        "filename": draft_filename("title"),
        "file_type": F.lit("docx"),
        "title_text": F.upper("title"),
    }
    metadata = repartition_by_key(drafts.drop("sections"), "request_id").withColumns(
        document_columns
    )
    drafts_with_blocks = metadata.join(bodies.hint("merge"), "request_id", "left")
    content = build_word_file(
        F.concat_ws("", paragraph_xml("title_text", "Title"), "blocks"),
        F.col("landscape"),
    )
    files = with_columns_computed_once(
        drafts_with_blocks.fillna(0, list(_COUNTED_BLOCKS)), content=content
    ).drop("blocks")
    return as_new_documents(files, "generated")


def _render_blocks(sections: DataFrame) -> DataFrame:
    """Render each block as XML. Clauses are list items, so Word renumbers them when the draft is edited."""
    # Word treats a skipped level as already started, so a first clause that follows deeper ones must restart its level.
    window = Window.partitionBy("request_id").orderBy(*LINE_ORDER)
    level = F.col("clause_level")
    previous_level = F.last(level, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lines = number_lines(sections).withColumn(
        "restarts", (F.col("number") == 1) & (previous_level > level)
    )
    lines = lines.withColumn("list_id", F.count_if("restarts").over(window) + 1)
    style = F.expr(
        "IF(line_no = 0, 'Heading' || (coalesce(clause_level, 0) + 1), 'Normal')"
    )
    paragraphs = lines.select(
        "request_id",
        *LINE_ORDER,
        F.expr("IF(line_no = 0, 'heading', 'line') AS kind"),
        paragraph_xml("text", style, list_item_xml(level, F.col("list_id"))).alias(
            "xml"
        ),
    )
    section_blocks = F.array(
        build_struct(
            kind=F.lit("page_break"), xml=F.when(F.col("page_break"), PAGE_BREAK_XML)
        ),
        build_struct(
            kind=F.lit("table"),
            xml=F.when(F.size("headers") > 0, table_xml("headers", "rows")),
        ),
    )
    return union_all(
        [
            paragraphs,
            sections.select(
                "request_id", "section_no", F.inline(section_blocks)
            ).dropna(),
        ]
    )
