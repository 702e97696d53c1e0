"""Read-only views of review grids and their answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clausegrid.functions.answers import ANSWER_FIELDS
from clausegrid.operators.models import prompts
from clausegrid.operators.reviews import answers, grid, sheets, summaries
from clausegrid.operators.reviews.presets import DEFAULT_PRESETS, Preset, with_presets
from clausegrid.plans.reviews.runs import get_run_positions
from clausegrid.sources.tables import Tables


def pending_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the grid positions that a review run still has to compute, with the reason for each."""
    return grid.get_unfinished_positions(
        get_run_positions(Tables(spark, input_dir), "status")
    )


def build_extraction_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one model request per review and document, covering all of its unfinished columns.

    Document text is truncated to fit a single request. Use `split_extraction_requests` to cover the full text.
    """
    tables = Tables(spark, input_dir)
    unfinished = get_run_positions(tables).filter("NOT finished")
    return prompts.build_single_requests(
        prompts.build_extraction_tasks(unfinished), tables.documents, tables.files
    )


def split_extraction_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build chunked model requests that cover the full text of every document with unfinished columns."""
    tables = Tables(spark, input_dir)
    unfinished = get_run_positions(tables).filter("NOT finished")
    return prompts.build_chunked_requests(
        prompts.build_extraction_tasks(unfinished), tables.documents, tables.files
    )


def grid_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each review's rows and columns with the positions that chats and citations use to reference them."""
    tables = Tables(spark, input_dir)
    return grid.get_grid_axes(tables.reviews, tables.cells, tables.documents)


def review_document_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each review's documents from its document list, falling back to its cells."""
    tables = Tables(spark, input_dir)
    return grid.count_review_documents(tables.reviews, tables.cells)


def slice_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the grid slice that each logged read request selects by row and column position."""
    tables = Tables(spark, input_dir)
    return sheets.get_grid_slices(
        sheets.parse_slice_requests(tables.request_log),
        tables.reviews,
        tables.cells,
        tables.documents,
    )


def review_markdown(
    spark: SparkSession, input_dir: str, *, answer_chars: int | None = None
) -> DataFrame:
    """Render every review as Markdown table lines with grid positions, for quoting by a model or in a note."""
    tables = Tables(spark, input_dir)
    return sheets.render_markdown_lines(
        tables.reviews, tables.cells, tables.documents, answer_chars
    )


def decode_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the summary, flag and reasoning of every stored cell, including legacy and non-JSON content."""
    return answers.with_parsed_answers(Tables(spark, input_dir).cells).select(
        "cell_id", "form", *ANSWER_FIELDS
    )


def cell_citations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract inline page citations from stored answers, replacing them in the text with numbered placeholders."""
    return answers.citations_of(
        answers.with_parsed_answers(Tables(spark, input_dir).cells), "cell_id"
    )


def cell_pills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract bracketed values from stored answers and match them to their column's tags."""
    tables = Tables(spark, input_dir)
    return answers.pills_of(tables.cells, tables.reviews)


def cell_previews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first line and flag of every finished answer, as shown in a collapsed grid."""
    return answers.build_previews(Tables(spark, input_dir).cells)


def typed_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate finished answers against their column's format and cast them to amounts, dates, booleans or lists."""
    tables = Tables(spark, input_dir)
    return answers.cast_answers(tables.cells, tables.reviews)


def match_presets(
    spark: SparkSession, input_dir: str, *, presets: Sequence[Preset] = DEFAULT_PRESETS
) -> DataFrame:
    """Match each review column to a preset and answer format based on its title."""
    columns = grid.explode_review_columns(Tables(spark, input_dir).reviews)
    return with_presets(columns, presets).select(
        *grid.GRID_COLUMN_KEY, "preset", "preset_format"
    )


def review_risk_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize progress and the risk flag distribution for every review question, ranked by descending risk."""
    tables = Tables(spark, input_dir)
    return summaries.summarize_risk(tables.reviews, tables.cells)


def review_money_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sum and maximum of the amounts extracted for each monetary question, grouped by currency symbol."""
    tables = Tables(spark, input_dir)
    return summaries.sum_monetary_amounts(tables.reviews, tables.cells)
