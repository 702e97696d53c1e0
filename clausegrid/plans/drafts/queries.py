"""Read-only queries on the layout of requested drafts."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.drafts import sections
from clausegrid.sources.tables import Tables


def draft_headings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each draft heading, stripped of manual numbering, with its clause level or unnumbered/dropped status."""
    headings = sections.with_headings(_load_draft_sections(spark, input_dir)).filter(
        "heading IS NOT NULL"
    )
    return headings.select(
        "request_id", "section_no", "treatment", "clause_level", "text"
    )


def number_clauses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each draft heading and line with its clause level and label: 1., 1.1, (a), (i) or (A)."""
    return sections.number_lines(_load_draft_sections(spark, input_dir)).drop("number")


def normalize_draft_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cells of each draft's tables, with rows truncated or padded to the header width."""
    return sections.explode_table_cells(_load_draft_sections(spark, input_dir))


def _load_draft_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    return sections.parse_draft_sections(
        sections.parse_draft_requests(Tables(spark, input_dir).request_log)
    )
