"""Read-only queries on documents, their versions and their text."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.functions.markdown import markdown_of
from clausegrid.operators.common.parallelism import repartition_if_small
from clausegrid.operators.documents import texts, versions
from clausegrid.sources.schemas import HTML_PAGES
from clausegrid.sources.tables import Tables


def version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's versions, oldest first, marking the current one and the latest assistant edit number."""
    tables = Tables(spark, input_dir)
    return versions.build_version_history(tables.documents, tables.versions)


def resolve_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each open-document request to a stored file: the pinned version, falling back to the current one."""
    tables = Tables(spark, input_dir)
    return versions.resolve_open_requests(
        tables.request_log, tables.documents, tables.versions, tables.rights
    )


def docx_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the text of each Word version with all tracked changes accepted."""
    return texts.extract_word_texts(Tables(spark, input_dir).files)


def pdf_paged_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the text of each PDF version with page markers, in both the chat and review formats."""
    return texts.extract_pdf_texts(Tables(spark, input_dir).files)


def html_to_markdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert a table of HTML pages to the simplified Markdown used by reviews."""
    pages = repartition_if_small(Tables(spark, input_dir).read(HTML_PAGES))
    return pages.select("page_id", markdown_of("html").alias("markdown"))


def document_outline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the navigation outline of each document's current file."""
    tables = Tables(spark, input_dir)
    return texts.build_outlines(tables.documents, tables.files)
