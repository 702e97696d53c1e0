"""Extract text from stored files, using page items for PDFs and binary content for Word files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.lists import build_struct
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.pages import (
    format_chat_text,
    build_page_texts,
    format_review_text,
    build_chat_page_texts,
)
from clausegrid.functions.text import joined, trim
from clausegrid.operators.common.hot_groups import salted_join
from clausegrid.operators.common.keyed import with_match_flag
from clausegrid.operators.common.parallelism import repartition_if_small
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.sieve import KeyPrefilter, should_prefilter
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.versions import VERSION_KEY, get_current_version_ids
from clausegrid.sources.scratch import materialize_and_count
from clausegrid.sources.word.reading import word_paragraphs, word_revisions, word_runs

TEXT_SCANS_PER_TASK = 2_000
OUTLINE_LINES = 30
OUTLINE_TITLE_CHARS = 100
MAX_PAGES_WITHOUT_OUTLINE = 5
TEXT_COLUMNS = ("kind", "pages", "chat_pages", "bookmarks")

_STORED_AS_WORD = "endswith(storage_path, '.docx')"


def text_columns(word_text: Column) -> dict[str, Column]:
    """Return the TEXT_COLUMNS expressions for the row's file, using `word_text` if it is a Word file.

    `kind` is word, pdf or null for an unreadable file, whose `pages` is empty. A Word file counts as one page.
    `chat_pages` is null unless the assistant's view differs from `pages`.
    """
    has_null_item = F.exists(
        "page_items", lambda items: F.exists(items, lambda item: item.isNull())
    )
    return {
        "kind": first_matching_condition(
            word=word_text.isNotNull(), pdf=F.isnotnull("page_items")
        ),
        "pages": F.coalesce(
            F.nvl2(word_text, F.array(word_text), build_page_texts("page_items")),
            F.array(),
        ),
        "chat_pages": F.when(has_null_item, build_chat_page_texts("page_items")),
        "bookmarks": F.col("bookmarks"),
    }


def extract_texts(requested: DataFrame, files: StoredFiles) -> DataFrame:
    """Parse the requested versions' files and add their TEXT_COLUMNS. PDF binary content is dropped at the scan."""
    return _extract_text_columns(
        files.of(requested, *_text_source_columns()), requested.columns
    )


def extract_inline_texts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the TEXT_COLUMNS for rows that store their files inline."""
    return _extract_text_columns(df.select(*columns, *_text_source_columns()), columns)


def get_version_texts(requested: DataFrame, files: StoredFiles) -> DataFrame:
    """Add the TEXT_COLUMNS to each requested (document_id, version_id, ...) row, dropping unknown versions.

    `chat_text` and `review_text` hold the full text in each format. They are null for unreadable files and are only
    computed if used. A file is parsed only if there is no cached text for its current content.
    """
    texts = (
        extract_texts(requested, files)
        if files.texts is None
        else _get_or_extract_texts(requested, files)
    )
    word_text = F.when(F.col("kind") == "word", F.get("pages", 0))
    is_pdf = F.col("kind") == "pdf"
    return texts.withColumns(
        {
            "chat_text": word_text.when(
                is_pdf, format_chat_text(F.coalesce("chat_pages", "pages"))
            ),
            "review_text": word_text.when(is_pdf, format_review_text("pages")),
        }
    )


def get_current_texts(
    documents: DataFrame, files: StoredFiles, *document_columns: str
) -> DataFrame:
    """Return the text of each document's current version (see `get_version_texts`) with the given document columns."""
    return get_version_texts(
        get_current_version_ids(documents, *document_columns), files
    )


def with_text(
    df: DataFrame,
    texts: DataFrame,
    id_columns: Sequence[str],
    load: DataFrame | None = None,
) -> DataFrame:
    """Left-join rows to the text they will scan, on `document_id` and, if both sides have it, `version_id`.

    Skewed documents are salted across several tasks. `load` is an optional, cheaper DataFrame for measuring the skew.
    """
    join_keys = [
        name for name in VERSION_KEY if name in df.columns and name in texts.columns
    ]
    return salted_join(
        df,
        texts,
        join_keys,
        item_id=id_columns,
        items_per_task=TEXT_SCANS_PER_TASK,
        how="left",
        load=load,
    )


def extract_pdf_texts(files: StoredFiles) -> DataFrame:
    """Return each PDF's page count and its text in the chat and review formats."""
    return files.whole.filter(F.isnotnull("page_items")).select(
        "version_id",
        F.size("page_items").alias("page_count"),
        format_chat_text(build_chat_page_texts("page_items")).alias("chat_text"),
        format_review_text(build_page_texts("page_items")).alias("review_text"),
    )


def extract_word_texts(files: StoredFiles) -> DataFrame:
    """Return each .docx version's text with tracked changes accepted; `readable` is false for an invalid Word file."""
    return files.reduced(_STORED_AS_WORD, paragraphs=word_paragraphs("content")).select(
        "version_id",
        F.isnotnull("paragraphs").alias("readable"),
        F.array_size("paragraphs").alias("paragraph_count"),
        F.array_join("paragraphs", "\n").alias("text"),
    )


def build_run_table(files: StoredFiles) -> DataFrame:
    """Return one row per run of each .docx version, or a single row of kind error for an invalid Word file."""
    parsed = files.reduced(_STORED_AS_WORD, runs=word_runs("content"))
    runs = parsed.filter("runs IS NULL OR size(runs) > 0").select(
        "version_id", F.inline_outer("runs")
    )
    return runs.fillna({"para_idx": -1, "run_idx": -1, "kind": "error"}).drop(
        "child_idx", "shown_text"
    )


def extract_numbered_revisions(files: StoredFiles) -> DataFrame:
    """Return each Word file's revisions that have an id, with a zero-based `ordinal` in file order."""
    revisions_with_id = F.filter(
        word_revisions("content"), lambda revision: revision["w_id"].isNotNull()
    )
    exploded = files.reduced(changes=revisions_with_id).select(
        "version_id", F.posexplode("changes").alias("ordinal", "change")
    )
    return exploded.select(
        "version_id",
        "ordinal",
        "change.kind",
        "change.w_id",
        "change.author",
        "change.text",
    )


def build_outlines(documents: DataFrame, files: StoredFiles) -> DataFrame:
    """Build navigation nodes from a Word file's first lines or a longer PDF's bookmarks, falling back to its pages."""

    def build_node(title: Column, page_number: Column | None = None) -> Column:
        return build_struct(title=title, page_number=F.lit(page_number).cast("int"))

    lines = F.slice(
        F.filter(F.split(F.get("pages", 0), "\n"), lambda line: trim(line) != ""),
        1,
        OUTLINE_LINES,
    )
    bookmark_nodes = F.transform(
        "bookmarks",
        lambda title, i: build_node(F.coalesce(title, joined("Item ", i + 1))),
    )
    page_nodes = F.transform(
        F.sequence(F.lit(1), F.size("pages")),
        lambda page: build_node(joined("Page ", page), page),
    )
    line_nodes = F.transform(
        lines, lambda line: build_node(F.substring(line, 1, OUTLINE_TITLE_CHARS))
    )
    nodes = (
        F.when(F.col("kind") == "word", line_nodes)
        .when(F.size("pages") <= MAX_PAGES_WITHOUT_OUTLINE, None)
        .when(F.array_size("bookmarks") > 0, bookmark_nodes)
        .otherwise(page_nodes)
    )
    exploded = get_current_texts(documents, files).select(
        "document_id", F.posexplode(nodes).alias("node_no", "node")
    )
    return exploded.select("document_id", "node_no", "node.*")


def _text_source_columns() -> tuple[Column, ...]:
    return (
        F.col("page_items"),
        F.col("bookmarks"),
        F.when(F.isnull("page_items"), F.col("content")).alias("content"),
    )


def _extract_text_columns(sources: DataFrame, columns: Sequence[str]) -> DataFrame:
    parsed = with_columns_computed_once(
        repartition_if_small(sources),
        word_text=F.array_join(word_paragraphs("content"), "\n"),
    )
    return parsed.withColumns(text_columns(F.col("word_text"))).select(
        *columns, *TEXT_COLUMNS
    )


def _get_or_extract_texts(requested: DataFrame, files: StoredFiles) -> DataFrame:
    flagged = with_match_flag(
        files.of(requested, "digest"),
        files.texts.select("version_id", "digest"),
        "is_kept",
    )
    flagged, miss_count = materialize_and_count(flagged, ~F.col("is_kept"))
    cache_hits = flagged.filter("is_kept").select(*requested.columns)
    texts = (
        KeyPrefilter(cache_hits, "version_id").candidates(files.texts)
        if should_prefilter(files.texts)
        else files.texts
    )
    cached_texts = texts.select("version_id", *TEXT_COLUMNS).join(
        cache_hits, "version_id"
    )
    if not miss_count:
        return cached_texts
    return cached_texts.unionByName(
        extract_texts(flagged.filter("NOT is_kept").select(*requested.columns), files)
    )
