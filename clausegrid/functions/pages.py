"""Build per-page text for a stored file and concatenate it with chat or review page headings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName, joined, trim_to_null, empty_if_null

PAGE_SEPARATOR = "\n\n"


def build_page_texts(page_items: ColumnOrName) -> Column:
    """Join the extracted items into one string per page, skipping nulls."""
    return F.transform(page_items, lambda items: F.concat_ws(" ", items))


def build_chat_page_texts(page_items: ColumnOrName) -> Column:
    """Build one string per page for the assistant. Null items become empty strings and keep their separator."""
    return F.transform(
        page_items, lambda items: empty_if_null(F.array_join(items, " ", ""))
    )


def format_chat_text(pages: ColumnOrName) -> Column:
    """Concatenate all pages, untrimmed, under "[Page N]" headings for the assistant to read and search."""
    return F.array_join(
        F.transform(pages, lambda page, i: joined("[Page ", i + 1, "]\n", page)),
        PAGE_SEPARATOR,
    )


def format_review_text(pages: ColumnOrName) -> Column:
    """Concatenate trimmed, non-blank pages under their headings for use as review input."""
    pages_with_headings = F.transform(
        pages, lambda page, i: joined(review_heading(i + 1), trim_to_null(page))
    )
    return F.array_join(pages_with_headings, PAGE_SEPARATOR)


def review_heading(page_number: Column) -> Column:
    return joined("## Page ", page_number, "\n\n")
