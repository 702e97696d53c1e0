"""Parse and strip citation and pill markup in answers.

Review answers contain inline citations, such as [[page:3||quote:some words]], and value pills, such as [[Yes]].
Chat answers contain markers such as [1, 2] and end with a JSON citation block that is hidden from users.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.clauses import BULLET
from clausegrid.functions.json_values import json_long, json_string
from clausegrid.functions.lists import find_first_index, build_struct
from clausegrid.functions.text import SPACE, ColumnOrName, joined, trim_to_null, trim

BLOCK_START = "<CITATIONS>"
BLOCK_END = "</CITATIONS>"
PAGE_BREAK = "[[PAGE_BREAK]]"

# Use possessive quantifiers throughout to avoid a stack overflow in Java's regex engine on long quotes.
_INLINE_CITATION = (
    r"(?i:\[\[page:(\d++)\|\|(?:quote:)?((?:[^\[\]]++|\[[^\]]*+\])++)\]\])"
)
_PILL = r"\[\[([^\]]++)\]\]"
_MARKER = rf"\[(\d++(?:,{SPACE}*+\d++)*+)\]"
_PAGE_RANGE = rf"\A(\d++){SPACE}*+-{SPACE}*+(\d++)\z"


def extract_inline_citations(text: ColumnOrName) -> Column:
    """Return an array of (page, quote) structs in text order. The page is null if it overflows a bigint."""
    pages, quotes = (
        F.regexp_extract_all(text, F.lit(_INLINE_CITATION), group) for group in (1, 2)
    )
    return F.zip_with(
        pages,
        quotes,
        lambda page, quote: build_struct(
            page=page.try_cast("bigint"), quote=trim(quote)
        ),
    )


def replace_citations_with_placeholders(text: ColumnOrName) -> Column:
    """Replace inline citations with the numbered placeholders §0§, §1§ and so on."""
    parts = F.split(text, _INLINE_CITATION)
    prefixed_parts = F.transform(
        parts,
        lambda part, i: F.when(i > 0, joined("§", i - 1, "§", part)).otherwise(part),
    )
    return F.array_join(prefixed_parts, "")


def strip_citations(summary: ColumnOrName) -> Column:
    """Remove inline citations from a summary and trim the result."""
    return trim(F.regexp_replace(summary, _INLINE_CITATION, ""))


def extract_pills(summary: ColumnOrName) -> Column:
    """Return the double-bracketed values outside citations, in text order."""
    return F.regexp_extract_all(
        replace_citations_with_placeholders(summary), F.lit(_PILL)
    )


def find_tag_index(pill: ColumnOrName, tags: ColumnOrName) -> Column:
    """Return the index of the first tag that matches the pill, ignoring case."""
    return find_first_index(tags, lambda tag: F.lower(tag) == F.lower(pill))


def to_plain_text(summary: ColumnOrName) -> Column:
    """Format a summary for spreadsheets by removing citations and pill brackets and collapsing spaces."""
    without_citations = F.regexp_replace(summary, rf"{_INLINE_CITATION}|§\d++§", "")
    return trim(
        F.regexp_replace(
            F.regexp_replace(without_citations, _PILL, "$1"), r"[ \t]+", " "
        )
    )


def answer_preview(summary: ColumnOrName) -> Column:
    """Return a summary's first line as plain text with no leading bullet, for the collapsed grid view."""
    return trim(
        F.regexp_replace(F.substring_index(to_plain_text(summary), "\n", 1), BULLET, "")
    )


def extract_marker_numbers(text: ColumnOrName) -> Column:
    """Return the numbers in a chat answer's citation markers as strings, in text order."""
    return F.regexp_extract_all(
        F.array_join(F.regexp_extract_all(text, F.lit(_MARKER)), ","), F.lit(r"(\d+)")
    )


def extract_citation_block(response: ColumnOrName) -> Column:
    """Return the contents of the first citation block, or an empty string if there is none."""
    return F.regexp_extract(response, f"(?s){BLOCK_START}(.*?){BLOCK_END}", 1)


def text_before_citation_block(text: ColumnOrName) -> Column:
    return F.substring_index(text, BLOCK_START, 1)


def parse_cited_pages(citation: ColumnOrName) -> dict[str, Column]:
    """Return `page` and `last_page` for a parsed citation. `last_page` is only set for a range "N-M"."""
    raw_page = json_string(citation, "page")
    leading_integer = F.regexp_extract(
        raw_page, rf"\A{SPACE}*+([+-]?\d++)", 1
    ).try_cast("bigint")
    return {
        "page": F.coalesce(json_long(citation, "page"), leading_integer),
        "last_page": F.regexp_extract(raw_page, _PAGE_RANGE, 2).try_cast("bigint"),
    }


def split_quote_by_page() -> Column:
    """Return `quote` as an array of (portion_no, page, quote), split at the page break if it cites a page range."""
    quote = F.col("quote")
    pages = (F.col("page"), F.col("last_page"))
    portions = (
        build_struct(
            portion_no=F.lit(i),
            page=page,
            quote=trim_to_null(F.split_part(quote, F.lit(PAGE_BREAK), F.lit(i + 1))),
        )
        for i, page in enumerate(pages)
    )
    split_quote = F.filter(
        F.array(*portions), lambda portion: portion["quote"].isNotNull()
    )
    unsplit_quote = F.array(
        build_struct(portion_no=F.lit(0), page=pages[0], quote=quote)
    )
    return F.when(
        F.isnotnull("last_page") & quote.contains(PAGE_BREAK), split_quote
    ).otherwise(unsplit_quote)
