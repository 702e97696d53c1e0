"""String helpers shared by all jobs. Lengths and offsets are in code points, as in Spark."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All whitespace characters. The zero-width space (U+200B) is not considered whitespace.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
# The same characters as a regex character class.
SPACE = r"[\s\p{Z}\ufeff]"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's `trim` strips only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text and return null if the result is empty."""
    return null_if_empty(trim(text))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(text, rf"(?: {SPACE}|[{SPACE}&&[^ ]]){SPACE}*+", " ")


def searchable(text: ColumnOrName) -> Column:
    """Normalize text for matching by lowercasing it and collapsing whitespace."""
    return F.lower(collapse_spaces(text))


def keep_alphanumeric(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits. Java matches a named character class ten times faster than ranges."""
    return F.regexp_replace(text, r"\P{Alnum}+", "")


def replace_each(text: ColumnOrName, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal (old, new) replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return as_column(text)


def slice_text(text: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the substring between the zero-based offsets `start` (inclusive) and `end` (exclusive)."""
    start, end = as_column(start), as_column(end)
    return F.substring(text, start + 1, end - start)


def count_occurrences(text: ColumnOrName, phrase: ColumnOrName) -> Column:
    """Count non-overlapping literal occurrences of a non-empty phrase, scanning left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, phrase, F.lit(""))
    )
    # Short-circuit with `contains`: it is much faster than `replace`, and most texts do not contain the phrase.
    return F.when(~F.contains(text, phrase), 0).otherwise(
        F.try_divide(removed_bytes, F.octet_length(phrase)).cast("int")
    )


def joined(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))
