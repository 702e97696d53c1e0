"""Convert HTML to the simplified Markdown used as review input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName, replace_each, trim

# A Unicode noncharacter that marks what the tag patterns cannot handle directly. It escapes itself and U+0085,
# which Java's "." treats as a line terminator even though it is not a line break here.
_SENTINEL = "\ufdd0"
_ESCAPES = ((_SENTINEL, f"{_SENTINEL}m"), ("\x85", f"{_SENTINEL}n"))
_UNESCAPES = tuple((escaped, plain) for plain, escaped in reversed(_ESCAPES))

_TAG_REWRITES = (
    # A regex replacement cannot repeat "#" by heading level, so emit the level and six "#", then strip the excess.
    (r"(?i)<h([1-6])[^>]*+>(.*?)</h\1>", f"{_SENTINEL}$1###### $2\n\n"),
    (f"{_SENTINEL}(?:1#####|2####|3###|4##|5#|6)", ""),
    (r"(?i)<strong[^>]*+>(.*?)</strong>", "**$1**"),
    (r"(?i)<li[^>]*+>(.*?)</li>", "- $1\n"),
    (r"(?i)<p[^>]*+>(.*?)</p>", "$1\n\n"),
    ("<[^>]++>", ""),
)
# Only these HTML entities are decoded, in this order.
_ENTITIES = (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"))


def markdown_of(html: ColumnOrName) -> Column:
    """Convert headings, bold text, list items and paragraphs to Markdown. Strip other tags but keep their text."""
    text = replace_each(html, _ESCAPES)
    for pattern, replacement in _TAG_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return trim(
        F.regexp_replace(replace_each(text, _UNESCAPES + _ENTITIES), r"\n{3,}", "\n\n")
    )
