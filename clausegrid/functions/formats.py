"""Prompt hints for each answer format, and parsers that convert answers to typed values.

Parsers are case-insensitive and return null unless the entire value matches the format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.citations import find_tag_index
from clausegrid.functions.text import (
    SPACE,
    ColumnOrName,
    as_column,
    null_if_empty,
    trim,
)

FORMAT_HINTS = {
    "text": "a short answer in plain Markdown",
    "bulleted_list": 'one item per line, each line starting with "* "',
    "number": "a bare number, such as 12",
    "percentage": "a number and a percent sign, such as 42%",
    "monetary_amount": "a currency symbol and an amount, such as $1,234.56",
    "currency": "three-letter currency codes, each in double brackets, such as [[USD]]",
    "yes_no": "either [[Yes]] or [[No]]",
    "date": "a date such as 1 January 2024, or two dates around an em dash",
    "tag": "exactly one of the listed tags, in double brackets",
}
MONTHS = "january february march april may june july august september october november december".split()

_NUMERAL = r"(-?(?:\d{1,30}|\d{1,3}(?:,\d{3}){1,9})(?:\.\d{1,6})?)"
AMOUNT_PATTERNS = {
    "number": _NUMERAL,
    "percentage": f"{_NUMERAL}%",
    "monetary_amount": f"[$€£¥]{_NUMERAL}",
}
_SHORT_MONTHS = [month[:3] for month in MONTHS]
_DATE = rf"\d{{1,2}} (?:{'|'.join(MONTHS + _SHORT_MONTHS)}) (?!0000)\d{{4}}"
_CURRENCY = r"\[\[[A-Z]{3}\]\]"


def resolve_format(name: ColumnOrName) -> Column:
    """Return a column's answer format, defaulting to "text" if it is null or unknown."""
    return F.when(as_column(name).isin(*FORMAT_HINTS), as_column(name)).otherwise(
        "text"
    )


def parse_amount(value: ColumnOrName, answer_format: str) -> Column:
    """Parse a number, percentage or monetary_amount as a decimal. For example, 42% becomes 42."""
    numeric_text = F.regexp_extract(
        value, _full_match_pattern(AMOUNT_PATTERNS[answer_format]), 1
    )
    return null_if_empty(F.translate(numeric_text, ",", "")).cast("decimal(38,6)")


def parse_boolean(value: ColumnOrName) -> Column:
    return (
        null_if_empty(
            F.lower(
                F.regexp_extract(value, _full_match_pattern(r"\[\[(yes|no)\]\]"), 1)
            )
        )
        == "yes"
    )


def parse_dates(value: ColumnOrName) -> Column:
    """Parse one date, or two separated by an em dash, into an array. Return null if any date is invalid."""

    def parse_date(text: Column) -> Column:
        day, month, year = (
            F.split_part(text, F.lit(" "), F.lit(part)) for part in (1, 2, 3)
        )
        month_number = F.find_in_set(
            F.lower(F.substring(month, 1, 3)), F.lit(",".join(_SHORT_MONTHS))
        )
        return F.concat_ws("-", year, month_number, day).try_cast("date")

    matched_text = F.regexp_substr(
        value, F.lit(_full_match_pattern(f"{_DATE}(?:{SPACE}*—{SPACE}*{_DATE})?"))
    )
    dates = F.transform(
        F.regexp_extract_all(matched_text, F.lit(f"(?i)({_DATE})")), parse_date
    )
    return F.when(F.forall(dates, lambda date: date.isNotNull()), dates)


def parse_currencies(value: ColumnOrName) -> Column:
    matched_text = F.regexp_substr(
        value, F.lit(_full_match_pattern(f"{_CURRENCY}(?:[ ,]++{_CURRENCY})*+"))
    )
    return F.regexp_extract_all(F.upper(matched_text), F.lit("([A-Z]{3})"))


def parse_tag(value: ColumnOrName, tags: ColumnOrName) -> Column:
    """Return the tag that matches a single pill, with its configured casing."""
    pill = null_if_empty(
        F.regexp_extract(value, _full_match_pattern(r"\[\[([^\]]++)\]\]"), 1)
    )
    return F.get(tags, find_tag_index(pill, tags))


def parse_bullets(value: ColumnOrName) -> Column:
    lines = F.filter(F.split(value, "\n"), lambda line: trim(line) != "")
    items = F.transform(lines, lambda line: trim(F.substr(line, F.lit(3))))
    return F.when(F.forall(lines, lambda line: line.startswith("* ")), items)


def _full_match_pattern(pattern: str) -> str:
    return rf"(?i)\A{pattern}\z"
