"""Detect manually typed legal clause markers and generate the labels that replace them: 1., 1.1, (a), (i), (A)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import (
    SPACE,
    ColumnOrName,
    joined,
    null_if_empty,
    count_occurrences,
)

MAX_CLAUSE_LEVEL = 4

NUMBER_MARKER = rf"\A(\d++(?:\.\d++)*+)[.)]?{SPACE}++"
BULLET = rf"\A[-•*]{SPACE}++"
LETTER_MARKER = rf"\A(?:\([A-Za-z]++\)|[A-Za-z]++[.)]){SPACE}++"
# A letter marker is Roman if it is "i" or a multi-letter Roman numeral. Other single letters are alphabetic.
ROMAN_MARKER = r"(?i)\A\(?(?:i|(?=[a-z]{2})m{0,4}(?:cm|cd|d?c{0,3})(?:xc|xl|l?x{0,3})(?:ix|iv|v?i{0,3}))[.)]"

# Roman numerals for 0 to 9. Tens and hundreds use the same pattern with different symbols.
_ROMAN_DIGITS = ["", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"]


def typed_level(text: ColumnOrName) -> Column:
    """Infer the clause level by counting the inner dots of the leading number. Return null if unnumbered."""
    return count_occurrences(
        null_if_empty(F.regexp_extract(text, NUMBER_MARKER, 1)), F.lit(".")
    )


def clamp_level(level: Column, max_level: int) -> Column:
    return F.when(level > max_level, max_level).otherwise(level).cast("int")


def clause_label(level: Column, number: Column, article: Column) -> Column:
    """Format the label for clause `number` at `level`. `article` is the number of the enclosing level-0 clause."""
    return (
        F.when(level == 0, joined(number, "."))
        .when(level == 1, joined(article, ".", number))
        .when(level == 2, joined("(", _to_letters(number), ")"))
        .when(level == 3, joined("(", _to_roman(number), ")"))
        .when(level == 4, joined("(", F.upper(_to_letters(number)), ")"))
    )


def _to_letters(number: Column) -> Column:
    """Convert a one-based number to letters: a to z, then aa, bb and so on."""
    return F.repeat(
        F.char((number - 1) % 26 + ord("a")), F.ceil(number / 26).cast("int")
    )


def _to_roman(number: Column) -> Column:
    def format_digit(place_value: int, symbols: str) -> Column:
        return F.translate(
            F.get(F.lit(_ROMAN_DIGITS), (number / place_value).cast("int") % 10),
            "ivx",
            symbols,
        )

    thousands = F.repeat(F.lit("m"), (number / 1000).cast("int"))
    return F.concat(
        thousands,
        format_digit(100, "cdm"),
        format_digit(10, "xlc"),
        format_digit(1, "ivx"),
    )
