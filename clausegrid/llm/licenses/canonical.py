"""Spark expressions for canonicalizing license text.

The canonical form ignores case, punctuation, layout, spelling variants, clause markers, copyright statements and
holder names. The last two are free text, so matching stops at a sentence boundary or a license keyword.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps spelling variants to their canonical form. Replacements also apply inside longer words.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Words that grant, restrict or deny rights, and so are never treated as part of a holder name.
LICENSE_KEYWORDS = (
    "all any are available be can cannot commercial commercially distributed except forbidden if is licenced licensed "
    "may must never no noncommercial nor not only permission permitted prohibited provided published redistribution "
    "released rights shall spdx this under unless use used without you"
).split()
# Abbreviations whose trailing period does not end a sentence. Initials are matched separately.
ABBREVIATIONS = ("al", "co", "corp", "dr", "inc", "jr", "ltd", "prof", "sr", "st")
RIGHTS_RESERVED = "all rights reserved"

_LICENSE_KEYWORD_PATTERN = f"(?:{'|'.join(LICENSE_KEYWORDS)})"
_NON_WORD_CHAR = r"[^\p{L}\p{N}\n]"
# A copyright holder consists of URLs, emails, abbreviations, non-keywords and punctuation that does not end a sentence.
_COPYRIGHT_HOLDER = (
    rf"(?:[<(]?(?:https?:|[\w.+-]++@)\S++|(?:\p{{L}}|{'|'.join(ABBREVIATIONS)})\.|(?!{_LICENSE_KEYWORD_PATTERN}\b)[\p{{L}}\p{{N}}]++"
    rf"|(?![.;!]\s){_NON_WORD_CHAR})*+"
)
# A statement starts a line or follows a license title (group 1), and has a copyright symbol, a year or a placeholder.
_COPYRIGHT_STATEMENT = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+((?:the )?[\w-]++ licen[cs]e(?: \(\w++\))?[ .:]++)?"
    rf"(?:(?:copyright|copr\.)[ \t:]*+(?=\(c\)|©|[\d<\[{{])|(?=©|\(c\)[ \t]*+\d{{4}})){_COPYRIGHT_HOLDER}"
)
_RIGHTS_RESERVED_PATTERN = (
    rf"{_NON_WORD_CHAR}*+\n?+{_NON_WORD_CHAR}*+{RIGHTS_RESERVED}\b"
)
_PUNCTUATION = r"[^a-z \n\p{L}\p{N}]++"

# The template fields in the BSD, ISC and MIT licenses, each identified by its surrounding (prefix, suffix).
_CLAUSE_MARKER_CONTEXTS = (
    ("conditions are met", "redistributions of source code"),
    ("following disclaimer", "redistributions in binary form"),
    ("with the distribution", "neither the name"),
)
_NAME_CONTEXTS = (
    ("neither the name", "nor the names of"),
    ("neither the names", "nor the names of"),
    ("software is provided by", "as is and any express"),
    ("software is provided as is and", "disclaims? all warranties"),
    ("in no event shall", "be liable for any"),
)
_CLAUSE_MARKER_PATTERN = "|".join(
    f"(?<={before}) (?:[1-3abc]|i+)(?= {after})"
    for before, after in _CLAUSE_MARKER_CONTEXTS
)
_NAME_PATTERN = "|".join(
    rf"(?<={before})(?: (?!{_LICENSE_KEYWORD_PATTERN} )\S++){{1,16}}?(?= {after})"
    for before, after in _NAME_CONTEXTS
)
# Every templated license contains this word, so texts without it can skip the template regexes.
_TEMPLATE_KEYWORD = "liable"


def canonicalize_lines(text: Column) -> Column:
    """Normalize case, spelling and punctuation, and strip copyright statements with any trailing "all rights reserved"."""
    text = F.regexp_replace(
        F.lower(text), f"{_COPYRIGHT_STATEMENT}(?:{_RIGHTS_RESERVED_PATTERN})?", "$1"
    )
    for variant, canonical in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _PUNCTUATION, " ")


def reserves_rights(text: Column) -> Column:
    """Check whether the text has a copyright statement followed by "all rights reserved"."""
    return F.lower(text).contains(RIGHTS_RESERVED) & F.lower(text).rlike(
        _COPYRIGHT_STATEMENT + _RIGHTS_RESERVED_PATTERN
    )


def compute_digest(lines: Column) -> Column:
    """Return the SHA-256 of the letters and digits in canonicalized lines, excluding template fields."""
    stripped = F.regexp_replace(
        _flatten_lines(lines), f"{_CLAUSE_MARKER_PATTERN}|{_NAME_PATTERN}", ""
    )
    text = F.when(lines.contains(_TEMPLATE_KEYWORD), stripped).otherwise(lines)
    for old, new in (
        ("\n", ""),
        (" ", ""),
        ("copyrightowner", "copyrightholder"),
        ("thenamesnor", "thenamenor"),
    ):
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.sha2(text, 256)


def extract_holder_names(lines: Column) -> Column:
    """Return the holder names that `compute_digest` strips from template fields."""
    names = F.regexp_extract_all(_flatten_lines(lines), F.lit(_NAME_PATTERN), 0)
    return F.when(lines.contains(_TEMPLATE_KEYWORD), names).otherwise(F.array())


def _flatten_lines(lines: Column) -> Column:
    return F.replace(
        F.regexp_replace(lines, "[ \n]+", " "),
        F.lit("copyright owner"),
        F.lit("copyright holder"),
    )
