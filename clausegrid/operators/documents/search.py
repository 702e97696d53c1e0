"""Literal phrase search that ignores case and normalizes whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_long, json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import (
    SPACE,
    ColumnOrName,
    collapse_spaces,
    trim_to_null,
    null_if_empty,
    count_occurrences,
    searchable,
    slice_text,
    trim,
)
from clausegrid.operators.common.keyed import semi_join
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_current_texts, with_text

DEFAULT_MAX_RESULTS = 20
DEFAULT_CONTEXT_CHARS = 80

_MAX_TEXT_CHARS = 2**30
# The only character that gets longer when lowercased.
_DOTTED_I = "İ"
# Marks the start of each hit. It cannot occur in lowercased text.
_HIT_MARKER = "H"


def parse_find_requests(request_log: DataFrame) -> DataFrame:
    """Return (request_id, document_id, query, max_results, context_chars). The query is trimmed, or null if blank."""

    def parse_int_option(field: str, default: int) -> Column:
        value = F.coalesce(json_long("body", field), F.lit(default))
        return (
            F.least(F.greatest(value, F.lit(0)), F.lit(_MAX_TEXT_CHARS))
            .cast("int")
            .alias(field)
        )

    return parse_requests(request_log, "find_in_document", target="document_id").select(
        "request_id",
        "document_id",
        trim_to_null(json_string("body", "query")).alias("query"),
        parse_int_option("max_results", DEFAULT_MAX_RESULTS),
        parse_int_option("context_chars", DEFAULT_CONTEXT_CHARS),
    )


def find_phrase_hits(
    searches: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Return the first `max_results` hits per search, with their offset, excerpt and context in the original text."""
    texts = with_columns_computed_once(
        _get_searched_texts(searches, documents, files), folded=_fold_case("text")
    )
    patterns = searches.filter("query IS NOT NULL AND max_results > 0").withColumn(
        "pattern", _build_query_regex("query")
    )
    matched = with_columns_computed_once(
        with_text(patterns, texts, ["request_id"]),
        matches=F.slice(
            F.regexp_extract_all("folded", "pattern", F.lit(0)), 1, "max_results"
        ),
        marked=F.regexp_replace("folded", F.col("pattern"), F.lit(f"{_HIT_MARKER}$0")),
        text_length=F.length("text"),
    )
    hits = (
        matched.select("*", F.posexplode("matches").alias("hit_no", "match"))
        .withColumn(
            "start",
            F.expr(
                f"length(substring_index(marked, '{_HIT_MARKER}', hit_no + 1)) - hit_no"
            ),
        )
        .withColumn("end", F.expr("start + length(match)"))
        .withColumns(
            {
                "left": F.expr("greatest(start - context_chars, 0)"),
                "right": F.expr("end + context_chars"),
            }
        )
    )
    context = F.concat_ws(
        "",
        F.when(F.col("left") > 0, "…"),
        trim(collapse_spaces(slice_text("text", "left", "right"))),
        F.when(F.col("right") < F.col("text_length"), "…"),
    )
    return hits.select(
        "request_id",
        "hit_no",
        F.col("start").alias("start_offset"),
        slice_text("text", "start", "end").alias("excerpt"),
        context.alias("context"),
    )


def count_matches(
    searches: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Count the total matches for each search and flag whether `max_results` truncates its hits."""
    texts = with_columns_computed_once(
        _get_searched_texts(searches, documents, files),
        text=searchable(null_if_empty("text")),
    )
    outcome = first_matching_condition(
        empty_query=F.isnull("query"), unreadable=F.isnull("text"), otherwise="ok"
    )
    match_counts = with_text(searches, texts, ["request_id"]).withColumns(
        {
            "outcome": outcome,
            "total_matches": count_occurrences("text", searchable("query")),
        }
    )
    return match_counts.selectExpr(
        "request_id",
        "outcome",
        "total_matches",
        "IF(total_matches > max_results, max_results, total_matches) AS returned",
        "total_matches > max_results AS truncated",
    )


def _get_searched_texts(
    searches: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Return one (document_id, text) row per searched document, regardless of how many searches target it."""
    searched_documents = semi_join(documents, searches, "document_id")
    return get_current_texts(searched_documents, files).select(
        "document_id", F.col("chat_text").alias("text")
    )


def _fold_case(text: ColumnOrName) -> Column:
    """Lowercase the text while preserving character offsets."""
    return F.array_join(
        F.transform(F.split(text, _DOTTED_I), lambda part: F.lower(part)), _DOTTED_I
    )


def _build_query_regex(query: ColumnOrName) -> Column:
    """Build a regex that matches the query in case-folded text, treating all whitespace runs as equivalent."""
    escaped = F.regexp_replace(searchable(query), r"\p{Punct}", r"\\$0")
    with_i_variants = F.replace(
        escaped, F.lit(_DOTTED_I.lower()), F.lit(f"(?:{_DOTTED_I.lower()}|{_DOTTED_I})")
    )
    return F.replace(
        F.regexp_replace(with_i_variants, r"i\z", f"[i{_DOTTED_I}]"),
        F.lit(" "),
        F.lit(f"{SPACE}++"),
    )
