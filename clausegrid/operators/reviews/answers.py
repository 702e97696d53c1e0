"""Parse stored answers into fields, citations, pills and typed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions import formats
from clausegrid.functions.answers import NEUTRAL_FLAG, extract_flag, extract_summary
from clausegrid.functions.citations import (
    answer_preview,
    strip_citations,
    extract_inline_citations,
    extract_pills,
    to_plain_text,
    find_tag_index,
    replace_citations_with_placeholders,
)
from clausegrid.functions.json_values import is_json_null, json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import null_if_empty, empty_if_null, trim
from clausegrid.operators.common.parsing import (
    with_columns_computed_once,
    with_parsed_json,
)
from clausegrid.operators.reviews.grid import (
    GRID_COLUMN_KEY,
    POSITION_KEY,
    get_latest_cells,
    explode_review_columns,
)


def with_parsed_answers(cells: DataFrame) -> DataFrame:
    """Add the `form` of each cell's content (none, raw or json), its `parsed` value, summary, flag and reasoning.

    Non-JSON content is used verbatim as the summary and gets a neutral flag.
    """
    form = first_matching_condition(
        none=F.isnull(null_if_empty("content")),
        raw=F.isnull("parsed") | is_json_null("parsed"),
        otherwise="json",
    )
    is_raw = F.expr("form = 'raw'")
    is_json = F.expr("form = 'json'")
    answer_fields = {
        "summary": F.when(is_json, trim(empty_if_null(extract_summary("parsed")))).when(
            is_raw, F.col("content")
        ),
        "flag": F.when(is_raw, NEUTRAL_FLAG).otherwise(extract_flag("parsed")),
        "reasoning": F.when(
            is_raw | is_json, empty_if_null(json_string("parsed", "reasoning"))
        ),
    }
    return (
        with_parsed_json(cells, "parsed", "content")
        .withColumn("form", form)
        .withColumns(answer_fields)
    )


def citations_of(answers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per inline citation in a summary or reasoning: field, ordinal, page, quote and `processed` text."""
    fields = answers.selectExpr(
        *passthrough_columns,
        "stack(2, 'summary', summary, 'reasoning', reasoning) AS (field, text)",
    )
    with_placeholders = fields.filter(F.col("text").contains("||")).withColumn(
        "processed", replace_citations_with_placeholders("text")
    )
    citations = with_placeholders.select(
        "*", F.posexplode(extract_inline_citations("text")).alias("ordinal", "citation")
    )
    return citations.select(
        *passthrough_columns, "field", "ordinal", "citation.*", "processed"
    )


def pills_of(cells: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per pill in a summary, with the matching tag for pills in tag columns."""
    pills = with_parsed_answers(cells).select(
        "cell_id",
        *GRID_COLUMN_KEY,
        F.posexplode(extract_pills("summary")).alias("ordinal", "pill"),
    )
    pills_with_tags = pills.join(
        explode_review_columns(reviews).filter("format = 'tag'"),
        GRID_COLUMN_KEY,
        "left",
    )
    return pills_with_tags.withColumn(
        "tag_index", find_tag_index("pill", "tags")
    ).selectExpr(
        "cell_id", "ordinal", "pill", "tag_index", "get(tags, tag_index) AS tag"
    )


def build_previews(cells: DataFrame) -> DataFrame:
    """Return each finished position's one-line preview, its flag and whether the answer `has_more` lines."""
    return with_parsed_answers(
        get_latest_cells(cells, "content").filter("finished")
    ).select(
        *POSITION_KEY,
        answer_preview("summary").alias("preview"),
        to_plain_text("summary").contains("\n").alias("has_more"),
        "flag",
    )


def cast_answers(cells: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cast each completed answer to its column's format. It is `valid` only if the entire value parses."""

    def select_by_format(**values_by_format: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("format") == name, parsed_value)
                for name, parsed_value in values_by_format.items()
            )
        )

    answers = with_parsed_answers(cells.filter("status = 'done' AND content <> ''"))
    values = answers.select(
        "cell_id",
        *GRID_COLUMN_KEY,
        null_if_empty(strip_citations("summary")).alias("value"),
    )
    review_columns = explode_review_columns(reviews).withColumn(
        "format", formats.resolve_format("format")
    )
    typed_columns = {
        "amount": select_by_format(
            **{
                name: formats.parse_amount("value", name)
                for name in formats.AMOUNT_PATTERNS
            }
        ),
        "truth": select_by_format(yes_no=formats.parse_boolean("value")),
        "dates": select_by_format(date=formats.parse_dates("value")),
        "entry": select_by_format(
            text=F.col("value"), tag=formats.parse_tag("value", "tags")
        ),
        "entries": select_by_format(
            currency=formats.parse_currencies("value"),
            bulleted_list=formats.parse_bullets("value"),
        ),
    }
    return with_columns_computed_once(
        values.join(review_columns, GRID_COLUMN_KEY), **typed_columns
    ).selectExpr(
        "cell_id",
        " OR ".join(f"{name} IS NOT NULL" for name in typed_columns) + " AS valid",
        "amount",
        "IF(format = 'monetary_amount' AND amount IS NOT NULL, left(value, 1), NULL) AS symbol",
        "truth",
        "element_at(dates, 1) AS date_from",
        "element_at(dates, -1) AS date_to",
        "IF(entry IS NULL, entries, array(entry)) AS entries",
    )
