"""Export review grids as spreadsheets, Markdown tables and positional slices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.citations import to_plain_text
from clausegrid.functions.columns import sort_columns
from clausegrid.functions.json_values import json_int, json_list
from clausegrid.functions.text import joined, null_if_empty, empty_if_null
from clausegrid.operators.common.hot_groups import many_to_many_join
from clausegrid.operators.common.keyed import semi_join, prepare_for_skew_join
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.reviews.answers import with_parsed_answers
from clausegrid.operators.reviews.grid import (
    GRID_ROW_KEY,
    POSITION_KEY,
    get_grid_columns,
    get_grid_rows,
    get_latest_cells,
)
from clausegrid.sources.scratch import materialize

NOT_GENERATED = "(not yet generated)"

_ALL_POSITIONS = -1


def pivot_answers(
    rows: DataFrame,
    reviews: DataFrame,
    cells: DataFrame,
    cell_text: Column,
    default: str,
) -> DataFrame:
    """Add `headers` and `answers` arrays, ordered by column index, to (review_id, document_id) rows.

    `cell_text` renders the latest parsed cell as text. `default` is used when that is null or there is no cell.
    """
    by_column = F.map_from_entries(F.collect_list(F.struct("column_index", cell_text)))
    entries = (
        with_parsed_answers(get_latest_cells(cells, "status", "content"))
        .groupBy(*GRID_ROW_KEY)
        .agg(by_column.alias("entries"))
    )
    layouts = reviews.select(
        "review_id", sort_columns("columns_config").alias("columns")
    ).selectExpr(
        "review_id",
        "transform(columns.name, name -> coalesce(name, '')) AS headers",
        "columns.index AS indexes",
    )
    answers = F.transform(
        "indexes",
        lambda index: F.coalesce(F.try_element_at("entries", index), F.lit(default)),
    )
    enriched = rows.join(entries, GRID_ROW_KEY, "left").join(layouts, "review_id")
    return enriched.select(*rows.columns, "headers", answers.alias("answers"))


def build_sheet_rows(
    reviews: DataFrame, cells: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build one plain-text row per existing document in a review's `document_ids`, or in its cells if that is null."""
    from_list = reviews.select(
        "review_id", F.explode("document_ids").alias("document_id")
    )
    from_cells = cells.join(
        reviews.filter(F.isnull("document_ids")).select("review_id"),
        "review_id",
        "left_semi",
    )
    rows = (
        from_list.unionByName(from_cells.select(*GRID_ROW_KEY))
        .distinct()
        .join(documents, "document_id")
    )
    status = F.col("status")
    cell_text = F.when(status == "error", "Error").when(
        ~status.isin("pending", "generating"), to_plain_text("summary")
    )
    return pivot_answers(
        rows.select(*GRID_ROW_KEY, "filename"), reviews, cells, cell_text, ""
    )


def render_markdown_lines(
    reviews: DataFrame,
    cells: DataFrame,
    documents: DataFrame,
    max_answer_chars: int | None = None,
) -> DataFrame:
    """Render each grid as Markdown table lines (review_id, line_no, line), labeled with row and column positions.

    Answers are truncated to `max_answer_chars` if it is set.
    """
    status = F.col("status")
    summary = null_if_empty("summary")
    if max_answer_chars is not None:
        truncated = joined(F.substring(summary, 1, max_answer_chars), "…")
        summary = F.when(F.length(summary) > max_answer_chars, truncated).otherwise(
            summary
        )
    cell_text = F.when(status == "error", "(error)").when(
        ~status.isin("pending", "generating"), summary
    )
    row_heading = joined("Row ", F.col("row_position"), ": ", F.col("filename"))
    body = pivot_answers(
        get_grid_rows(reviews, cells, documents),
        reviews,
        cells,
        cell_text,
        NOT_GENERATED,
    ).select(
        "review_id",
        F.expr("row_position + 2 AS line_no"),
        _format_markdown_row(row_heading, F.col("answers")).alias("line"),
    )
    names = sort_columns("columns_config")["name"]
    headings = F.transform(
        names,
        lambda name, position: joined("Col ", position, ": ", empty_if_null(name)),
    )
    divider = joined(F.repeat(F.lit("| --- "), F.size(names) + 1), "|")
    header_lines = F.posexplode(
        F.array(_format_markdown_row(F.lit("Document"), headings), divider)
    )
    return reviews.select(
        "review_id", header_lines.alias("line_no", "line")
    ).unionByName(body)


def parse_slice_requests(log: DataFrame) -> DataFrame:
    """Parse slice requests into (request_id, review_id, col_positions, row_positions).

    Positions are sorted and deduplicated. Null selects all positions.
    """

    def parse_positions(axis: str) -> Column:
        requested = json_list("body", f"{axis}_indices")
        valid = F.filter(
            F.transform(requested, lambda entry: json_int(entry)),
            lambda position: position >= 0,
        )
        return F.when(
            F.array_size(requested) > 0, F.sort_array(F.array_distinct(valid))
        ).alias(f"{axis}_positions")

    requests = parse_requests(log, "read_table_cells", target="review_id")
    return requests.select(
        "request_id", "review_id", parse_positions("col"), parse_positions("row")
    )


def get_grid_slices(
    requests: DataFrame, reviews: DataFrame, cells: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the cells at the requested positions, numbered in column-major order.

    `entry_no` is computed from the row and column ranks within the selection, which avoids sorting each slice.
    Only the cells of requested reviews are read.
    """
    requests = materialize(requests)
    reviews = semi_join(reviews, requests, "review_id")
    cells = semi_join(cells, requests, "review_id")
    rows = materialize(get_grid_rows(reviews, cells, documents))
    height = F.expr(
        "coalesce(array_size(filter(row_positions, position -> position < count)), count)"
    )
    with_height = requests.join(
        prepare_for_skew_join(rows.groupBy("review_id").count()), "review_id"
    ).withColumn("height", height)
    selected = _join_selected_positions(
        materialize(
            _join_selected_positions(with_height, get_grid_columns(reviews), "col")
        ),
        rows,
        "row",
    )
    latest_cells = with_parsed_answers(get_latest_cells(cells, "content"))
    answers = latest_cells.select(
        *POSITION_KEY, null_if_empty("summary").alias("summary"), "flag"
    )
    return selected.join(
        prepare_for_skew_join(answers), POSITION_KEY, "left"
    ).selectExpr(
        "request_id",
        "col_rank * height + row_rank AS entry_no",
        "col_position",
        "row_position",
        "column_name",
        "filename",
        f"coalesce(summary, '{NOT_GENERATED}') AS summary",
        "IF(summary IS NULL, NULL, flag) AS flag",
    )


def _join_selected_positions(
    requests: DataFrame, axis_entries: DataFrame, axis: str
) -> DataFrame:
    """Join requests to the rows or columns they select, using an equi-join on position instead of an array scan."""
    positions = f"{axis}_positions"
    position = f"{axis}_position"
    selectors = f"posexplode(coalesce({positions}, array({_ALL_POSITIONS}))) AS (place, selector)"
    lookup = axis_entries.selectExpr(
        "*", f"explode(array({position}, {_ALL_POSITIONS})) AS selector"
    )
    matched = many_to_many_join(
        requests.selectExpr("*", selectors).drop(positions),
        lookup,
        ["review_id", "selector"],
    )
    rank = F.expr(f"IF(selector = {_ALL_POSITIONS}, {position}, place)")
    return matched.withColumn(f"{axis}_rank", rank).drop("place", "selector")


def _format_markdown_row(heading: Column, cells: Column) -> Column:
    def escape_cell(cell: Column) -> Column:
        return F.replace(F.translate(cell, "\r\n", "  "), F.lit("|"), F.lit("\\|"))

    return joined(
        "| ",
        F.array_join(F.transform(F.array_prepend(cells, heading), escape_cell), " | "),
        " |",
    )
