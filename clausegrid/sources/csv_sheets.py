"""CSV export for reviews. Each review has its own headers, which Spark's CSV writer does not support."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.text import joined
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.sources.files import safe_path
from clausegrid.sources.tables import Location

ROWS_PER_SHEET = 20_000


def build_csv_sheets(df: DataFrame, rows_per_sheet: int = ROWS_PER_SHEET) -> DataFrame:
    """Convert rows (review_id, document_id, filename, headers, answers) to CSV files (storage_path, content).

    Each review's rows are sorted by filename and split across sheets/<review_id>/part-<n>.csv. Every file has a
    header line and at most `rows_per_sheet` rows, so a large review is written in parallel and still opens in a
    spreadsheet.
    """
    ranked = with_row_number(df, "rank", ["review_id"], ["filename", "document_id"])
    sheets = ranked.groupBy(
        "review_id", F.expr(f"(rank - 1) DIV {rows_per_sheet} AS part")
    ).agg(
        F.any_value("headers").alias("headers"),
        collect_in_order(_format_csv_line(F.col("filename"), "answers"), "rank").alias(
            "lines"
        ),
    )
    return sheets.select(
        F.format_string("sheets/%s/part-%05d.csv", "review_id", "part").alias(
            "storage_path"
        ),
        F.concat_ws("", _format_csv_line(F.lit("Document"), "headers"), "lines")
        .cast("binary")
        .alias("content"),
    )


def list_sheet_paths(spark: SparkSession, location: str, review_id: str) -> list[str]:
    """List the paths of a review's CSV files in the latest export at `location`."""
    export_root = Location(spark, location)
    folders = [
        folder
        for folder in export_root.find("commits/*/sheets")
        if posixpath.dirname(folder) in export_root.commits
    ]
    files = (
        export_root.find(f"{folders[-1]}/{safe_path(review_id)}/*.csv")
        if folders
        else []
    )
    return [f"{export_root.path}/{file}" for file in files]


def _format_csv_line(first_field: Column, other_fields_col: str) -> Column:
    def quote_field(field: Column) -> Column:
        return joined('"', F.replace(field, F.lit('"'), F.lit('""')), '"')

    return joined(
        F.array_join(
            F.transform(F.array_prepend(other_fields_col, first_field), quote_field),
            ",",
        ),
        "\r\n",
    )
