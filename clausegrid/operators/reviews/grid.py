"""Review grid layout: columns, rows, the cell at each position and the positions still to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.columns import deduplicate_columns, sort_columns
from clausegrid.functions.logic import holds
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.hot_groups import many_to_many_join, with_row_number
from clausegrid.operators.common.keyed import last_per_key, union_all
from clausegrid.sources.scratch import materialize

GRID_ROW_KEY = ["review_id", "document_id"]
GRID_COLUMN_KEY = ["review_id", "column_index"]
POSITION_KEY = ["review_id", "document_id", "column_index"]


def explode_review_columns(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Return one row per configured column with its column_index, name, prompt, format, tags and `list_position`."""
    exploded = reviews.select(
        key,
        F.posexplode(deduplicate_columns("columns_config")).alias(
            "list_position", "column"
        ),
    )
    return exploded.select(key, "list_position", "column.*").withColumnRenamed(
        "index", "column_index"
    )


def get_latest_cells(cells: DataFrame, *columns: str) -> DataFrame:
    """Return the latest cell per position with the given columns. A cell is `finished` if done and non-empty."""
    is_finished = holds(F.expr("status = 'done' AND content <> ''")).alias("finished")
    order_by = ["created_at", "cell_id"]
    return last_per_key(
        cells.select(*POSITION_KEY, *order_by, is_finished, *columns),
        POSITION_KEY,
        order_by,
    )


def get_readable_rows(
    reviews: DataFrame, cells: DataFrame, documents: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return (review_id, document_id) for the given documents that have cells in a review whose owner can read them."""
    rows = (
        cells.select(*GRID_ROW_KEY)
        .distinct()
        .join(reviews.select("review_id", "user_id"), "review_id")
    )
    return rights.readable_documents(rows, documents).select(*GRID_ROW_KEY)


def get_rows_to_run(
    reviews: DataFrame, cells: DataFrame, documents: DataFrame, rights: AccessControl
) -> DataFrame:
    """Return the grid rows to process in a run. A review with no cells uses all documents in its project."""
    unstarted = reviews.join(
        cells.select("review_id").distinct(), "review_id", "left_anti"
    )
    unstarted = unstarted.select("review_id", "project_id")
    doc_keys = documents.select("document_id", "project_id")
    new_rows = many_to_many_join(
        unstarted, doc_keys, ["project_id"], loads=(reviews, doc_keys)
    ).select(*GRID_ROW_KEY)
    return get_readable_rows(reviews, cells, documents, rights).unionByName(new_rows)


def expand_rows_to_positions(
    rows: DataFrame, reviews: DataFrame, latest_cells: DataFrame
) -> DataFrame:
    """Expand each (review_id, document_id) row to one row per review column and left join its latest cell."""
    positions = rows.join(explode_review_columns(reviews), "review_id")
    return positions.join(latest_cells, POSITION_KEY, "left").fillna(
        False, ["finished"]
    )


def get_unfinished_positions(positions: DataFrame) -> DataFrame:
    """Return the positions still to compute with a `reason`: missing, empty or the cell's current status."""
    reason = "CASE WHEN status IS NULL THEN 'missing' WHEN status = 'done' THEN 'empty' ELSE status END AS reason"
    return positions.filter("NOT finished").selectExpr(*POSITION_KEY, reason)


def get_grid_columns(reviews: DataFrame) -> DataFrame:
    """Return (review_id, col_position, column_index, column_name). Indexes may have gaps; positions are contiguous."""
    columns = F.posexplode(sort_columns("columns_config")).alias(
        "col_position", "column"
    )
    return reviews.select("review_id", columns).selectExpr(
        "review_id",
        "col_position",
        "column.index AS column_index",
        "column.name AS column_name",
    )


def get_grid_rows(
    reviews: DataFrame, cells: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return (review_id, row_position, document_id, filename) for existing documents with cells, oldest first."""
    rows = (
        cells.select(*GRID_ROW_KEY)
        .distinct()
        .join(reviews.select("review_id"), "review_id", "left_semi")
    )
    enriched = materialize(
        rows.join(
            documents.select("document_id", "filename", "created_at"), "document_id"
        )
    )
    ranked = with_row_number(
        enriched, "rank", ["review_id"], ["created_at", "document_id"]
    )
    return ranked.selectExpr(
        "review_id", "rank - 1 AS row_position", "document_id", "filename"
    )


def get_grid_axes(
    reviews: DataFrame, cells: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the union of every grid's rows and columns, with the next available column index."""
    rows = get_grid_rows(reviews, cells, documents).selectExpr(
        "review_id",
        "'row' AS axis",
        "row_position AS grid_position",
        "document_id",
        "filename AS heading",
    )
    columns = get_grid_columns(reviews).selectExpr(
        "review_id",
        "'column' AS axis",
        "col_position AS grid_position",
        "column_index",
        "column_name AS heading",
    )
    next_index = (
        "try_add(coalesce(array_max(columns_config.index), -1), 1) AS next_index"
    )
    axes = union_all([rows, columns]).join(
        reviews.selectExpr("review_id", next_index), "review_id"
    )
    return axes.select(
        "review_id",
        "axis",
        "grid_position",
        "document_id",
        "column_index",
        "heading",
        "next_index",
    )


def count_review_documents(reviews: DataFrame, cells: DataFrame) -> DataFrame:
    """Count distinct documents per review from `document_ids`, falling back to its cells only if that is null."""
    document_counts = cells.groupBy("review_id").agg(
        F.count_distinct("document_id").alias("with_cells")
    )
    return reviews.join(document_counts, "review_id", "left").selectExpr(
        "review_id",
        "coalesce(array_size(array_compact(array_distinct(document_ids))), with_cells, 0) AS document_count",
        "IF(document_ids IS NULL, 'cells', 'list') AS basis",
    )
