"""Data integrity checks for inconsistencies caused by non-transactional writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import (
    prepare_for_skew_join,
    union_all,
    with_match_flag,
)
from clausegrid.operators.documents.versions import get_current_versions
from clausegrid.operators.reviews.grid import (
    POSITION_KEY,
    get_latest_cells,
    explode_review_columns,
)


def check_integrity(
    documents: DataFrame,
    versions: DataFrame,
    folders: DataFrame,
    reviews: DataFrame,
    cells: DataFrame,
) -> DataFrame:
    """Return one (problem, record_id) row per integrity violation.

    A record may fail several checks. `versions` must include the `file_bytes` column.
    """
    current_versions = get_current_versions(documents, versions)
    return union_all(
        [
            _check_documents(documents, current_versions, folders),
            _check_versions(versions),
            _check_cells(cells, reviews, documents, current_versions),
        ]
    )


def _check_documents(
    documents: DataFrame, current_versions: DataFrame, folders: DataFrame
) -> DataFrame:
    file_status = current_versions.selectExpr(
        "document_id", "file_bytes IS NULL AS is_lost"
    )
    flagged_documents = with_match_flag(
        documents, folders.select("project_id", "folder_id"), "is_filed"
    )
    return _run_checks(
        flagged_documents.join(file_status, "document_id", "left"),
        "document_id",
        no_current_version="status = 'ready' AND is_lost IS NULL",
        lost_file="is_lost",
        foreign_folder="folder_id IS NOT NULL AND NOT is_filed",
    )


def _check_versions(versions: DataFrame) -> DataFrame:
    keys = ["document_id", "version_number"]
    duplicates = versions.join(
        prepare_for_skew_join(versions.groupBy(*keys).count().filter("count > 1")),
        keys,
        "left_semi",
    )
    return duplicates.selectExpr(
        "'repeated_number' AS problem", "version_id AS record_id"
    )


def _check_cells(
    cells: DataFrame,
    reviews: DataFrame,
    documents: DataFrame,
    current_versions: DataFrame,
) -> DataFrame:
    latest_cells = get_latest_cells(cells).selectExpr(
        *POSITION_KEY, "cell_id AS live_cell_id", "finished"
    )
    doc_lookup = documents.selectExpr("document_id", "true AS has_document").join(
        current_versions.selectExpr("document_id", "created_at AS revised_at"),
        "document_id",
        "left",
    )
    joined = cells.join(prepare_for_skew_join(latest_cells), POSITION_KEY).join(
        prepare_for_skew_join(doc_lookup), "document_id", "left"
    )
    return _run_checks(
        with_match_flag(
            joined,
            explode_review_columns(reviews).select("review_id", "column_index"),
            "has_column",
        ),
        "cell_id",
        superseded_cell="cell_id <> live_cell_id",
        orphan_cell="has_document IS NULL OR NOT has_column",
        stale_answer="cell_id = live_cell_id AND finished AND revised_at > created_at",
    )


def _run_checks(df: DataFrame, id_col: str, **checks: str) -> DataFrame:
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    return df.select(
        F.explode(violations).alias("problem"), F.col(id_col).alias("record_id")
    ).dropna()
