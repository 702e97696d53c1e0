"""Read-only queries on folder hierarchies and catalog integrity."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.catalog import folders, integrity
from clausegrid.sources.tables import Tables


def folder_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each folder's full path, depth and sibling position, and how its ancestor chain terminates."""
    return folders.compute_folder_positions(Tables(spark, input_dir).folders)


def folder_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recursive subfolder, document and byte totals for each folder."""
    tables = Tables(spark, input_dir)
    return folders.compute_subtree_totals(tables.folders, tables.documents)


def catalog_integrity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents, versions and cells that fail catalog integrity checks."""
    tables = Tables(spark, input_dir)
    versions = tables.files.described
    return integrity.check_integrity(
        tables.documents, versions, tables.folders, tables.reviews, tables.cells
    )
