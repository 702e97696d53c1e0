"""Search queries over document text and names."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.catalog import directory
from clausegrid.operators.chats.messages import document_chats
from clausegrid.operators.documents import search, similarity, sweep
from clausegrid.operators.documents.similarity import DEFAULT_THRESHOLD
from clausegrid.sources.scratch import materialize
from clausegrid.sources.tables import Tables

DEFAULT_WATCH_LIST = (
    "change of control",
    "liability is unlimited",
    "written notice",
    "force majeure",
    "section 4.2",
    "café fittings",
)


def find_in_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the hits and surrounding context for each logged phrase search, ignoring case and spacing."""
    tables = Tables(spark, input_dir)
    searches = materialize(search.parse_find_requests(tables.request_log))
    return search.find_phrase_hits(searches, tables.documents, tables.files)


def find_match_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all matches for each logged phrase search, including those beyond its result limit."""
    tables = Tables(spark, input_dir)
    searches = materialize(search.parse_find_requests(tables.request_log))
    return search.count_matches(searches, tables.documents, tables.files)


def corpus_phrase_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    phrases: Sequence[str] = DEFAULT_WATCH_LIST,
    phrase_table: str | None = None
) -> DataFrame:
    """Find watch list phrases in ready documents, with the occurrence count and first page per document and phrase.

    `phrase_table` overrides `phrases`. It is the path to a Parquet table of any size with a `phrase` column.
    """
    tables = Tables(spark, input_dir)
    arrow_phrases = pa.table({"phrase": pa.array(phrases, pa.string())})
    watch_list = (
        spark.read.parquet(phrase_table)
        if phrase_table
        else spark.createDataFrame(arrow_phrases)
    )
    return sweep.count_phrase_occurrences(
        tables.documents.filter("status = 'ready'"), tables.files, watch_list
    )


def search_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the projects and documents matching each logged directory search, limited to those its user can browse."""
    tables = Tables(spark, input_dir)
    searches = directory.parse_directory_searches(tables.request_log)
    return directory.directory_matches(searches, tables.documents, tables.rights)


def search_titles(
    spark: SparkSession, input_dir: str, *, facets: Mapping[str, object] | None = None
) -> DataFrame:
    """Match each logged directory search against the titles of the reviews, chats and templates in its user's lists.

    `facets` filters the lists by kind, is_own, project_id, practice or type.
    """
    tables = Tables(spark, input_dir)
    items = directory.build_searchable_items(
        tables.reviews, document_chats(tables.messages), tables.workflows, tables.rights
    )
    return directory.title_matches(
        directory.parse_directory_searches(tables.request_log), items, facets or {}
    )


def search_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the results of each logged review, chat or template list search, filtered by title, tab and facets."""
    tables = Tables(spark, input_dir)
    items = directory.build_searchable_items(
        tables.reviews, document_chats(tables.messages), tables.workflows, tables.rights
    )
    return directory.list_matches(tables.list_searches, items)


def similar_filenames(
    spark: SparkSession, input_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return pairs of near-duplicate filenames within each project, with their Dice score."""
    return similarity.find_similar_names(Tables(spark, input_dir).documents, threshold)


def filename_families(
    spark: SparkSession, input_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster document copies and variants within each project as connected components of similar filenames."""
    return similarity.cluster_by_filename(Tables(spark, input_dir).documents, threshold)
