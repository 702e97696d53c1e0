"""Document labelling helpers shared by the chat queries and jobs."""

from pyspark.sql import DataFrame

from clausegrid.operators.catalog.folders import build_folder_paths
from clausegrid.operators.chats import scopes
from clausegrid.sources.scratch import materialize, run_concurrently
from clausegrid.sources.tables import Tables


def label_all_documents(tables: Tables) -> DataFrame:
    return scopes.labelled_documents(
        scopes.build_all_scopes(tables.messages, tables.documents), tables.versions
    )


def compute_document_numbers_and_folder_paths(tables: Tables) -> list[DataFrame]:
    """Return the numbered documents of all scopes and the paths of all folders, computed concurrently."""

    def number_scoped_documents() -> DataFrame:
        scoped_docs = scopes.build_all_scopes(tables.messages, tables.documents)
        return materialize(scopes.number_documents(scoped_docs, tables.versions))

    return run_concurrently(
        tables.spark,
        number_scoped_documents,
        lambda: build_folder_paths(tables.folders),
    )
