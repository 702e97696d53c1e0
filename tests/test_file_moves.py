"""Tests that file writes, reads and snapshots in a simulated large store are exact and never shuffle file contents."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from clausegrid.operators.common import sieve
from clausegrid.plans.catalog.jobs import snapshot_tables
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import FILE_CONTENTS, VERSIONS
from clausegrid.sources.tables import Tables
from tests.support.compare import rows_of
from tests.support.dataset import Dataset


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every table as too large to shuffle and broadcasts at most ten keys."""
    monkeypatch.setattr(sieve, "MAX_UNSIFTED_BYTES", -1)
    monkeypatch.setattr(sieve, "MAX_EXACT_KEYS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def file_moves(monkeypatch):
    """Record the exchanges that include file contents in the query plan of each Parquet write."""

    def write_and_record_exchanges(writer, path, write=DataFrameWriter.parquet):
        exchange_inputs = re.findall(
            r"Exchange\nInput \[\d+\]: (.*)", explain_plan(writer._df)
        )
        file_exchanges.extend(
            columns
            for columns in exchange_inputs
            if re.search(r"\b(content|first)#", columns)
        )
        write(writer, path)

    file_exchanges = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_exchanges)
    return file_exchanges


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def write_documents_with_files(data, doc_ids):
    """Write a document for each integer ID. IDs 2n and 2n + 1 have identical file contents."""
    for doc_id in doc_ids:
        data.document(str(doc_id), b"file %d" % (doc_id // 2))
    return data.write()


def assert_stored_once(tables, doc_ids):
    expected = {str(doc_id): b"file %d" % (doc_id // 2) for doc_id in doc_ids}
    assert sorted(rows_of(tables.read(VERSIONS), "document_id", "content")) == sorted(
        expected.items()
    )
    stored = [content for (content,) in rows_of(tables.read(FILE_CONTENTS), "content")]
    assert sorted(stored) == sorted(set(expected.values()))


def test_duplicate_and_existing_files_are_skipped_without_a_shuffle(
    large, data, output, tmp_path, file_moves
):
    first = Tables(large, write_documents_with_files(data, range(31))).read(VERSIONS)
    second = Tables(
        large, write_documents_with_files(Dataset(tmp_path / "later"), range(31, 70))
    ).read(VERSIONS)
    Job(large, "load", data.path, output).commit(replace={VERSIONS: first})
    assert_stored_once(
        Job(large, "upload", data.path, output).commit(insert={VERSIONS: second}),
        range(70),
    )
    assert file_moves == []


def test_snapshot_stores_each_referenced_file_once_and_accepts_new_commits(
    large, data, output, tmp_path, file_moves
):
    job = Job(large, "delete", write_documents_with_files(data, range(61)), data.path)
    job.commit(remove={VERSIONS: job.versions.filter("int(document_id) < 15")})
    snapshot_tables(large, data.path, folder=output)
    assert_stored_once(Tables(large, output), range(15, 61))
    assert "content:binary" not in explain_plan(Tables(large, output).files.described)

    uploads = Tables(
        large, write_documents_with_files(Dataset(tmp_path / "later"), range(61, 64))
    ).read(VERSIONS)
    assert_stored_once(
        Job(large, "upload", output, output).commit(insert={VERSIONS: uploads}),
        range(15, 64),
    )
    assert file_moves == []


def test_snapshot_can_inline_file_contents_in_versions_table(spark, data, output):
    snapshot_tables(
        spark,
        write_documents_with_files(data, range(3)),
        folder=output,
        inline_files=True,
    )
    versions = spark.read.parquet(f"{output}/{VERSIONS.name}.parquet")
    assert rows_of(versions, "document_id", "content") == [
        ("0", b"file 0"),
        ("1", b"file 0"),
        ("2", b"file 1"),
    ]
