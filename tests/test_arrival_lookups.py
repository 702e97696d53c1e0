"""Test micro-batch reads and failure recovery in the streaming review. Model responses are stubbed."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clausegrid.plans.feeds.jobs import stream_review
from clausegrid.sources import schemas
from clausegrid.sources.job import Job
from clausegrid.sources.tables import Tables
from tests.support.compare import rows_of
from tests.support.dataset import column


def make_stub_model(summary):
    response = json.dumps({"column_index": 0, "summary": summary})
    return lambda _: response


@contextmanager
def spoilt(root, *tables):
    """Temporarily corrupt the Parquet files of the given tables, preserving file sizes."""
    table_dirs = (
        table_dir
        for table in tables
        for table_dir in Path(root).rglob(f"{table.name}.*parquet")
    )
    originals = {
        file: file.read_bytes()
        for table_dir in table_dirs
        for file in table_dir.glob("*.parquet")
    }
    assert len(originals) >= len(tables)
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in originals.items():
        file.write_bytes(content)


def test_failure_after_commit_does_not_reprocess_completed_cells(
    spark, data, monkeypatch
):
    original_commit = Job.commit

    def commit_then_fail(job, **changes):
        original_commit(job, **changes)
        raise RuntimeError("stopped on purpose")

    data.add(schemas.REVIEWS, "r", columns_config=[column(0)])
    data.add(schemas.CELLS)
    data.document("d", pages=["Text"])
    path = data.write()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Job, "commit", commit_then_fail)
        stream_review(spark, path, path, model=make_stub_model("first"))

    job = Job(spark, "touch", path, path)
    job.commit(upsert={schemas.DOCUMENTS: job.documents})
    reviewed_df = stream_review(spark, path, path, model=make_stub_model("second"))
    assert [
        json.loads(content)["summary"]
        for (content,) in rows_of(Tables(spark, path).cells, "content")
    ] == ["first"]
    assert rows_of(reviewed_df, "document_id", "answered") == [("d", 1)]


def test_later_batches_skip_permission_and_result_scans_but_respect_revoked_share(
    spark, data, output, tmp_path
):
    def ingest_and_review(document_id, project_id):
        data.document(
            document_id, pages=["Text"], user_id="host", project_id=project_id
        )
        return stream_review(
            spark, data.write(), output, model=make_stub_model("found")
        )

    data.add(schemas.PROFILES, "guest", email="guest@example.com")
    data.add(
        schemas.PROJECTS, "shared", user_id="host", shared_with=["GUEST@example.com"]
    )
    data.add(schemas.PROJECTS, "closed", user_id="host")
    data.add(schemas.REVIEWS, "r", user_id="guest", columns_config=[column(0)])
    for document_id in ("first", "second", "hidden", "loose", "late"):
        data.add(schemas.CELLS, document_id=document_id)
    ingest_and_review("first", "shared")

    with spoilt(
        tmp_path, schemas.PROJECTS, schemas.PROFILES, schemas.REVIEWED_ARRIVALS
    ):
        data.document("hidden", pages=["Text"], user_id="host", project_id="closed")
        data.document("loose", pages=["Text"], user_id="host", project_id=None)
        reviewed_df = ingest_and_review("second", "shared")
    assert rows_of(reviewed_df, "document_id") == [("first",), ("second",)]

    job = Job(spark, "unshare", data.path, output)
    job.commit(upsert={schemas.PROJECTS: job.projects.drop("shared_with")})
    assert rows_of(ingest_and_review("late", "shared"), "document_id") == [
        ("first",),
        ("second",),
    ]
