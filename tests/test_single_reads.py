"""Jobs compute each intermediate result once instead of rescanning their source tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from clausegrid.operators.redlines import decisions
from clausegrid.plans.catalog.jobs import cascade_delete
from clausegrid.sources.schemas import (
    DOCUMENT_TEXTS,
    DOCUMENTS,
    EDITS,
    FOLDERS,
    PROJECTS,
    REQUEST_LOG,
    VERSIONS,
)
from clausegrid.sources.scratch import materialize
from clausegrid.sources.tables import Tables
from tests.support.compare import rows_of
from tests.support.word import paragraph, revision, run, build_docx


@pytest.fixture
def plans(monkeypatch):
    """Capture the output path and query plan of each Parquet write."""

    def capture_plan_and_write(writer, path, original_write=DataFrameWriter.parquet):
        df = writer._df
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        captured_plans.append(f"{path}\n{plan}")
        original_write(writer, path)

    captured_plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def count_scans(plans, table, column=""):
    """Count the scans of a table in the query plans, optionally only those that read a given column."""
    read_schemas = re.findall(
        rf"Location: .*/{table.name}\.parquet.*\n(?:.+\n)*?ReadSchema: (.*)",
        "".join(plans),
    )
    return sum(f"{column}:" in schema for schema in read_schemas)


def test_decisions_scan_request_log_and_file_contents_once(spark, data, plans):
    data.document(
        "d",
        build_docx(paragraph(run("is "), revision("ins", 1, run("not ")), run("due"))),
    )
    data.add(EDITS, "e", document_id="d", version_id="d-v1", ins_w_id="1")
    for action, edit_id in (
        ("reject_edit", "e"),
        ("accept_edit", "e"),
        ("accept_edit", None),
    ):
        data.request(action, edit_id)
    data.rows[REQUEST_LOG] *= 2
    tables = Tables(spark, data.write())
    validated_df = materialize(
        decisions.validate_decision_requests(
            tables.request_log, tables.edits, tables.documents, tables.rights
        )
    )
    resolved_df = decisions.apply_decisions_to_versions(
        validated_df.filter("outcome = 'decided'"), tables.documents, tables.files
    )
    assert rows_of(validated_df, "outcome") == [
        ("already_resolved",),
        ("decided",),
        ("denied",),
    ]
    assert rows_of(materialize(resolved_df), "new_text") == [("is due",)]
    assert (
        count_scans(plans, REQUEST_LOG),
        count_scans(plans, VERSIONS, "content"),
    ) == (1, 1)


def test_cascade_delete_computes_unlinked_rows_once(spark, data, output, plans):
    data.add(PROJECTS, "p")
    data.add(FOLDERS, "f")
    for document_id, folder_id in (
        ("twice", "f"),
        ("twice", "f"),
        ("gone", "f"),
        ("elsewhere", "g"),
    ):
        data.add(DOCUMENTS, document_id, folder_id=folder_id)
    data.add(DOCUMENTS, folder_id="f")["document_id"] = None
    data.request("delete_folder", "f")
    data.request("delete_document", "gone")
    cascade_delete(spark, data.write(), output)
    remaining_rows = rows_of(
        Tables(spark, output).documents, "document_id", "folder_id"
    )
    assert remaining_rows == [
        ("elsewhere", "g"),
        ("twice", None),
        ("twice", None),
        (None, "f"),
    ]
    (rewrite_plan,) = [
        plan for plan in plans if f"cascade_delete/{DOCUMENTS.name}" in plan
    ]
    assert count_scans([rewrite_plan], DOCUMENTS) == 2
