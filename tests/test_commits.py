"""Tests for table locations, commits and file storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from clausegrid.plans.catalog.jobs import cascade_delete, snapshot_tables
from clausegrid.sources import job as job_module
from clausegrid.sources.files import safe_path
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import FOLDERS, PROJECTS, VERSIONS, WORD_RUNS
from clausegrid.sources.scratch import (
    materialize,
    materialize_concurrently,
    scratch_scope,
)
from clausegrid.sources.tables import Location, Tables
from tests.support.compare import rows_of


@pytest.fixture
def projects(data):
    data.add(PROJECTS, "a", name="first")
    data.add(PROJECTS, "b", name="second")
    return data.write()


def rename(spark, input_dir, output_dir, **names):
    changes = spark.createDataFrame(
        list(names.items()), "project_id string, name string"
    )
    return Job(spark, "rename", input_dir, output_dir).commit(
        upsert={PROJECTS: changes}
    )


def get_project_names(tables):
    return dict(rows_of(tables.projects, "project_id", "name"))


def test_first_commit_writes_full_table_and_later_commits_write_deltas(
    spark, projects, output
):
    rename(spark, projects, output, a="one", c="new")
    rename(spark, projects, output, a="two")
    rename(spark, projects, output, a="three")
    assert get_project_names(Tables(spark, output)) == {
        "a": "three",
        "b": "second",
        "c": "new",
    }
    assert [
        spark.read.parquet(layer).count()
        for layer in Location(spark, output).layers(PROJECTS)
    ] == [3, 1, 1]
    assert get_project_names(Tables(spark, projects)) == {"a": "first", "b": "second"}


def test_insert_skips_existing_keys_and_inserted_rows_can_be_updated(spark, projects):
    df = spark.createDataFrame(
        [("a", "ignored"), ("c", "new"), ("d", "new")], "project_id string, name string"
    )
    inserted = Job(spark, "insert", projects, projects).commit(insert={PROJECTS: df})
    assert get_project_names(inserted) == {
        "a": "first",
        "b": "second",
        "c": "new",
        "d": "new",
    }
    renamed = rename(spark, projects, projects, c="renamed")
    assert rows_of(renamed.projects, "name") == [
        ("first",),
        ("new",),
        ("renamed",),
        ("second",),
    ]


def test_change_layers_are_compacted_without_rewriting_base_table(
    spark, projects, monkeypatch
):
    monkeypatch.setattr(job_module, "MAX_CHANGE_LAYERS", 2)
    expected = {"a": "first", "b": "second"}
    layer_counts = []
    for change in ({"a": "one"}, {"c": "two"}, {"a": "three"}, {"c": "four"}):
        expected |= change
        assert (
            get_project_names(rename(spark, projects, projects, **change)) == expected
        )
        base_layer, *change_layers = Location(spark, projects).layers(PROJECTS)
        layer_counts.append(len(change_layers))
    assert layer_counts == [1, 2, 1, 2] and "commits" not in base_layer


def test_deleted_key_is_absent_until_reinserted(spark, projects):
    df = spark.createDataFrame([("a", "back")], "project_id string, name string")
    assert get_project_names(
        Job(spark, "remove", projects, projects).commit(remove={PROJECTS: df})
    ) == {"b": "second"}
    assert get_project_names(
        Job(spark, "insert", projects, projects).commit(insert={PROJECTS: df})
    ) == {
        "a": "back",
        "b": "second",
    }


def test_files_are_written_only_after_commit_and_next_job_recovers_pending_writes(
    spark, data, output, monkeypatch
):
    version = spark.sql(
        "SELECT 'v' AS version_id, 'a.docx' AS storage_path, binary('new') AS content"
    )
    failing = spark.sql("SELECT string(raise_error('stopped')) AS folder_id")
    path = Path(output, "files", "a.docx")
    with pytest.raises(PySparkException, match="stopped"):
        Job(spark, "failing", data.write(), output).commit(
            upsert={VERSIONS: version, FOLDERS: failing}, files=version
        )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(job_module, "write_files", lambda *_: 1 / 0)
        Job(spark, "interrupted", data.path, output).commit(
            upsert={VERSIONS: version}, files=version
        )
    assert not path.exists()
    Job(spark, "next", data.path, output)
    assert path.read_bytes() == b"new"


def test_failed_commit_leaves_tables_unchanged_and_next_commit_succeeds(
    spark, projects, output
):
    job = Job(spark, "failing", projects, output)
    failing = spark.range(1).selectExpr("string(raise_error('stopped')) AS folder_id")
    with pytest.raises(PySparkException, match="stopped"):
        job.commit(replace={PROJECTS: job.projects.limit(0), FOLDERS: failing})
    assert not Tables(spark, output).has(PROJECTS)
    assert get_project_names(rename(spark, projects, output, a="one")) == {
        "a": "one",
        "b": "second",
    }


def test_commit_fails_after_a_concurrent_commit(spark, projects, output):
    stale_job = Job(spark, "slow", projects, output)
    rename(spark, projects, output, a="one")
    with pytest.raises(RuntimeError, match="Another job committed"):
        stale_job.commit(replace={PROJECTS: stale_job.projects})
    assert get_project_names(Tables(spark, output))["a"] == "one"


def test_snapshot_is_readable_as_a_table_location(spark, projects, output, tmp_path):
    rename(spark, projects, output, a="one")
    counts = dict(
        rows_of(
            snapshot_tables(spark, projects, output, folder=str(tmp_path / "snapshot"))
        )
    )
    assert counts["projects"] == 2
    assert get_project_names(Tables(spark, str(tmp_path / "snapshot"))) == {
        "a": "one",
        "b": "second",
    }


def test_missing_table_error_includes_table_name(spark, projects):
    with pytest.raises(FileNotFoundError, match="word_runs"):
        Tables(spark, projects).read(WORD_RUNS)


def test_file_storage_prevents_path_traversal(spark, projects, tmp_path):
    output = tmp_path / "with space é"
    keys = ["a/b.pdf", "../up.pdf", "/root.pdf", "a//b.pdf", "x" * 300, "é ?.gz"]
    files = spark.createDataFrame(
        [(key, key.encode()) for key in keys], "storage_path string, content binary"
    )
    Job(spark, "files", projects, str(output)).commit(
        files=files.selectExpr("*", "storage_path AS version_id")
    )
    for key in keys:
        path = (output / "files" / safe_path(key)).resolve()
        assert path.is_relative_to(output / "files")
        assert path.read_bytes() == key.encode()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file://")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    dfs = [materialize(spark.range(1))]
    with scratch_scope(spark):
        dfs += materialize_concurrently(spark.range(1), spark.range(2))
    dfs.append(materialize(spark.range(1)))
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs
    ] == [True, False, False, True]
