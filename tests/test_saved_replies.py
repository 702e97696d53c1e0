"""Cached model replies are compacted into tables without data loss or repeated calls. The model is a stub."""

import uuid

import pytest
from pyspark import TaskContext

from clausegrid.operators.common import sieve
from clausegrid.operators.common.parallelism import get_task_count
from clausegrid.operators.models.calls import ModelCalls, NamedModel
from clausegrid.sources.filesystem import Folder
from tests.support.compare import rows_of


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that fetches replies for a range of IDs. Every model call produces a unique reply."""
    calls = ModelCalls(
        NamedModel("dice", lambda prompt: f"{prompt} {uuid.uuid4()}"), str(tmp_path)
    )

    def get_replies(start, end):
        prompts_df = spark.range(start, end).selectExpr("id", "string(id) AS prompt")
        replies = dict(rows_of(calls.with_replies(prompts_df), "id", "reply"))
        assert {row_id: int(reply.split()[0]) for row_id, reply in replies.items()} == {
            n: n for n in range(start, end)
        }
        return replies

    return get_replies


@pytest.mark.parametrize("exact_keys", [sieve.MAX_EXACT_KEYS, 5])
def test_later_runs_do_not_read_per_task_files(ask, tmp_path, monkeypatch, exact_keys):
    monkeypatch.setattr(sieve, "MAX_EXACT_KEYS", exact_keys)
    first_replies = ask(0, 40)
    task_files = list(tmp_path.glob("model-*/*/*/*.parquet"))
    assert (
        len(list(tmp_path.glob("model-*/*.parquet/*.parquet"))) == 1 < len(task_files)
    )
    for path in task_files:
        path.write_bytes(b"damaged for the test")
    second_replies = ask(20, 60)
    assert all(
        second_replies[row_id] == first_replies[row_id] for row_id in range(20, 40)
    )


def test_failure_during_compaction_preserves_replies(spark, ask, tmp_path, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Folder, "create_marker", lambda *_: 1 / 0)
        ask(0, 20)
    saved_df = spark.read.parquet(*map(str, tmp_path.glob("model-*/*/*/*.parquet")))
    assert sorted(ask(0, 20).values()) == sorted(
        reply for (reply,) in rows_of(saved_df, "reply")
    )


def test_short_prompts_are_distributed_across_all_tasks(spark, tmp_path):
    calls = ModelCalls(
        lambda prompt: str(TaskContext.get().partitionId()), str(tmp_path)
    )
    replies_df = calls.with_replies(
        spark.range(40 * get_task_count(spark)).selectExpr("string(id) AS prompt")
    )
    assert replies_df.distinct().count() == get_task_count(spark)
