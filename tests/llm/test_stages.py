"""Test which stages are recomputed when a pipeline restarts."""

from functools import partial

import pytest

from clausegrid.llm.common.frames import save
from clausegrid.llm.common.stages import StageStore
from clausegrid.sources.filesystem import Folder

STAGE_NAMES = ("first", "second", "third")


@pytest.fixture
def chain(spark, tmp_path):
    """Provide a runner for three stages that each increment `id`. It returns the computed stage names and sorted IDs."""
    spark.range(3).write.parquet(str(tmp_path / "input"))

    def run(failing_stage=None):
        df, computed_stages = spark.read.parquet(str(tmp_path / "input")), []

        def add_one(name, input_df):
            computed_stages.append(name)
            return input_df.selectExpr(
                f"IF({name == failing_stage} AND id > 1, raise_error('lost'), id + 1) AS id"
            )

        store = StageStore(spark, str(tmp_path / "work"), df)
        for name in STAGE_NAMES:
            df = store.next_result(name, partial(add_one, name, df))
        return tuple(computed_stages), sorted(row["id"] for row in df.collect())

    return run


def test_restart_resumes_from_failed_stage(chain):
    with pytest.raises(Exception, match="lost"):
        chain(failing_stage="second")
    assert chain() == (STAGE_NAMES[1:], [3, 4, 5])
    assert chain() == ((), [3, 4, 5])


def test_new_input_recomputes_all_stages(spark, chain, tmp_path):
    chain()
    spark.range(10, 11).write.mode("append").parquet(str(tmp_path / "input"))
    assert chain() == (STAGE_NAMES, [3, 4, 5, 13])


def test_recomputed_stage_invalidates_downstream_results(chain, tmp_path):
    chain()
    [marker] = tmp_path.glob("work/second/*/_FINISHED")
    marker.unlink()
    assert chain() == (STAGE_NAMES[1:], [3, 4, 5])


def test_scratch_tables_are_deleted_when_stage_completes(spark, tmp_path):
    scratch_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    paths_before = scratch_dir.find("*")
    result = StageStore(spark, str(tmp_path)).next_result(
        "only", lambda: save(spark.range(5))
    )
    assert (result.count(), scratch_dir.find("*")) == (5, paths_before)
