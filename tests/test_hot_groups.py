"""Tests that splitting hot (skewed) groups does not change results."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clausegrid.operators.common import hot_groups
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.plans.catalog.jobs import move_into_folders
from clausegrid.plans.catalog.queries import folder_paths
from clausegrid.plans.search.queries import filename_families, similar_filenames
from clausegrid.sources.schemas import DOCUMENTS, FOLDERS
from tests.brute_force import search
from tests.brute_force.world import World, group_by_key
from tests.support.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that treats any group of more than three rows as hot."""
    session = spark.newSession()
    session.conf.set(hot_groups.MAX_GROUP_ROWS_SETTING, "3")
    return session


def test_window_functions_handle_split_groups_and_null_keys(splitting):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"cold{n}"]), n, rng.choice([None] * 9 + [n]))
        for n in range(400)
    ]
    df = splitting.createDataFrame(rows, "key string, n int, mark int")
    df = hot_groups.with_row_number(df, "rank", ["key"], [F.desc("n")])
    df = hot_groups.with_running_sum(df, "total", F.col("n"), ["key"], ["n"])
    df = hot_groups.with_forward_fill(df, "latest", F.col("mark"), ["key"], ["n"])

    expected = []
    for group in group_by_key(rows, lambda row: row[0]).values():
        _, numbers, marks = zip(*group)
        forward_filled = accumulate(marks, lambda acc, x: acc if x is None else x)
        expected += zip(
            numbers, range(len(group), 0, -1), accumulate(numbers), forward_filled
        )
    assert_same_rows(rows_of(df, "n", "rank", "total", "latest"), expected)


def test_hot_group_is_ranked_across_multiple_tasks(splitting):
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = hot_groups.with_row_number(
        splitting.range(4000).withColumn("key", F.expr("id * 0")),
        "rank",
        ["key"],
        ["id"],
    )
    task_stats = rows_of(
        ranked.groupBy(F.spark_partition_id()).agg(
            F.count("rank").alias("rows"), F.max("rank")
        )
    )
    splitting.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(task_stats) > 2
    assert max(max_rank for *_, max_rank in task_stats) == 4000


@pytest.mark.parametrize(("left_rows", "right_rows"), [(500, 2000), (100_000, 10)])
def test_join_key_with_a_million_matches_is_split_across_tasks(
    spark, left_rows, right_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left, right = (
        session.range(size).selectExpr("id DIV 1000000 AS key", f"id AS of_{size}")
        for size in (left_rows, right_rows)
    )
    joined = hot_groups.many_to_many_join(left, right, ["key"])
    rows_per_task = [
        count
        for _, count in rows_of(
            joined.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(rows_per_task) == 1_000_000 and max(rows_per_task) <= 500_000


def test_join_to_per_key_aggregates_uses_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    joined = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 20_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_folder_depth_has_no_limit(spark, data):
    for n in range(150):
        data.add(FOLDERS, f"f{n}", name=str(n), parent_folder_id=f"f{(n - 1) % 150}")
    deepest = folder_paths(spark, data.write()).filter("folder_id = 'f149'")
    assert rows_of(deepest, "path", "depth", "ending") == [
        (" / ".join(map(str, range(150))), 150, "loop")
    ]


def test_filename_families_and_similar_pairs_match_brute_force_under_skew(
    splitting, data
):
    rng = random.Random(3)
    for _ in range(120):
        stem = rng.choice(
            ["Master Services Agreement ", "scan", "", "ab" * rng.randrange(6)]
        )
        data.add(
            DOCUMENTS,
            project_id="p",
            filename=stem + "".join(rng.choices("abc12", k=rng.randrange(9))),
        )
    reference_data = World(data.write())
    assert_same_rows(
        rows_of(filename_families(splitting, data.path)),
        search.filename_families(reference_data),
    )
    similar_pairs = similar_filenames(splitting, data.path, threshold=0.5)
    assert_same_rows(
        rows_of(similar_pairs), search.similar_filenames(reference_data, Fraction(1, 2))
    )
