"""Filtering by a key set too large to broadcast gives exact results and shuffles few rows."""

import pytest

from clausegrid.operators.common import sieve
from clausegrid.operators.common.sieve import KeyPrefilter
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import FILE_CONTENTS, VERSIONS
from tests.support.compare import rows_of


@pytest.fixture
def unassisted(spark, monkeypatch):
    """Return a session with key set broadcasting and automatic broadcast joins disabled."""
    monkeypatch.setattr(sieve, "MAX_EXACT_KEYS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(sieve.MAX_WORDS, 200), (3, 20_000)]
)
def test_no_false_negatives_and_exact_anti_join_even_when_saturated(
    unassisted, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = unassisted.range(20_000).selectExpr(
        "id", "IF(id > 0, 'file ' || id, NULL) AS key"
    )
    keys_df = df.filter("id % 10 = 0")
    prefilter = KeyPrefilter(keys_df.union(keys_df.filter("id < 100")), "key")
    matching_ids = set(range(10, 20_000, 10))

    candidates_df = prefilter.candidates(df)
    candidate_ids = {row_id for (row_id,) in rows_of(candidates_df, "id")}
    assert (
        matching_ids <= candidate_ids
        and len(candidate_ids - matching_ids) <= most_strays
    )
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(rows_of(prefilter.without(df), "id")) == [
        (n,) for n in range(20_000) if n not in matching_ids
    ]


def test_empty_key_set_removes_no_rows(unassisted):
    df = unassisted.range(3)
    prefilter = KeyPrefilter(unassisted.range(0), "id")
    assert (prefilter.candidates(df).count(), prefilter.without(df).count()) == (0, 3)


def test_bulk_file_deletion_and_lookup_work_without_broadcast(unassisted, data, output):
    for number in range(60):
        data.document(str(number), b"file %d" % number)
    job = Job(unassisted, "delete", data.write(), output)
    tables = job.commit(
        remove={VERSIONS: job.versions.filter("int(document_id) % 3 = 0")}
    )
    remaining_ids = [n for n in range(60) if n % 3]
    assert sorted(rows_of(tables.read(FILE_CONTENTS), "content")) == sorted(
        (b"file %d" % n,) for n in remaining_ids
    )

    files_df = tables.files.of(
        job.versions.filter("int(document_id) < 30").select("version_id"), "content"
    )
    expected = [
        (f"{number}-v1", b"file %d" % number) for number in remaining_ids if number < 30
    ]
    assert sorted(rows_of(files_df, "version_id", "content")) == sorted(expected)
