"""Test substring deduplication against brute-force n-gram counts."""

import hashlib
import random
from collections import Counter
from importlib import resources

import duckdb
import pytest
from pyspark import TaskContext

from clausegrid.llm import substrings
from clausegrid.llm.queries import repeated_passage_report
from clausegrid.llm.substrings import drop_repeated_passages, remove_repeated_passages
from clausegrid.operators.common.parallelism import get_task_count
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records, words


def retained_words_by_text(texts, window):
    """Map each text to the words that remain after removing all repeated n-grams of length `window`."""

    def get_ngrams(text):
        return list(zip(*(words(text)[i:] for i in range(window))))

    counts = Counter(ngram for text in texts for ngram in get_ngrams(text))
    retained = {}
    for text in texts:
        removed = {
            start + i
            for start, ngram in enumerate(get_ngrams(text))
            if counts[ngram] > 1
            for i in range(window)
        }
        retained[text] = [
            word for index, word in enumerate(words(text)) if index not in removed
        ]
    return retained


def assert_exact_span_removal(results, texts, window):
    expected = retained_words_by_text(texts, window)
    assert Counter(row["before"] for row in results) == Counter(texts)
    for row in results:
        original_words = words(row["before"])
        removed = {
            index
            for span in row["removed_spans"]
            for index in range(span["start"], span["end"])
        }
        assert (
            words(row["text"])
            == expected[row["before"]]
            == [w for index, w in enumerate(original_words) if index not in removed]
        )
        assert (row["n_words"], row["n_removed"]) == (len(original_words), len(removed))
        assert removed or row["text"] == row["before"]


def test_report_matches_brute_force_and_reference_sql(spark, corpus_dir, table):
    documents = table("documents")
    retained_by_text = retained_words_by_text([row["text"] for row in documents], 35)
    expected = [
        (
            row["doc_id"],
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for row in documents
        for n_words, retained in [
            (len(words(row["text"])), retained_by_text[row["text"]])
        ]
    ]
    assert any(row[2] for row in expected)
    assert sorted(
        map(tuple, repeated_passage_report(spark, corpus_dir).collect())
    ) == sorted(expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        statement = (
            resources.files("clausegrid.llm")
            .joinpath("repeated_passage_report.sql")
            .read_text()
        )
        assert sorted(connection.sql(statement).fetchall()) == sorted(expected)


@pytest.mark.parametrize(("window", "first_length"), [(1, 9), (8, 1), (11, 3)])
def test_removes_dense_repeats_across_window_sizes(spark, window, first_length):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\t ", "b "], k=rng.randrange(40)))
        for _ in range(60)
    ] + ["lone"]
    docs = make_df(spark, enumerate(texts)).selectExpr("*", "text AS before")
    assert_exact_span_removal(
        collect_records(remove_repeated_passages(docs, window, first_length)),
        texts,
        window,
    )


def test_task_count_exceeds_session_default_with_many_buckets(spark, monkeypatch):
    default_task_count = get_task_count(spark)
    keep_repeated = substrings._keep_repeated
    extra_task_calls = spark.sparkContext.accumulator(0)

    def spy_keep_repeated(bucket):
        extra_task_calls.add(int(TaskContext.get().partitionId() >= default_task_count))
        return keep_repeated(bucket)

    texts = [f"{prose(n, 200)} {prose(f'shared {n % 7}', 30)}" for n in range(12)]
    monkeypatch.setattr(
        substrings, "_BUCKET_BYTES", sum(map(len, texts)) // (5 * default_task_count)
    )
    monkeypatch.setattr(substrings, "_keep_repeated", spy_keep_repeated)
    docs = make_df(spark, enumerate(texts)).selectExpr("*", "text AS before")
    assert_exact_span_removal(
        collect_records(remove_repeated_passages(docs, window=18)), texts, 18
    )
    assert extra_task_calls.value > 0


def test_edge_case_rows_and_passage_shared_by_most_documents(spark):
    shared = prose("shared", 35)
    too_short = prose("almost", 34)
    rows = support.make_edge_case_documents() + [
        (100 + n, f"{prose(n, 10)} u{n} {shared} v{n} {too_short} w{n}")
        for n in range(60)
    ]
    docs = support.with_conflicting_columns(make_df(spark, rows), "n_words").selectExpr(
        "*", "text AS before"
    )
    results = collect_records(remove_repeated_passages(docs))
    assert_exact_span_removal(results, [row[1] for row in rows], 35)
    support.assert_conflicting_columns_preserved(results)
    assert Counter(row["n_removed"] for row in results) == {0: 12, 80: 2, 35: 60}


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "Title\n\nx y z\n  rest\tof it\n"),
        (2, " x y z "),
        (3, "head \n x y z\n"),
        (4, None),
        (5, " "),
    ]
    deduped_df = drop_repeated_passages(make_df(spark, rows), window=3)
    assert deduped_df.columns == support.DOCUMENTS_SCHEMA.names
    assert {row["doc_id"]: row["text"] for row in collect_records(deduped_df)} == {
        1: "Title\n\nrest\tof it\n",
        3: "head",
        4: None,
        5: " ",
    }


def test_empty_table(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []
