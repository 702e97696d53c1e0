"""Test the corpus pipeline on injected bad documents and edge-case rows."""

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clausegrid.llm.common import frames
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records, words

ITEM = prose("benchmark item", 20)
PASSAGE = prose("shared passage", 60)


@pytest.fixture
def input_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_removes_injected_content_and_mixes_clean_documents(spark, input_dir):
    clean = {n: prose(n, 200 + 5 * n) for n in range(60)} | {60: prose("copied", 3000)}
    unique_texts = {70: prose("first host", 150), 71: prose("second host", 150)}
    injected = {
        61: clean[60].upper(),
        62: clean[60] + " extra",
        63: "too short",
        64: " | ".join(words(prose("menu", 300))),
        65: f"{prose('before', 400)} {ITEM} {prose('after', 400)}",
        70: f"{unique_texts[70]} {PASSAGE}",
        71: f"{PASSAGE} {unique_texts[71]}",
    }
    docs = make_df(
        spark,
        [(doc_id, text, "en", "only") for doc_id, text in (clean | injected).items()],
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )

    blocks = collect_records(
        corpus_pipeline.run(spark, input_dir).orderBy("epoch", "block")
    )
    recovered = {}
    for block in (block for block in blocks if block["epoch"] == 0):
        for doc_id, start, end in zip(
            block["doc_ids"], block["doc_starts"], [*block["doc_starts"][1:], None]
        ):
            recovered.setdefault(doc_id, []).extend(words(block["text"])[start:end])
    assert recovered == {
        doc_id: words(text) for doc_id, text in (clean | unique_texts).items()
    }
    assert sum(block["n_words"] for block in blocks) == pytest.approx(
        1.5 * sum(map(len, recovered.values())), abs=0.5
    )


def test_drops_contaminated_document_after_dedup_removes_part_of_benchmark_item(
    spark, input_dir
):
    item = prose("long item", 100)
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), f"{input_dir}/benchmark.parquet"
    )
    docs = make_df(
        spark,
        [
            (1, f"{prose(1, 200)} {item}"),
            (2, f"{prose(2, 200)} {' '.join(words(item)[:36])}"),
        ],
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    deduped_df = corpus_pipeline.substring_dedup(spark, docs, input_dir)
    decontaminated_df = corpus_pipeline.benchmark_decontamination(
        spark, deduped_df, input_dir
    )
    assert decontaminated_df.select("doc_id", "text").collect() == [(2, prose(2, 200))]


def test_no_stage_materializes_text_when_string_ids_are_unique(
    spark, input_dir, monkeypatch
):
    def spy_write_table(df, path, write=frames.write_table):
        written_columns.append(set(df.columns))
        return write(df, path)

    texts = {
        f"https://example.com/{n}": f"{prose(n % 3, 90)} {PASSAGE}"
        for n in (10, 9, 8, 7, 6, 5)
    }
    docs = pa.table(
        {"doc_id": [*texts], "text": [*texts.values()], "source": ["web"] * 6}
    )
    written_columns = []
    pq.write_table(docs, f"{input_dir}/documents.parquet")
    monkeypatch.setattr(frames, "write_table", spy_write_table)
    mixed_ids = {
        doc_id
        for block in collect_records(corpus_pipeline.run(spark, input_dir))
        for doc_id in block["doc_ids"]
    }
    assert mixed_ids == {f"https://example.com/{n}" for n in (10, 5, 6)}
    assert written_columns and not any(
        columns >= {"doc_id", "text"} for columns in written_columns
    )


def test_substring_dedup_recomputes_n_chars(spark, input_dir):
    docs = make_df(spark, [(1, f"é {PASSAGE}"), (2, PASSAGE)]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    deduped_df = corpus_pipeline.substring_dedup(spark, docs, input_dir)
    assert deduped_df.dtypes == docs.dtypes and [
        tuple(row) for row in deduped_df.collect()
    ] == [(1, "é", None, None, 1)]


@pytest.mark.parametrize(
    ("stage", "survivors"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (7, 10, 12, 14))),
)
def test_filtering_stages_preserve_schema_on_edge_case_rows(
    spark, input_dir, stage, survivors
):
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()),
        "kept",
        "n_words",
        "fingerprint",
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    filtered_df = stage(spark, docs, input_dir)
    results = collect_records(filtered_df)
    support.assert_conflicting_columns_preserved(results)
    assert filtered_df.dtypes == docs.dtypes and len(results) == survivors


def test_all_stages_tolerate_invalid_utf8(spark, input_dir):
    # The text is corrupted on purpose for the test.
    docs = make_df(spark, [(1, prose(1, 80))]).withColumn(
        "text", F.expr("text || string(x'20FFC320E2')")
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    assert [
        stage(spark, docs, input_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    ] == [False] * 5


def test_mix_sources_handles_edge_case_rows(spark, input_dir):
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()), "block", "words"
    )
    total_words = sum(
        block["n_words"]
        for block in collect_records(
            corpus_pipeline.mix_sources(spark, docs, input_dir)
        )
    )
    assert total_words == pytest.approx(
        1.5 * sum(len(words(row[1])) for row in support.make_edge_case_documents()),
        abs=1.5,
    )


def test_empty_table(spark, input_dir):
    make_df(spark, []).write.parquet(f"{input_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, input_dir).collect() == []


def test_cli_writes_shards_without_package_installed_on_workers(input_dir, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": [prose(1, 100)], "source": ["web"]}),
        tmp_path / "documents.parquet",
    )
    submit_args = f"--master local[2] --conf spark.sql.shuffle.partitions=2 --conf spark.checkpoint.dir={tmp_path}/scratch"
    environment = {
        **os.environ,
        "PYTHONPATH": "",
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
    }
    subprocess.run(
        [sys.executable, corpus_pipeline.__file__, input_dir, "mix"],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert (
        sum(pq.read_table(tmp_path / "mix" / "shard=0")["n_words"].to_pylist()) == 150
    )
