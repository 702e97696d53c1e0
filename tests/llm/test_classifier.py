"""Test the quality classifier, including its accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa

from clausegrid.llm.quality import additive_model
from clausegrid.llm.quality.classifier import (
    FEATURES,
    explain_quality,
    fit_quality_model,
    score_quality,
)
from clausegrid.llm.queries import quality_scores, read_table
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int64()})


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, table, tmp_path):
    results = {
        row["doc_id"]: row for row in collect_records(quality_scores(spark, corpus_dir))
    }
    assert results.keys() == {row["doc_id"] for row in table("documents")}
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for quality in (0, 1):
        labelled = [
            results[row["doc_id"]]
            for row in table("labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in labelled if row["held_out"]]
            )
            >= 0.9
        )

    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    labels.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row["doc_id"]: row
        for row in collect_records(quality_scores(spark, str(tmp_path)))
    } == results


def test_learns_xor_only_with_interaction_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    baseline_model, interaction_model = (
        additive_model.fit(features[:4000], labels[:4000], pairs) for pairs in (0, 1)
    )
    baseline_accuracy, interaction_accuracy = (
        np.mean((m.log_odds(features[4000:]) > 0) == labels[4000:])
        for m in (baseline_model, interaction_model)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert baseline_accuracy < 0.6 and interaction_accuracy > 0.95


def test_fit_respects_max_training_rows(spark):
    docs = make_df(spark, [(n, prose(n, 30)) for n in range(400)])
    model = fit_quality_model(
        docs,
        make_df(spark, [(n, 1) for n in range(400)], LABELS_SCHEMA),
        max_training_rows=20,
    )
    assert np.isclose(model.intercept, np.log(20.5 / 0.5))


def test_deserialized_model_preserves_scores_and_contributions_sum_to_log_odds(spark):
    docs = make_df(
        spark,
        [(n, prose(n, 60) if n % 2 else prose(n, 60).upper()) for n in range(200)]
        + [(None, None)],
    )
    fitted = fit_quality_model(
        docs, make_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA), pairs=2
    )
    restored = additive_model.AdditiveModel.from_json(fitted.to_json())
    scored_df = score_quality(
        score_quality(docs, fitted).withColumnRenamed("score", "original"), restored
    )
    for row in collect_records(explain_quality(scored_df, restored)):
        contributions = dict(row["contributions"])
        assert (
            len(contributions) == len(FEATURES) + 2 and row["score"] == row["original"]
        )
        assert np.isclose(
            row["score"],
            1 / (1 + np.exp(-restored.intercept - sum(contributions.values()))),
        )
        assert (
            row["predicted"] or min(contributions, key=contributions.get) == "capitals"
        )


def test_edge_case_rows(spark):
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()), "score", "quality", "target"
    )
    labels = [
        (1, 0),
        (2, 0),
        (7, 1),
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    results = collect_records(
        score_quality(
            docs, fit_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
        )
    )
    support.assert_conflicting_columns_preserved(results)
    scores = {row["text"] or "": row["score"] for row in results}
    assert len(results) == len(support.make_edge_case_documents())
    assert all(0 < row["score"] == scores[row["text"] or ""] < 1 for row in results)
    assert scores[""] < scores[prose("twice", 80)]


def test_empty_tables(spark):
    model = fit_quality_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(make_df(spark, []), model).collect() == []
    [row] = collect_records(
        explain_quality(score_quality(make_df(spark, [(1, "text")]), model), model)
    )
    assert (row["score"], row["predicted"], row["contributions"]) == (0.5, 1, [])
