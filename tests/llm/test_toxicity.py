"""Test the toxicity classifier against reference implementations and held-out labels. The insults are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clausegrid.llm.queries import read_table, toxicity_scores
from clausegrid.llm.toxicity import classifier
from clausegrid.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from clausegrid.llm.toxicity.kernel import Landmarks, SubsequenceKernel
from clausegrid.llm.toxicity.model import ToxicityModel
from clausegrid.llm.toxicity.sentences import split_sentences
from clausegrid.llm.toxicity.svm import HINGE_SMOOTHING, fit_svm
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int64()})
INSULTS = ("idiot", "moron", "stupid", "worthless")
WORDS = st.lists(st.text("abé😀", min_size=1, max_size=8), min_size=1, max_size=5)


def reference_kernel(kernel, left, right):
    def compute_spectrum(word):
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= kernel.max_gaps:
                weights[padded[i] + padded[j] + padded[k]] += kernel.decay ** (
                    k - i - 2
                )
        return weights

    def dot(a, b):
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    a = compute_spectrum(left)
    b = compute_spectrum(right)
    return (dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))) ** kernel.sharpness


def get_sentences(text):
    return split_sentences(pa.array([text]))[0].to_lists().to_pylist()


def surround_with_prose(word, seed):
    return f"{prose(f'before {seed}', 40)} {word} {prose(f'after {seed}', 40)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(
        spark,
        [
            (n, surround_with_prose("" if n % 3 else INSULTS[n % 4], n))
            for n in range(600)
        ],
    )
    return fit_toxicity_model(
        docs,
        make_df(spark, [(n, int(n % 3 == 0)) for n in range(600)], LABELS_SCHEMA),
        landmarks=64,
    )


@settings(deadline=None)
@given(
    WORDS,
    WORDS,
    st.builds(
        SubsequenceKernel, st.floats(0.1, 1), st.integers(0, 9), st.integers(1, 5)
    ),
)
def test_kernel_matches_brute_force_subsequence_enumeration(words, landmarks, kernel):
    expected = [
        [reference_kernel(kernel, word, landmark) for landmark in landmarks]
        for word in words
    ]
    assert np.concatenate(
        list(Landmarks(kernel, landmarks).similarities(words))
    ) == pytest.approx(np.array(expected))


def test_nystrom_features_reconstruct_kernel_across_multiple_batches():
    landmarks = Landmarks(
        SubsequenceKernel(),
        sorted(set(support.words(prose(0, 1500))))[:600] + ["idiot"] * 2,
    )
    gram_matrix = np.concatenate(list(landmarks.similarities(landmarks.words)))
    features = gram_matrix @ landmarks.nystrom_basis()
    assert np.allclose(np.diag(gram_matrix), 1) and np.allclose(
        features @ features.T, gram_matrix
    )


def test_svm_loss_reaches_grid_search_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 1))
    labels = np.sign(features[:, 0] + rng.normal(0.5, 0.5, 60)).astype(int)

    def objective(weight, bias):
        slacks = np.maximum(
            1 + HINGE_SMOOTHING - labels * (weight * features[:, 0] + bias), 0
        )
        hinge = [
            (
                slack - HINGE_SMOOTHING
                if slack > 2 * HINGE_SMOOTHING
                else slack**2 / 4 / HINGE_SMOOTHING
            )
            for slack in slacks
        ]
        return (weight**2 + bias**2) / 2 + 2 * sum(hinge)

    (weight,), bias = fit_svm(features, labels, cost=2)
    grid = product(np.arange(0, 4, 0.05), repeat=2)
    assert objective(weight, bias) <= 1.001 * min(objective(*point) for point in grid)


def test_split_sentences_normalizes_punctuation_and_spacing_without_truncation():
    assert get_sentences("You I.d.i-o*t! m o r o n. -- É x\ny ok") == [
        ["you", "idiot"],
        ["moron"],
        ["éx"],
        ["y", "ok"],
    ]
    assert list(map(len, get_sentences("word " * 70))) == [32, 32, 6]
    long_word = "".join(map(chr, range(0x4E00, 0x4E00 + 40)))
    assert get_sentences(f"so {long_word}") == [
        ["so", long_word[:24], long_word[12:36], long_word[24:]]
    ]
    assert split_sentences(pa.array(["", "a", "b", "...", "One. Two."]))[
        1
    ].tolist() == [0, 0, 1, 2, 2, 4]


def test_scores_match_kernel_expansion_after_json_round_trip(spark, model):
    def compute_margin(sentence):
        terms = product(sentence, zip(model.landmarks, model.weights))
        values = (
            weight * reference_kernel(model.kernel, word, landmark)
            for word, (landmark, weight) in terms
        )
        return model.bias + sum(values)

    docs = make_df(
        spark,
        [(1, surround_with_prose("moron", "a")), (2, surround_with_prose("", "b"))],
    )
    for row in collect_records(
        score_toxicity(docs, ToxicityModel.from_json(model.to_json()))
    ):
        worst_sentence = max(get_sentences(row["text"]), key=compute_margin)
        assert row["worst_sentence"] == " ".join(worst_sentence)
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.slope * compute_margin(worst_sentence)))
        )


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    rng = random.Random(0)
    texts = {"clean": [""] * 200, "spread": [], "inserted": []}
    for insult in INSULTS:
        texts["spread"] += [
            sep.join(insult) for sep in ("", " ", ".", ". ", "-", " * ", "\u200b")
        ] + [insult.upper()]
        texts["inserted"] += [
            insult[:i] + rng.choice("xq1ß") + insult[i:]
            for i in range(1, len(insult) + 1)
        ]
    rows = [
        (0, surround_with_prose(word, (kind, n)), kind)
        for kind, words in texts.items()
        for n, word in enumerate(words)
    ]
    flag_rates = dict(
        score_toxicity(make_df(spark, rows), model)
        .groupBy("lang")
        .avg("predicted")
        .collect()
    )
    assert (
        flag_rates["clean"] == 0
        and flag_rates["spread"] >= 0.95
        and flag_rates["inserted"] >= 0.9
    )


def test_held_out_recall_and_false_positive_rate(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labelled_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    flag_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.03


def test_report_has_no_held_out_label_leakage(spark, corpus_dir, table, tmp_path):
    results = {
        row["doc_id"]: row
        for row in collect_records(toxicity_scores(spark, corpus_dir))
    }
    assert results.keys() == {row["doc_id"] for row in table("documents")}
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)

    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flip_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    labels.selectExpr("doc_id", flip_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for row in collect_records(toxicity_scores(spark, str(tmp_path))):
        assert row["score"] == pytest.approx(results[row["doc_id"]]["score"])


def test_training_sample_size_is_bounded(spark):
    docs = make_df(spark, [(n % 300, prose(n, 10)) for n in range(900)])
    labels = make_df(spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    assert classifier._sample_training_texts(docs, labels, 20, 0).count() == 20


def test_detects_insult_after_large_text_or_very_long_word(spark, model):
    filler = f"{prose(0, 1000)}\n" * 1500
    blob = random.Random(0).randbytes(200_000).hex()
    docs = make_df(
        spark, enumerate([filler, f"{filler} you idiot", blob, f"{blob} moron"])
    )
    assert dict(
        score_toxicity(docs, model).select("doc_id", "predicted").collect()
    ) == {0: 0, 1: 1, 2: 0, 3: 1}


def test_edge_case_rows(spark):
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()),
        "score",
        "toxic",
        "sign",
        "_scored",
    )
    labels = [
        (1, 1),
        (2, 0),
        (6, 0),
        (7, 0),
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
        score_toxicity(
            docs, fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
        )
    )
    support.assert_conflicting_columns_preserved(results)
    scores = {row["text"] or "": row["score"] for row in results}
    assert len(results) == len(support.make_edge_case_documents())
    assert all(
        row["score"] == pytest.approx(scores[row["text"] or ""]) for row in results
    )
    assert (
        scores[""] == 0
        and scores[prose("long", 30_000)] < scores[prose("twice", 80)] <= 1
    )


def test_empty_tables_and_single_class_labels(spark):
    for rows in ([], [(1, "text")]):
        model = fit_toxicity_model(
            make_df(spark, rows), make_df(spark, [(1, 1)] * len(rows), LABELS_SCHEMA)
        )
        assert [
            row["predicted"]
            for row in collect_records(score_toxicity(make_df(spark, rows), model))
        ] == [0] * len(rows)
