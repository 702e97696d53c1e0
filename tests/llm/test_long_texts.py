"""Test operators on a synthetic document larger than any chunk (over 8 MiB), with the content to detect at the end."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from clausegrid.llm import queries
from clausegrid.llm.divergence.terms import count_terms
from clausegrid.llm.quality.additive_model import AdditiveModel, Term
from clausegrid.llm.quality.classifier import FEATURES, score_quality
from clausegrid.llm.scoring.documents import score_documents
from clausegrid.llm.toxicity.classifier import score_toxicity
from clausegrid.llm.toxicity.model import ToxicityModel
from tests.llm.support import ascii_lower, make_df, prose, collect_records, words

PASSAGE = prose("planted", 60)
BODY = f"{prose('body', 1_550_000)}\nSPDX-License-Identifier: MIT\n7"
LONG_TEXT = f"{BODY} {PASSAGE}"
LONG_TEXT_WORD_COUNT = len(words(LONG_TEXT))
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    assert len(BODY) > 8 << 20
    path = tmp_path_factory.mktemp("long")
    tables = {
        "documents": {
            "doc_id": [1, 2],
            "text": [LONG_TEXT, PASSAGE],
            "lang": ["en", "en"],
            "source": ["books", "web"],
        },
        "benchmark": {"item_id": [9], "text": [PASSAGE]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def get_long_text_row(df):
    [row] = [row for row in collect_records(df.drop("text")) if row["doc_id"] == 1]
    return row


def test_detects_license_tag(spark, folder):
    assert get_long_text_row(queries.license_report(spark, folder))["licenses"] == [
        "MIT"
    ]


def test_detects_benchmark_contamination(spark, folder):
    row = get_long_text_row(queries.contamination_report(spark, folder))
    assert (row["item_ids"], row["containment"]) == ([9], 1)


def test_removes_repeated_passage(spark, folder):
    row = get_long_text_row(queries.repeated_passage_report(spark, folder))
    assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (
        LONG_TEXT_WORD_COUNT,
        60,
        digest(" ".join(words(BODY))),
    )


def test_simhash_fingerprint_includes_all_shingles(spark, folder):
    tokens = words(ascii_lower(LONG_TEXT))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in zip(tokens, tokens[1:], tokens[2:])
        ],
        "u8",
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )
    assert (
        get_long_text_row(queries.near_duplicate_report(spark, folder))["fingerprint"]
        == f"{expected:016x}"
    )


def test_quality_score_reflects_single_digit(spark, folder):
    digit_term = Term(
        (FEATURES.index("digits"),), [np.array([0.0])], np.array([-5.0, 5.0])
    )
    docs = queries.read_table(spark, folder, "documents")
    results = collect_records(
        score_quality(docs, AdditiveModel(0.0, [digit_term])).select(
            "doc_id", "predicted"
        )
    )
    assert {row["doc_id"]: row["predicted"] for row in results} == {1: 1, 2: 0}


def test_chat_formatting_preserves_long_response(spark):
    response = f"{LONG_TEXT} </s>"
    turns_df = make_df(
        spark, [(1, 0, "user", "Go on."), (1, 1, "assistant", response)], TURNS_SCHEMA
    )
    [row] = collect_records(queries.audit_formatting(turns_df))
    assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
        2,
        len(response),
        digest(response),
    )


def test_quality_rules_count_all_words(spark, folder):
    row = get_long_text_row(queries.quality_rule_report(spark, folder))
    assert (row["n_words"], row["word_chars"], row["base_failed"]) == (
        LONG_TEXT_WORD_COUNT,
        sum(map(len, words(LONG_TEXT))),
        False,
    )


def test_language_models_score_all_tokens(spark, folder):
    doc_counts = Counter([*words(ascii_lower(LONG_TEXT)), None])
    corpus_counts = doc_counts + Counter([*words(PASSAGE), None])
    denominator = corpus_counts.total() + len(corpus_counts) + 1
    probs = {token: (count + 1) / denominator for token, count in corpus_counts.items()}
    docs = queries.read_table(spark, folder, "documents")
    row = get_long_text_row(
        score_documents(docs, depth=1, baseline=True, max_broadcast_keys=100)
    )
    assert (row["n_tokens"], row["n_bytes"]) == (
        LONG_TEXT_WORD_COUNT + 1,
        len(LONG_TEXT) + 2,
    )
    assert row["base_score"] == pytest.approx(
        sum(n * np.log10(probs[token]) for token, n in doc_counts.items()), rel=1e-9
    )


def test_data_mix_upsamples_long_text_to_target(spark, folder):
    row = get_long_text_row(queries.mix_usage(spark, folder))
    assert (
        row["size"]
        == LONG_TEXT_WORD_COUNT
        < row["taken"]
        == pytest.approx(row["target"], abs=0.5)
    )


def test_source_audit_counts_all_terms(spark, folder):
    docs = queries.read_table(spark, folder, "documents").select(
        "lang", "source", "text"
    )
    term_counts = collect_records(
        count_terms(docs, min_documents=1).filter("source = 'books'")
    )
    assert {row["term"]: row["count"] for row in term_counts} == Counter(
        re.findall("[a-z]+", ascii_lower(LONG_TEXT))
    )


def test_detects_toxic_sentence(spark, folder):
    docs = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text || '. You i.d.i.o.t' AS text"
    )
    row = get_long_text_row(
        score_toxicity(docs, ToxicityModel(landmarks=["idiot"], weights=[2.0]))
    )
    assert (row["predicted"], row["worst_sentence"]) == (1, "you idiot")
