"""Test quality rules against pure-Python reference implementations and the tokenizer libraries."""

import base64
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from clausegrid.llm.common.words import Words
from clausegrid.llm.quality.fertility import (
    MEASURES,
    FertilityMeter,
    detect_dominant_scripts,
    read_vocabulary,
)
from clausegrid.llm.quality.rules import (
    COUNT_COLUMNS,
    DEFAULT_VOCABULARIES,
    apply_quality_rules,
    drop_low_quality,
    fit_bands,
)
from clausegrid.llm.queries import quality_rule_report
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records, words


def assert_base_counts(row, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    expected = [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    ]
    assert [row[name] for name in COUNT_COLUMNS] == expected
    assert row["base_failed"] == (
        len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    )
    assert not (row["base_failed"] and row["kept"])


def test_report_has_exact_counts_and_filters_low_quality_documents(
    spark, corpus_dir, table
):
    results = {
        row["doc_id"]: row
        for row in collect_records(quality_rule_report(spark, corpus_dir))
    }
    for document in table("documents"):
        assert_base_counts(results[document["doc_id"]], document["text"])
    labelled = [(row["quality"], results[row["doc_id"]]) for row in table("labels")]
    bad_pass_rate, good_pass_rate = (
        np.mean(
            [
                r["kept"]
                for label, r in labelled
                if label == quality and not r["base_failed"]
            ]
        )
        for quality in (0, 1)
    )
    assert good_pass_rate >= 0.99 and bad_pass_rate <= 0.2


def test_fertility_metrics_match_reference_tokenizers():
    sp_vocab, bpe_vocab = (
        read_vocabulary(Path(os.environ["TOKENIZER_DIR"], name))
        for name in DEFAULT_VOCABULARIES
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=sp_vocab.content)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, bpe_vocab.content.splitlines())
    }
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    bpe_tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_metrics(text, tokens, is_fallback):
        windows = [
            part[::-1]
            for part in np.array_split(tokens[::-1], math.ceil(len(tokens) / 256))
        ]
        bits = sum(
            n * math.log2(len(window) / n)
            for window in windows
            for n in Counter(window.tolist()).values()
        )
        max_bits = sum(len(window) * math.log2(len(window)) for window in windows)
        return [
            len("".join(words(text))) / len(tokens),
            np.mean(list(map(is_fallback, tokens))),
            bits / max_bits,
        ]

    texts = [prose(1, 700), "it's 12.5 😀 ᚠᚢᚦ\nnaïve\tΩμέγα 漢字", "spam " * 300]
    texts += ["ab" * 2500, prose(2, 1000).replace(" ", ""), "人人生而自由，" * 700]
    actual = FertilityMeter([sp_vocab, bpe_vocab]).measure(Words(pa.array(texts)))
    for text, (sp_metrics, bpe_metrics) in zip(
        texts, actual.transpose(0, 2, 1).tolist()
    ):
        line = " ".join(words(text))
        assert sp_metrics == pytest.approx(
            compute_metrics(text, sp_tokenizer.encode(line), sp_tokenizer.IsByte)
        )
        assert bpe_metrics == pytest.approx(
            compute_metrics(
                text,
                bpe_tokenizer.encode(f" {line}"),
                lambda t: "\ufffd" in bpe_tokenizer.decode([t]),
            )
        )


def test_detects_dominant_scripts():
    texts = {
        "plain é": "Latin",
        "слово a": "Cyrillic",
        "漢字漢 ab": "Han",
        "한국어": "Hangul",
        "12 😀": "Other",
        "": "Other",
    }
    assert detect_dominant_scripts(Words(pa.array(list(texts)))).tolist() == list(
        texts.values()
    )


def test_bands_are_fitted_per_language_with_script_fallback(spark):
    rng = random.Random(5)

    def make_hex_text(length):
        return " ".join(rng.randbytes(4).hex() for _ in range(length))

    # Synthetic low-quality text. Hex strings are far outside the bands for prose, but normal for the fake language "xx".
    outliers = {
        "chars_per_token": make_hex_text(200),
        "token_entropy": " | ".join(words(prose("menu", 200))),
        "fallback_share": " ".join(
            word + chr(rng.randrange(0x1400, 0x1670))
            for word in words(prose("broken", 200))
        ),
    }
    rows = [(prose(n, 20 + 3 * n), "en", None) for n in range(240)] + [
        (make_hex_text(100), "xx", None) for _ in range(50)
    ]
    rows += [
        (text, lang, reason)
        for reason, text in outliers.items()
        for lang in ("en", "rare", None)
    ]
    rows += [
        (prose("rare", 200), "rare", None),
        (
            prose("greek", 200).translate(dict(zip(range(97, 123), range(945, 971)))),
            "en",
            None,
        ),
    ]
    docs = make_df(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(rows)]
    )
    assert [
        row["reason"]
        for row in collect_records(apply_quality_rules(docs).orderBy("doc_id"))
    ] == [row[2] for row in rows]


def test_small_table_rejects_hex_text_and_matches_full_corpus_with_saved_bands(
    spark, output
):
    # Synthetic low-quality text: hex strings and a navigation menu.
    outliers = [
        " ".join(random.Random(n).randbytes(4).hex() for n in range(30)),
        " | ".join(words(prose("menu", 200))),
    ]
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(outliers + [prose(n, 200) for n in range(60)])
    ]

    def get_rejections(n_rows, **options):
        result_df = apply_quality_rules(make_df(spark, rows[:n_rows]), **options)
        return {
            row["doc_id"]: row["reason"]
            for row in collect_records(result_df)
            if not row["kept"]
        }

    assert get_rejections(1) == get_rejections(10) == {0: "chars_per_token"}
    fit_bands(make_df(spark, rows)).write.parquet(output)
    assert (
        get_rejections(3, bands=spark.read.parquet(output))
        == get_rejections(62)
        == {0: "chars_per_token", 1: "token_entropy"}
    )


def test_band_filtering_matches_reference_implementation(spark, corpus_dir, table):
    langs = {row["doc_id"]: row["lang"] for row in table("documents")}
    results = [
        row
        for row in collect_records(quality_rule_report(spark, corpus_dir))
        if not row["base_failed"]
    ]
    for lang in set(langs.values()):
        group = [
            row
            for row in results
            if (langs[row["doc_id"]], row["script"]) == (lang, "Latin")
        ]
        values = np.array(
            [
                [row["word_chars"], *(v for name in MEASURES for v in row[name])]
                for row in group
            ]
        )
        q1, median, q3 = np.percentile(
            np.unique(values, axis=0)[:, 1:].round(3), [25, 50, 75], axis=0
        )
        tolerance = np.maximum(3 * (q3 - q1), [*(median[:2] / 4), 0.1, 0.1, 0.07, 0.07])
        for row, metrics in zip(group, values[:, 1:]):
            deviation = (
                (metrics - median) / tolerance / math.sqrt(max(100 / row["n_words"], 1))
            )
            in_band = max(*abs(deviation[:2]), *deviation[2:4], *-deviation[4:]) <= 1
            assert row["kept"] == (
                in_band and min(metrics[2:4]) <= 0.5 and max(metrics[4:]) >= 0.4
            )


def test_edge_case_rows_and_boundary_values(spark):
    def make_repetitive_text(length):
        return f"{prose('again', 15)} once {prose('between', length - 31)} {prose('again', 15)}"

    boundary_rows = [
        (20, prose(0, 20)),
        (21, prose(0, 19)),
        (22, make_repetitive_text(100)),
        (23, make_repetitive_text(99)),
        (24, "a\n \n \na\na \r\n"),
    ]
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents() + boundary_rows),
        "kept",
        "script",
    )
    results = collect_records(apply_quality_rules(docs))
    support.assert_conflicting_columns_preserved(results)
    for row in results:
        assert_base_counts(row, row["text"])
    expected = Counter([7, 8, 8, 9, 9, None, -(2**63), 20, 22])
    assert (
        len(results) == docs.count()
        and Counter(row["doc_id"] for row in results if row["kept"]) == expected
    )

    filtered_df = drop_low_quality(docs.drop("lang"))
    assert (
        filtered_df.columns == docs.drop("lang").columns
        and Counter(row["doc_id"] for row in collect_records(filtered_df)) == expected
    )


def test_empty_table_and_only_blank_texts(spark):
    assert apply_quality_rules(make_df(spark, [])).collect() == []
    assert [
        row["reason"]
        for row in collect_records(apply_quality_rules(make_df(spark, [(1, None)])))
    ] == ["too_short"]
