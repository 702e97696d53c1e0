"""Test language-model scores against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clausegrid.llm.queries import language_model_scores
from clausegrid.llm.scoring.documents import score_documents
from tests.llm import support
from tests.llm.support import ascii_lower, make_df, prose, collect_records, words


class SequentialTree:
    """Standard sequential context-tree weighting, which updates the context path one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        # For each node: its counts of zeros and ones, log Pe, log Pw, and the sum of its children's log Pw.
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def log10_probability(self, text, learn=False):
        data = (
            "\n" * self.depth
            + "".join(f"{word} " for word in words(ascii_lower(text)))
            + "\n"
        ).encode()
        return sum(
            self._step(
                data[offset - self.depth : offset],
                bits[:bit_index],
                int(bits[bit_index]),
                learn,
            )
            for offset in range(self.depth, len(data))
            for bits in [f"{data[offset]:08b}"]
            for bit_index in range(8)
        ) / math.log(10)

    def _step(self, context, bit_prefix, bit, learn):
        """Return the change in the root's log Pw after observing `bit`."""
        delta = 0.0
        for start in range(self.depth + 1):
            counts, log_pe, log_pw, log_split = self.nodes[context[start:], bit_prefix]
            log_pe = log_pe + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_split = log_split + delta
            new_log_pw = (
                max(log_pe, log_split)
                + math.log((1 + math.exp(-abs(log_pe - log_split))) / 2)
                if start
                else log_pe
            )
            delta = new_log_pw - log_pw
            if learn:
                self.nodes[context[start:], bit_prefix] = (
                    (counts[0] + 1 - bit, counts[1] + bit),
                    log_pe,
                    new_log_pw,
                    log_split,
                )
        return delta


def assert_baseline(results, texts, train_texts):
    def tokenize(text):
        return [*words(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    for row, text in zip(results, texts, strict=True):
        frequencies = [counts[token] for token in tokenize(text)]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        denominator = row["train_tokens"] + len(counts) + 1
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in frequencies)
        )


def test_report_has_an_exact_baseline_and_compresses_held_out_text(
    spark, corpus_dir, table
):
    texts = {row["doc_id"]: row["text"] for row in table("documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    results = collect_records(language_model_scores(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in results} == held_out
    assert_baseline(
        results,
        [texts[row["doc_id"]] for row in results],
        [texts[key] for key in texts if not held_out[key]],
    )
    eval_rows = [row for row in results if row["held_out"]]
    assert -sum(row["score"] for row in eval_rows) / math.log10(2) < 2.6 * sum(
        row["n_bytes"] for row in eval_rows
    )


@pytest.mark.parametrize(
    ("depth", "max_broadcast_keys"), [(0, 0), (3, 200), (6, 10**6)]
)
def test_scores_match_sequential_algorithm(spark, depth, max_broadcast_keys):
    texts = [
        *(prose(n, 150) for n in range(5)),
        "ab " * 200,
        "",
        prose("unseen", 60),
        "ZZ q\x00 😀\tñ",
        None,
    ]
    tree = SequentialTree(depth)
    for text in texts[:7]:
        tree.log10_probability(text, learn=True)
    docs = make_df(spark, enumerate(texts))
    results = collect_records(
        score_documents(
            docs, F.col("doc_id") < 7, depth, True, max_broadcast_keys
        ).orderBy("doc_id")
    )
    assert [row["score"] for row in results] == pytest.approx(
        [tree.log10_probability(text) for text in texts], rel=1e-7
    )
    assert_baseline(results, texts, texts[:7])


def test_scoring_with_baseline_reads_each_text_only_twice(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(texts):
        read_count.add(len(texts))
        return texts

    docs = make_df(spark, [(n, prose(n, 20)) for n in range(10)]).withColumn(
        "text", F.arrow_udf(count_reads, "string")("text")
    )
    assert (
        len(collect_records(score_documents(docs, depth=0, baseline=True).drop("text")))
        == 10
    )
    assert read_count.value == 20


def test_edge_case_rows(spark):
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()), "score", "train"
    )
    results = collect_records(
        score_documents(docs, F.col("lang") == "en", depth=2, baseline=True)
    )
    support.assert_conflicting_columns_preserved(results)
    assert len(results) == len(support.make_edge_case_documents())
    assert_baseline(
        results,
        [row["text"] for row in results],
        [row["text"] for row in results if row["lang"] == "en"],
    )
    assert all(
        row["n_bytes"] == 1 + sum(len(word.encode()) + 1 for word in words(row["text"]))
        for row in results
    )
    assert len({round(row["score"], 6) for row in results}) == len(
        {tuple(words(row["text"])) for row in results}
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = collect_records(
        score_documents(
            make_df(spark, [(1, "any text")]), F.lit(False), depth=1, baseline=True
        )
    )
    assert (row["bits_per_byte"], row["n_known"], row["base_score"]) == (
        pytest.approx(8),
        0,
        0,
    )


def test_empty_table(spark):
    assert score_documents(make_df(spark, []), depth=1, baseline=True).collect() == []
