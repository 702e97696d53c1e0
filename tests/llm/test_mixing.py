"""Test source mixing against exact targets and check packed blocks against their source documents."""

import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from statistics import mean, pvariance

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from clausegrid.llm.mixing import Mix, permute, write_shards
from clausegrid.llm.queries import mix_usage
from tests.llm import support
from tests.llm.support import make_df, collect_records, words

TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "source": pa.string()}
)


def exact_targets(sizes, weights, budget):
    targets, remaining = {}, Fraction(budget) * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(weights[s] for s in pending)
            for source in pending
        }
        allocated = {
            source: 2 * sizes[source]
            for source in pending
            if shares[source] > 2 * sizes[source]
        } or shares
        targets |= allocated
        remaining -= sum(allocated.values())
    return targets


def assert_meets_targets(usage):
    sizes, sampled = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled[row["source"]] += row["taken"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = exact_targets(sizes, weights, 1.5)
    for row in usage:
        size = sizes[row["source"]]
        target = targets[row["source"]]
        assert (row["source_size"], row["target"]) == (
            size,
            pytest.approx(float(target)),
        )
        assert abs(sampled[row["source"]] - target) <= 0.5
        assert (
            row["size"] * (size and target // size) <= row["taken"] <= 2 * row["size"]
        )


def spark_xxhash64(type_codes, *values):
    """Compute Spark's xxhash64, with `type_codes` marking each value as int (i), long (q) or string (s)."""
    state = 42
    for code, value in zip(type_codes, values, strict=True):
        if value is not None:
            state = xxhash.xxh64_intdigest(
                value.encode() if code == "s" else struct.pack(f"<{code}", value), state
            )
    return state - (state >> 63 << 64)


def swap_or_not_shuffle(items, key):
    """Apply the swap-or-not shuffle to an in-memory list."""
    indexes = list(range(len(items)))
    for step in range(1, 49):
        pairs = (
            (index, (spark_xxhash64("qi", key, step) - index) % len(items))
            for index in indexes
        )
        indexes = [
            pair[spark_xxhash64("qiq", key, step, max(pair)) < 0] for pair in pairs
        ]
    return [items[index] for index in indexes]


def count_sampled_words(rows, source, target_words, block_words, seed):
    """Count words per document in the first `target_words` words of a source, block-shuffled over two epochs."""
    docs = sorted(
        (spark_xxhash64("iq", seed, doc_id), doc_id, text)
        for doc_id, text, _, name in rows
        if name == source
    )
    stream = [doc_id for _, doc_id, text in docs for _ in words(text)]
    shuffled = []
    full_blocks = [
        stream[end - block_words : end]
        for end in range(block_words, len(stream) + 1, block_words)
    ]
    for epoch in range(2):
        shuffled += [
            doc_id
            for block in swap_or_not_shuffle(
                full_blocks, spark_xxhash64("isq", seed, source, epoch)
            )
            for doc_id in block
        ]
        shuffled += stream[len(full_blocks) * block_words :]
    return Counter(shuffled[:target_words])


def make_unique_word_documents():
    """Build documents with globally unique words, assigning a third each to sources "a" and "b"."""
    return [
        (n, " ".join(f"{n}:{i}" for i in range(n * 37 % 90)), None, "aabbcd"[n % 6])
        for n in range(240)
    ]


def test_usage_report_meets_targets(spark, corpus_dir, table):
    usage = collect_records(mix_usage(spark, corpus_dir))
    assert {row["doc_id"]: row["size"] for row in usage} == {
        r["doc_id"]: len(words(r["text"])) for r in table("documents")
    }
    assert_meets_targets(usage)


def test_sampled_word_counts_match_reference_implementation(spark):
    rows = [
        *make_unique_word_documents(),
        (500, "a b c " * 300, None, None),
        (501, "d e " * 400, None, None),
    ]
    weights = dict(zip([*"abcd", None], cycle((5, 2, 1))))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    expected = Counter()
    for source, target in exact_targets(sizes, weights, 1.5).items():
        expected += count_sampled_words(
            rows, source, int(target + Fraction(1, 2)), block_words=64, seed=3
        )
    usage = collect_records(
        Mix(
            make_df(spark, rows),
            (5, 2, 1),
            budget=1.5,
            block_words=64,
            shard_blocks=16,
            seed=3,
        ).usage()
    )
    assert {row["doc_id"]: row["taken"] for row in usage} == {
        row[0]: expected[row[0]] for row in rows
    }
    assert any(row["size"] and row["taken"] % row["size"] for row in usage)


def test_blocks_match_usage_counts_and_shards_are_multinomial(spark, tmp_path):
    mix = Mix(
        make_df(spark, make_unique_word_documents()),
        {"a": 3, "b": 2, "c": 1},
        block_words=4,
        shard_blocks=24,
    )
    write_shards(mix.blocks(), str(tmp_path / "mix"))
    blocks = collect_records(spark.read.parquet(str(tmp_path / "mix")))
    token_counts = Counter()
    by_shard = defaultdict(list)
    for block in blocks:
        tokens = [tuple(map(int, word.split(":"))) for word in words(block["text"])]
        assert len(tokens) == block["n_words"]
        assert (
            [tokens[start][0] for start in block["doc_starts"]]
            == block["doc_ids"]
            == list(dict(tokens))
        )
        token_counts.update((block["epoch"], *token) for token in tokens)
        by_shard[block["shard"]].append(block)
    assert set(token_counts.values()) == {1}
    assert Counter(doc_id for _, doc_id, _ in token_counts) == {
        row["doc_id"]: row["taken"]
        for row in collect_records(mix.usage())
        if row["taken"]
    }
    assert {block["source"] for block in blocks} == set("abc")
    assert sum(block["n_words"] < 4 for block in blocks) <= 6
    assert all(
        [block["position"] for block in shard] == list(range(len(shard)))
        for shard in by_shard.values()
    )

    source_a_counts = [
        sum(block["source"] == "a" for block in by_shard[shard])
        for shard in range(len(by_shard) * 4 // 5)
    ]
    assert (mean(source_a_counts), pvariance(source_a_counts)) == (
        pytest.approx(12, abs=1),
        pytest.approx(6, rel=0.5),
    )


def test_blocks_depend_on_seed_but_not_partitioning(spark):
    def collect_blocks(docs, seed):
        return sorted(
            map(
                str,
                Mix(docs, (1, 3), budget=0.5, block_words=16, seed=seed)
                .blocks()
                .collect(),
            )
        )

    docs = make_df(spark, make_unique_word_documents())
    assert (
        collect_blocks(docs, 1)
        == collect_blocks(docs.repartition(7, "text"), 1)
        != collect_blocks(docs, 2)
    )


def test_token_id_packing_matches_word_packing(spark):
    rows = [
        (n, [1000 * n + i for i in range(n * 37 % 90)] or None, "aabbcd"[n % 6])
        for n in range(120)
    ]
    tokenized_df = make_df(spark, rows, TOKENIZED_SCHEMA)
    text_df = tokenized_df.withColumn(
        "text", F.array_join(F.col("ids").cast("array<string>"), " ")
    )
    token_blocks, word_blocks = (
        collect_records(
            Mix(docs, (3, 1), budget=1.3, block_words=16, tokens=tokens_col)
            .blocks()
            .orderBy("shard", "position")
        )
        for docs, tokens_col in ((tokenized_df, "ids"), (text_df, None))
    )
    for block in word_blocks:
        block["tokens"] = list(map(int, block.pop("text").split()))
    assert token_blocks and token_blocks == word_blocks


def test_tokenized_edge_case_rows(spark):
    rows = [
        (1, [1, 2, 3], "a"),
        (1, [1, 2, 3], "a"),
        (None, [4, None], None),
        (2, None, "a"),
        (3, [], "b"),
    ]
    mix = Mix(
        make_df(spark, rows, TOKENIZED_SCHEMA),
        (1,),
        budget=2,
        block_words=4,
        tokens="ids",
    )
    token_counts = Counter(
        token for block in collect_records(mix.blocks()) for token in block["tokens"]
    )
    assert token_counts == {1: 4, 2: 4, 3: 4, 4: 2, None: 2}
    assert all(
        row["taken"] == 2 * len(row["ids"] or [])
        for row in collect_records(mix.usage())
    )


def test_permute_is_bijective_with_few_fixed_points(spark):
    indexes = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = collect_records(
        indexes.withColumn("to", permute(F.col("index"), F.col("size"), F.lit(5)))
    )
    assert sorted((row["size"], row["to"]) for row in permuted) == sorted(
        (row["size"], row["index"]) for row in permuted
    )
    assert sum(row["to"] == row["index"] for row in permuted) < 150


def test_edge_case_rows(spark):
    docs = make_df(
        spark, [*support.make_edge_case_documents(), (10, None, "en", "silent")]
    )
    usage = collect_records(
        Mix(
            support.with_conflicting_columns(docs, "size", "offset"),
            (5, 2, 1),
            budget=1.5,
        ).usage()
    )
    support.assert_conflicting_columns_preserved(usage)
    assert len(usage) == docs.count() and all(
        row["size"] == len(words(row["text"])) for row in usage
    )
    assert_meets_targets(usage)


def test_empty_table(spark):
    mix = Mix(make_df(spark, []), (1,))
    assert mix.usage().collect() == mix.blocks().collect() == []
