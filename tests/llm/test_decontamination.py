"""Test containment search against a brute-force comparison of every document with every benchmark item."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clausegrid.llm import decontamination
from clausegrid.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    MISS_RATE,
    drop_contaminated,
    find_contamination,
)
from clausegrid.llm.minhash import (
    ItemIndex,
    bits_by_partitions,
    depths,
    shingle_sets,
    signature_bits,
)
from clausegrid.llm.queries import contamination_report, read_table
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records, words

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
parametrize_broadcast_limit = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "joined"]
)


def normalized_words(text):
    spaced = re.sub(
        "[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff\U00020000-\U0002ffff]",
        r" \g<0> ",
        (text or "").lower(),
    )
    return words(
        re.sub(f"[{re.escape(string.punctuation)}\u2000-\u203f。，？]", " ", spaced)
    )


def shingles(tokens, length):
    return set(zip(*(tokens[offset:] for offset in range(length))))


def brute_force(documents, items):
    lengths = {item_id: min(len(normalized_words(text)), 5) for item_id, text in items}
    item_shingles = [
        (item_id, shingles(normalized_words(text), lengths[item_id]))
        for item_id, text in items
    ]
    results = {}
    for doc_id, text in documents:
        doc_shingles = set().union(
            *(
                shingles(normalized_words(text), length)
                for length in set(lengths.values())
            )
        )
        containments = {
            item_id: len(item & doc_shingles) / len(item)
            for item_id, item in item_shingles
            if item
        }
        matched = {
            item_id: containment
            for item_id, containment in containments.items()
            if containment >= 0.8
        }
        results[doc_id] = (
            bool(matched),
            sorted(matched),
            max(matched.values(), default=0.0),
        )
    return results


def findings(df):
    return {
        row["doc_id"]: (row["contaminated"], row["item_ids"], row["containment"])
        for row in collect_records(df)
    }


def test_report_has_full_recall_and_no_false_positives(spark, corpus_dir, table):
    documents = [(row["doc_id"], row["text"]) for row in table("documents")]
    expected = brute_force(
        documents, [(row["item_id"], row["text"]) for row in table("benchmark")]
    )
    assert any(contaminated for contaminated, _, _ in expected.values())
    assert findings(contamination_report(spark, corpus_dir)) == expected


@parametrize_broadcast_limit
def test_matches_brute_force_across_item_and_document_sizes(spark, limit):
    items = [
        (size, prose(f"item {size}", size))
        for size in (5, 6, 9, 14, 24, 54, 204, 1004, 1005)
    ]
    documents = []
    for size, text in items:
        threshold_length = 4 + (size - 4) * 4 // 5
        for padding_length in (0, 30, 3000):
            for length in (size, threshold_length, threshold_length - 1):
                passage = " \n".join(words(text)[:length]).upper()
                documents.append(
                    (
                        len(documents),
                        f"{prose(len(documents), padding_length)}—“{passage}”?",
                    )
                )
    expected = brute_force(documents, items)
    assert {0.0, 0.8, 1.0} <= {containment for _, _, containment in expected.values()}
    result_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert findings(result_df) == expected


@parametrize_broadcast_limit
def test_detects_short_items_and_items_in_unsegmented_scripts(spark, limit, caplog):
    texts = [
        "Zugzwang",
        "Capital: Peru?",
        "Name two primes.",
        "Who wrote Moby Dick?",
        "?!",
    ]
    texts += [
        "红楼梦的作者是谁？",
        "𠮷野家",
        "東京タワーの高さは何メートル？",
        "ภาษาไทยยากไหม",
    ]
    items = list(enumerate(texts))
    padded_texts = [
        f"{prose(n, size)} 问，{text.upper()}。答"
        for n, text in items
        for size in (0, 3000)
    ]
    documents = list(
        enumerate(
            [
                *padded_texts,
                *texts,
                "Who wrote Moby",
                "primes, name two",
                "红楼梦的读者是谁",
            ]
        )
    )
    expected = brute_force(documents, items)
    assert {
        item_id for _, item_ids, _ in expected.values() for item_id in item_ids
    } == {0, 1, 2, 3, 5, 6, 7, 8}
    result_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert (
        findings(result_df) == expected
        and "1 benchmark items have no words" in caplog.text
    )


def test_drops_partial_match_only_if_original_was_contaminated(spark):
    item_words = words(prose("item", 100))
    full_text = " ".join(item_words)
    suffix = " ".join(item_words[36:])
    originals = make_df(
        spark, [(1, full_text), (None, full_text), (2, f"{full_text} own"), (3, suffix)]
    )
    docs = support.with_conflicting_columns(
        make_df(
            spark, [(1, suffix), (1, "twin"), (None, suffix), (2, "own"), (3, suffix)]
        )
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, [(None, full_text)], ITEMS_SCHEMA), originals=originals
    )
    assert clean_df.columns == docs.columns
    assert sorted(clean_df.select("doc_id", "text").collect()) == [
        (1, "twin"),
        (2, "own"),
        (3, suffix),
    ]


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    assert (
        signature_bits(2**10, 512, 0.8, 1e-6)
        < signature_bits(2**16, 512, 0.8, 1e-6)
        < 16
    )
    assert signature_bits(2**16, 512, 0.8, 1e-6) < signature_bits(2**16, 8, 0.8, 1e-6)


@given(st.sets(st.integers(0, 2**64 - 1)), st.integers(1, 64))
def test_depths_select_min_hash_per_bin(hashes, bits):
    min_hash_by_bin = {
        value >> 64 - bits: value for value in sorted(hashes, reverse=True)
    }
    sorted_hashes = np.array(sorted(hashes), np.uint64)
    assert sorted_hashes[depths(sorted_hashes) <= bits].tolist() == sorted(
        min_hash_by_bin.values()
    )


@pytest.mark.parametrize(
    "opening", ["", f"{prose('opening', 20)} "], ids=["plain", "templated"]
)
def test_broadcast_and_join_have_same_false_negatives_with_short_signatures(
    spark, opening
):
    items = [
        (item_id, opening + prose(f"item {item_id}", 40 + 3 * item_id))
        for item_id in range(40)
    ]
    docs = make_df(
        spark,
        [
            (item_id, f"{prose(item_id, 100 * item_id)} {text}")
            for item_id, text in items
        ],
    )
    broadcast_results, join_results = (
        findings(
            find_contamination(
                docs,
                make_df(spark, items, ITEMS_SCHEMA),
                miss_rate=0.9,
                max_broadcast_bytes=limit,
            )
        )
        for limit in (MAX_BROADCAST_BYTES, -1)
    )
    assert broadcast_results == join_results and {
        result[0] for result in join_results.values()
    } == {True, False}


@parametrize_broadcast_limit
def test_common_prefix_in_all_items_and_documents(spark, limit):
    prefix = prose("opening", 6)
    items = [
        (item_id, f"{prefix} {prose(f'item {item_id}', 6)}") for item_id in range(300)
    ]
    documents = [
        (n, f"{items[n % 2 * n % 300][1] if n % 3 else prefix} {prose(n, 20)}")
        for n in range(400)
    ]
    result_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert findings(result_df) == brute_force(documents, items)


def test_prompt_template_alone_generates_no_candidates(spark, monkeypatch):
    template = prose("template", 30)
    items = [
        f"{template} q{item_id} {prose(f'item {item_id}', 20)}"
        for item_id in range(200)
    ]
    texts = [f"{prose(doc_id, 50)} {template} end" for doc_id in range(50)] + [items[7]]

    index = ItemIndex(pa.array(items), 5, 0.8, bits_by_partitions(0.8, MISS_RATE))
    assert [
        index.candidates(hashes).tolist() for hashes in shingle_sets(pa.array(texts), 5)
    ] == [[]] * 50 + [[7]]

    candidate_dfs = []
    original_fn = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    find_contamination(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
        max_broadcast_bytes=-1,
    )
    assert candidate_dfs[0].count() == 1


@parametrize_broadcast_limit
def test_detects_items_dominated_by_template_text(spark, limit):
    template = prose("template", 44)
    suffixes = {
        item_id: [f"q{item_id}w{position}" for position in range(item_id % 30)]
        for item_id in range(60)
    }
    items = [
        (item_id, " ".join([template, *suffix])) for item_id, suffix in suffixes.items()
    ]
    texts = [
        " ".join([template, *suffix[:n]])
        for suffix in suffixes.values()
        for n in {0, 1, len(suffix) // 2, len(suffix)}
    ]
    documents = [
        (doc_id, f"{prose(doc_id, doc_id % 4 * 500)} {text}")
        for doc_id, text in enumerate(texts)
    ]
    result_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert findings(result_df) == brute_force(documents, items)


def test_small_benchmark_uses_single_scan(spark, corpus_dir):
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    for search in (find_contamination, drop_contaminated):
        plan = search(docs, items)._jdf.queryExecution().sparkPlan().toString()
        assert (
            plan.count("FileScan"),
            plan.count("ArrowEvalPython"),
            plan.count("Join"),
        ) == (1, 1, 0)


@parametrize_broadcast_limit
def test_edge_case_rows(spark, limit):
    duplicate_text = prose("twice", 30)
    null_id_text = prose("no id", 20)
    items = make_df(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (2, duplicate_text),
            (None, null_id_text),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
        ITEMS_SCHEMA,
    )
    docs = support.with_conflicting_columns(
        make_df(spark, support.make_edge_case_documents()), "containment", "_found"
    )
    results = collect_records(
        find_contamination(docs, items, max_broadcast_bytes=limit)
    )
    support.assert_conflicting_columns_preserved(results)
    matches = sorted(
        ((row["doc_id"], row["item_ids"]) for row in results if row["contaminated"]),
        key=str,
    )
    assert matches == [(4, [5]), (8, [1, 2]), (8, [1, 2]), (None, [None])]

    clean_df = drop_contaminated(docs, items, max_broadcast_bytes=limit)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(results) - 4)


@parametrize_broadcast_limit
def test_empty_tables(spark, limit):
    def search(documents, items):
        return find_contamination(
            make_df(spark, documents),
            make_df(spark, items, ITEMS_SCHEMA),
            max_broadcast_bytes=limit,
        )

    assert search([], [(1, prose(1, 20))]).collect() == []
    assert findings(search([(1, prose(1, 20))], [])) == {1: (False, [], 0)}
