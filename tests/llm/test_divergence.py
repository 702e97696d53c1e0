"""Test the source divergence audit against a brute-force comparison of all terms for every pair of sources."""

import random
import re
from collections import Counter, defaultdict
from importlib import resources

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clausegrid.llm.common.batches import sizes_to_bounds
from clausegrid.llm.divergence import audit, pattern_tree, terms
from clausegrid.llm.divergence.audit import audit_sources
from clausegrid.llm.divergence.pattern_tree import PatternTree
from clausegrid.llm.queries import source_divergence_report
from tests.llm import support
from tests.llm.support import make_df


def brute_force(rows, min_documents, top_terms=50):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        tokens = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", support.ascii_lower(text)
        )
        term_counts[lang or ""][source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))

    def compute_smoothed_freqs(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for lang, by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        source_freqs = {
            source: compute_smoothed_freqs(counts, vocabulary)
            for source, counts in by_source.items()
        }
        overall = compute_smoothed_freqs(sum(by_source.values(), Counter()), vocabulary)
        for source, freqs in source_freqs.items():
            distances = {
                other: sum(abs(freqs[t] - source_freqs[other][t]) for t in vocabulary)
                for other in source_freqs
                if other != source
            }
            overrepresented = {
                t: freqs[t] - overall[t]
                for t in vocabulary
                if by_source[source][t] and freqs[t] > overall[t]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )[:limit]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, section, item.decode(), -value, rank


def sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_report_matches_reference_sql(spark, corpus_dir):
    query = (
        resources.files(audit.__package__)
        .joinpath("source_divergence_report.sql")
        .read_text()
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        report = source_divergence_report(spark, corpus_dir)
        assert report.dtypes == [
            *zip(expected.columns, ["string"] * 4 + ["bigint", "int"])
        ]
        assert sorted_rows(report) == sorted(expected.fetchall()) != []


@pytest.mark.parametrize("block_sources", [512, 4, 1])
def test_results_are_independent_of_block_batch_and_buffer_sizes(
    spark, monkeypatch, block_sources
):
    monkeypatch.setattr(pattern_tree, "_COMBINATIONS_AT_ONCE", 7)
    monkeypatch.setattr(terms, "_CHUNK_BYTES", 200)
    monkeypatch.setattr(terms, "_WAITING_ROWS", 150)
    rng = random.Random(1)
    vocabulary = [
        first + second for first in "aBcdéＡ😀" for second in "ghijklmnopqrstuv"
    ]

    def generate_text():
        return "_1 ".join(
            rng.choices(
                vocabulary, [1 / rank for rank in range(1, 113)], k=rng.randrange(12)
            )
        )

    rows = [
        (
            n,
            generate_text(),
            rng.choice("xy"),
            "hot" if n % 3 == 0 else f"s{rng.randrange(10)}",
        )
        for n in range(400)
    ]
    result_df = audit_sources(
        make_df(spark, rows), min_documents=2, top_terms=5, block_sources=block_sources
    )
    assert sorted_rows(result_df) == sorted(brute_force(rows, 2, 5))


@given(
    st.dictionaries(
        st.lists(st.integers(0, 2), min_size=1, max_size=5).map(tuple),
        st.integers(1, 9),
        min_size=1,
    )
)
def test_pattern_tree_deduplicates_prefixes_and_visits_each_ancestor_once(weights):
    paths = sorted(weights)
    items = np.concatenate(paths)
    tree = PatternTree(
        items[:, None],
        sizes_to_bounds(list(map(len, paths))),
        np.array([weights[path] for path in paths]),
    )
    expected = Counter()
    for path, weight in weights.items():
        expected.update({path[:length]: weight for length in range(1, len(path) + 1)})
    prefixes = [
        tuple(items[node - depth : node + 1])
        for node, depth in zip(tree.nodes, tree.depths)
    ]
    assert sorted(zip(prefixes, tree.multiplicities)) == sorted(expected.items())
    assert sum(len(nodes) for _, nodes, _ in tree.combinations(tree.depths)) == sum(
        len(p) - 1 for p in expected
    )


def test_smoothed_frequency_is_exact_for_large_counts(spark):
    count = 3 * 10**12 - 6
    total = 9 * 10**12 - 5 * 10**8
    vocab_size = 10**8
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, {vocab_size}L AS vocabulary"
    )
    assert counts_df.select(audit._smoothed_frequency("count", "total", 5)).first()[
        0
    ] == 1 + 10**9 * (count + 5) // (9 * 10**12)


@pytest.mark.parametrize("min_documents", [1, 2, 1000])
def test_edge_case_rows(spark, min_documents):
    rows = [
        *support.make_edge_case_documents(),
        (10, "123 ...", "en", "no terms"),
        (11, "tie even", "fr", ""),
        (12, "x", "", ""),
    ]
    docs = support.with_conflicting_columns(
        make_df(spark, rows), "term", "value", "rank", "place"
    )
    assert sorted_rows(audit_sources(docs, min_documents)) == sorted(
        brute_force(rows, min_documents)
    )


def test_ten_megabyte_document(spark):
    rows = [
        (1, "again and " * 10**6 + "last", "en", "a"),
        (2, "again last last", "en", "b"),
    ]
    assert sorted_rows(audit_sources(make_df(spark, rows), 1)) == sorted(
        brute_force(rows, 1)
    )


def test_empty_table(spark):
    assert audit_sources(make_df(spark, [])).collect() == []
