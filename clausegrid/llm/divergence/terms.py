"""Per-source term counts, computed with a single scan and a single shuffle.

A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm.common import batches

_TERM_KEYS = ["lang", "source", "term"]
_CHUNK_BYTES = 2 << 20
# A task merges its partial counts once it has buffered this many rows, and flushes if at least half as many remain.
_WAITING_ROWS = 1_000_000


def count_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count terms per language and source, keeping those found in at least `min_documents` of a language's documents.

    Takes (lang, source, text) and returns (lang, source, term, count, lang_count, is_first). `lang_count` is the
    term's total count in the language, and `is_first` flags one row per language and term. Even a term that occurs
    in every document produces only one row per source each time a task flushes.
    """
    partial_counts = texts.mapInArrow(
        _count_partition,
        "lang string, source string, term string, count long, documents long",
    )
    # The aggregation and the window share this partitioning, which avoids a second shuffle.
    grouped = partial_counts.repartition("lang", "term").groupBy(*_TERM_KEYS)
    counts = grouped.agg(*(F.sum(name).alias(name) for name in ("count", "documents")))
    term_window = Window.partitionBy("lang", "term")
    term_stats = counts.withColumns(
        {
            "documents": F.sum("documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "is_first": F.col("source") == F.min("source").over(term_window),
        }
    )
    return term_stats.filter(F.col("documents") >= min_documents).drop("documents")


def _count_partition(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for chunk in batches.iter_chunks(texts, _CHUNK_BYTES):
        buffer.append(_count_chunk(chunk))
        if sum(map(len, buffer)) >= _WAITING_ROWS:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0]) >= _WAITING_ROWS:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from _merge_counts(buffer).to_batches(1 << 16)


def _merge_counts(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by(_TERM_KEYS, use_threads=False)
        .aggregate([("count", "sum"), ("documents", "sum")])
    )
    return sums.select([*_TERM_KEYS, "count_sum", "documents_sum"]).rename_columns(
        parts[0].column_names
    )


def _count_chunk(chunk: pa.RecordBatch) -> pa.Table:
    chunk = chunk.take(
        pc.sort_indices(chunk, [("lang", "ascending"), ("source", "ascending")])
    )
    lang_ids, source_ids = (
        chunk[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    is_group_start = batches.run_starts(lang_ids) | batches.run_starts(source_ids)
    group_start_by_row = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]

    terms, bounds = _extract_terms(chunk["text"])
    term_doc_keys = terms.indices.to_numpy().astype(
        np.int64
    ) << 32 | batches.group_indices(bounds)
    term_doc_keys.sort()
    term_ids = term_doc_keys >> 32
    group_rows = group_start_by_row[term_doc_keys & 0xFFFFFFFF]
    run_starts = np.flatnonzero(
        batches.run_starts(term_ids) | batches.run_starts(group_rows)
    )
    run_bounds = np.append(run_starts, len(term_doc_keys))
    return pa.table(
        {
            "lang": chunk["lang"].take(group_rows[run_starts]),
            "source": chunk["source"].take(group_rows[run_starts]),
            "term": terms.dictionary.cast(pa.binary())
            .view(pa.string())
            .take(term_ids[run_starts]),
            "count": np.diff(run_bounds),
            "documents": batches.group_sums(
                batches.run_starts(term_doc_keys), run_bounds
            ),
        }
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning the dictionary-encoded terms and each text's offsets into them."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    space_terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.large_binary()), empty, space
    )
    data, byte_bounds = batches.from_binary(space_terminated, np.uint8)
    is_term_byte = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = batches.to_binary(
        data[is_term_byte], batches.sizes_to_bounds(ends - starts)
    )
    return terms.dictionary_encode(), np.searchsorted(starts, byte_bounds)
