"""Removing passages that occur more than once, found by level-wise doubling.

A window of words can only be repeated if both its halves are. So the first level compares all short windows of
the corpus, and each further level joins two surviving windows into one of twice the length and compares only
those. The search ends when no candidate survives, or at the wanted length: any longer repeat is made of
repeated windows of that length.

A window travels as its name, a hash, and its place in a chunk of documents. The name of a doubled window is made
from the names of its halves, so later levels never read text. Windows are shuffled in parcels, one row for each
chunk and range of names. The range and 48 further bits make up a name, so a window takes ten bytes, and at any
corpus size it matches another by accident with a chance of about 1e-8. A chunk sends each name to its bucket only
once and finds its own repeats itself, so a passage that a third of the corpus shares crowds no task.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of, unique_column_name, flatten_struct
from clausegrid.llm.common.frames import KeyedRows, save, saved_for_now, total
from clausegrid.llm.common.words import Windows, Words, mix_bits
from clausegrid.operators.common.parallelism import repartition_if_small, get_task_count

_CHUNK_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_BUCKETS_PER_TASK = 4
_WINDOW_DTYPE = np.dtype([("high", "<u2"), ("low", "<u4"), ("place", "<u4")])
# A chunk is named after its first row. One of its parcels holds no windows but lists its documents.
_DOCUMENT_TYPE = pa.struct([("row", pa.int64()), ("place", pa.int64())])
_PAYLOAD_SCHEMA = pa.schema(
    {
        "chunk": "int64",
        "bucket": "int64",
        "name_range": "int64",
        "windows": "binary",
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_SPANS_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        (
            "removed_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Cut from `text` every word in a run of `window` words that also starts anywhere else in the input.

    All occurrences go, also those within one document, and words are compared unchanged. Adds `n_words` (before
    the cut), `n_removed` and `removed_spans`, which are half-open ranges of word positions. White space between
    kept words stays as it was. `first_length` is where doubling starts; it affects only the cost.

    A text with nothing to remove is returned as it is, so null stays null, with no words. Repeated rows are
    copies of each other, and a null id is a document like any other. Texts of any length are read whole, and an
    empty table gives an empty result. Windows count as equal when their names are.
    """
    return flatten_struct(*_with_removal_results(docs, window, first_length))


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Cut `text` as `remove_repeated_passages` does, add no columns, and drop documents that lose all their words."""
    marked, name = _with_removal_results(docs, window, first_length)
    cut = marked[name]
    has_rest = (cut["n_removed"] == 0) | (cut["n_removed"] < cut["n_words"])
    return marked.where(has_rest).withColumn("text", cut["text"]).drop(name)


def _with_removal_results(
    docs: DataFrame, window: int, first_length: int
) -> tuple[DataFrame, str]:
    """The documents with all results in one struct column, and that column's name."""
    if min(window, first_length) < 1:
        raise ValueError("Windows must be at least one word long.")
    keyed = KeyedRows(docs)
    name = unique_column_name(docs, "_cut")
    spans = _find_repeated_spans(
        keyed.select(text_of()), window, min(first_length, window)
    )
    marked = keyed.attach(spans.withColumnRenamed("removed_spans", name)).withColumn(
        name, F.coalesce(name, F.array())
    )
    # Marked like this, the function is not run a second time for a filter on its result.
    cut = F.arrow_udf(
        _cut, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    results = cut(F.col("text").cast("string"), name).withField(
        "removed_spans", F.col(name)
    )
    return marked.withColumn(name, results), name


def _find_repeated_spans(texts: DataFrame, window: int, length: int) -> DataFrame:
    """(row, removed_spans) for the documents that have a repeated window."""
    schema = from_arrow_schema(_PAYLOAD_SCHEMA)
    least_buckets = _BUCKETS_PER_TASK * get_task_count(texts.sparkSession)
    # Prose has about one window for every six bytes.
    buckets = max(
        least_buckets,
        total(texts, F.octet_length("text"))
        // 6
        * _WINDOW_DTYPE.itemsize
        // _BUCKET_BYTES,
    )
    # The order makes a retried task cut the same chunks as its first attempt.
    ordered = repartition_if_small(texts).sortWithinPartitions("row")

    def double(survivors: DataFrame, step: int, buckets: int) -> DataFrame:
        return _group_payloads(survivors, "chunk", buckets).applyInArrow(
            lambda parcels: _extend_windows(parcels, step, buckets), schema
        )

    with ExitStack() as last_level:

        def compare(parcels: DataFrame, buckets: int) -> DataFrame:
            """Save a level's survivors, and then free those of the level before."""
            repeated = _group_payloads(parcels, "bucket", buckets).applyInArrow(
                _keep_repeated, schema
            )
            with last_level.pop_all():
                return last_level.enter_context(saved_for_now(repeated))

        first_level = ordered.mapInArrow(
            partial(_emit_initial_windows, length=length, buckets=buckets), schema
        )
        survivors = compare(first_level, buckets)
        while length < window and (
            surviving_bytes := total(survivors, F.octet_length("windows"))
        ):
            step, buckets = min(length, window - length), max(
                least_buckets, surviving_bytes // _BUCKET_BYTES
            )
            survivors = compare(double(survivors, step, buckets), buckets)
            length += step
        by_chunk = _group_payloads(survivors, "chunk", buckets)
        return save(
            by_chunk.applyInArrow(
                lambda parcels: _merge_windows(parcels, window),
                from_arrow_schema(_SPANS_SCHEMA),
            )
        )


def _group_payloads(parcels: DataFrame, key: str, buckets: int) -> GroupedData:
    """Group parcels that fill so many buckets, in more tasks than the session's if those would grow too large."""
    tasks = buckets // _BUCKETS_PER_TASK
    return (
        parcels.repartition(tasks, key)
        if tasks > get_task_count(parcels.sparkSession)
        else parcels
    ).groupBy(key)


def _emit_initial_windows(
    texts: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_chunks(texts, _CHUNK_BYTES):
        yield from _pack_payloads(*_hash_windows(chunk, length), buckets).to_batches()


def _hash_windows(
    chunk: pa.RecordBatch, length: int
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """A chunk's documents, and the names and places of all its windows. The text is read a piece at a time."""
    names, places, first_places, taken = [], [], [], 0
    for piece in batches.iter_chunks([chunk]):
        words = Words(piece["text"])
        windows = Windows(words, length)
        names.append(windows.hashes)
        # One place is left free after each document, so that no window is extended into the next.
        places.append(
            (taken + windows.firsts + batches.group_indices(windows.bounds)).astype(
                np.uint32
            )
        )
        first_places.append(taken + words.bounds[:-1] + np.arange(piece.num_rows))
        taken += words.bounds[-1] + piece.num_rows
    documents = pa.StructArray.from_arrays(
        [chunk["row"], np.concatenate(first_places)], fields=list(_DOCUMENT_TYPE)
    )
    return documents, np.concatenate(names), np.concatenate(places)


def _pack_payloads(
    documents: pa.StructArray, names: np.ndarray, places: np.ndarray, buckets: int
) -> pa.Table:
    """A chunk's parcels. Each distinct name goes to its bucket.

    Windows that repeat within the chunk survive in any bucket, so each chunk sends them to different ones.
    """
    chunk = documents.field("row")[0].as_py()
    order = np.argsort(names)
    names, windows = names[order], np.empty(len(names), _WINDOW_DTYPE)
    windows["high"], windows["low"], windows["place"] = (
        names >> 32,
        names,
        places[order],
    )
    name_ranges = ((names >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    own_bucket = xxhash.xxh64_intdigest(str(chunk).encode()) % buckets

    def parcels(chosen: np.ndarray, shift: int) -> list:
        ranges = name_ranges[chosen]
        firsts = np.flatnonzero(batches.run_starts(name_ranges[chosen]))
        packed = batches.to_binary(windows[chosen], np.append(firsts, len(ranges)))
        count = len(firsts)
        return [
            np.full(count, chunk),
            (ranges[firsts] + shift) % buckets,
            ranges[firsts],
            packed,
            pa.nulls(count),
        ]

    distinct = parcels(batches.run_starts(names), 0)
    repeated = parcels(batches.equals_neighbor(names), own_bucket)
    listing = [
        [chunk],
        [own_bucket],
        [0],
        [b""],
        pa.ListArray.from_arrays([0, len(documents)], documents),
    ]
    return pa.concat_tables(
        pa.table(part, _PAYLOAD_SCHEMA.names).cast(_PAYLOAD_SCHEMA)
        for part in (distinct, repeated, listing)
    )


def _open(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows in some parcels, their bounds by parcel, and their names."""
    windows, bounds = batches.from_binary(parcels["windows"], _WINDOW_DTYPE)
    name_ranges = np.repeat(
        mix_bits(parcels["name_range"].to_numpy().view(np.uint64)), np.diff(bounds)
    )
    return (
        windows,
        bounds,
        name_ranges ^ windows["high"].astype(np.uint64) << 32 ^ windows["low"],
    )


def _keep_repeated(parcels: pa.Table) -> pa.Table:
    """Reduce one bucket's parcels to the windows whose name it holds more than once."""
    windows, bounds, names = _open(parcels)
    repeated = batches.is_repeated(names)
    bounds = batches.sizes_to_bounds(repeated)[bounds]
    kept = batches.to_binary(windows[repeated], bounds).cast(pa.binary())
    needed = (np.diff(bounds) > 0) | parcels["documents"].is_valid().to_numpy()
    return parcels.set_column(
        _PAYLOAD_SCHEMA.get_field_index("windows"), "windows", kept
    ).filter(needed)


def _unpack_payloads(
    parcels: pa.Table,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """A chunk's documents, and the names and places of its surviving windows in the order of the text."""
    windows, _, names = _open(parcels)
    places, firsts = np.unique(windows["place"], return_index=True)
    return (
        parcels["documents"].drop_null()[0].values,
        names[firsts],
        places.astype(np.int64),
    )


def _extend_windows(parcels: pa.Table, step: int, buckets: int) -> pa.Table:
    """Join each surviving window of a chunk to the one `step` words on, if that survived too."""
    documents, names, places = _unpack_payloads(parcels)
    partners = np.minimum(np.searchsorted(places, places + step), len(places) - 1)
    both = places[partners] == places + step
    return _pack_payloads(
        documents,
        mix_bits(mix_bits(names[both]) + names[partners[both]]),
        places[both],
        buckets,
    )


def _merge_windows(parcels: pa.Table, window: int) -> pa.Table:
    """Merge a chunk's repeated windows where they touch, and list the resulting spans by document."""
    documents, _, places = _unpack_payloads(parcels)
    rows = documents.field("row").to_numpy()
    first_places = documents.field("place").to_numpy()
    opens = np.diff(places, prepend=-window - 1) > window
    starts = places[opens]
    ends = places[np.roll(opens, -1)] + window
    owner = np.searchsorted(first_places, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - first_places[owner], ends - first_places[owner]], ["start", "end"]
    )
    firsts = np.flatnonzero(batches.run_starts(owner))
    by_document = pa.ListArray.from_arrays(np.append(firsts, len(owner)), spans)
    return pa.table([rows[owner[firsts]], by_document], schema=_SPANS_SCHEMA)


def _cut(inputs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Turn texts and their spans into what is left of each text and its word counts."""
    tables = (
        pa.record_batch({"given": texts, "text": texts.fill_null(""), "spans": spans})
        for texts, spans in inputs
    )
    for chunk in batches.iter_chunks(tables):
        words, spans = Words(chunk["text"]), chunk["spans"].flatten()
        span_bounds = batches.sizes_to_bounds(chunk["spans"].value_lengths().to_numpy())
        owner = batches.group_indices(span_bounds)
        first, end = (
            spans.field(side).to_numpy() + words.bounds[owner]
            for side in ("start", "end")
        )

        # A span takes the white space after it along, and at the end of a text also the white space before it.
        closes = end == words.bounds[owner + 1]
        opens = first == words.bounds[owner]
        after_previous = np.where(
            opens, words.byte_bounds[owner], words.ends[first - 1]
        )
        from_byte = np.where(closes, after_previous, words.starts[first])
        to_byte = np.where(
            closes,
            words.byte_bounds[owner + 1] - 1,
            words.starts.take(end, mode="clip"),
        )
        kept = np.ones(len(words.data), bool)
        kept[batches.concat_ranges(from_byte, to_byte - from_byte)] = kept[
            words.byte_bounds[1:] - 1
        ] = False

        left = batches.to_binary(
            words.data[kept], batches.sizes_to_bounds(words.count_bytes(kept))
        )
        left = left.cast(pa.binary()).view(pa.string())
        present = pa.array(
            np.arange(len(left)),
            mask=chunk["given"].is_null().to_numpy(zero_copy_only=False),
        )
        columns = [
            left.take(present),
            words.counts,
            batches.group_sums(end - first, span_bounds),
        ]
        yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
