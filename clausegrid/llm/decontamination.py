"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Signatures (see `minhash`) propose pairs of a document and an item, which are verified on their whole shingle sets.
The corpus is shingled once, however large the benchmark. A small benchmark is broadcast as an index, so the search
is one scan without a shuffle. The signatures of a large one are joined to those of the documents.
"""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm import minhash
from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of, unique_column_name, flatten_struct
from clausegrid.llm.common.frames import KeyedRows, save, total
from clausegrid.operators.common.hot_groups import many_to_many_join
from clausegrid.operators.common.parallelism import repartition_if_small

MISS_RATE = 1e-6
MAX_BROADCAST_BYTES = 8 << 20

# A containment threshold low enough for a single shared shingle to match.
_ANY_SHINGLE_THRESHOLD = 1e-8
# The prefilter bitset has 2^21 64-bit words (16 MiB). A hash's high bits select the word and its low bits the bit.
_PREFILTER_SHIFT = 64 - 21


@dataclass(frozen=True)
class _SearchConfig:
    shingle_words: int
    threshold: float
    miss_rate: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def bits(self) -> np.ndarray:
        return minhash.bits_by_partitions(self.threshold, self.miss_rate)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = MISS_RATE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag documents that contain at least `threshold` of the distinct shingles of a benchmark item (item_id, text).

    Adds `contaminated`, the sorted distinct matching `item_ids` and their maximum `containment` (0 if none match).
    Matching is case-insensitive, and punctuation separates words. There are no false positives, and the false
    negative rate is at most about `miss_rate`. A benchmark larger than `max_broadcast_bytes` is joined rather than
    broadcast, with the same result.

    An item shorter than a shingle must appear in full. In scripts without spaces, such as Chinese, each character is
    a word. Null, empty and wordless texts match nothing, and the number of such items is logged. Duplicate documents
    are evaluated independently, duplicate items count once, and null IDs are preserved. The threshold is inclusive.
    Texts are never truncated. If the benchmark is empty, no documents are flagged.
    """
    annotated_docs, match_col = _with_matches(
        docs,
        benchmark,
        _SearchConfig(shingle_words, threshold, miss_rate),
        max_broadcast_bytes,
    )
    item_ids = F.sort_array(
        F.array_distinct(F.coalesce(annotated_docs[match_col]["item_ids"], F.array()))
    )
    containment = F.zeroifnull(annotated_docs[match_col]["containment"])
    result_columns = {
        "contaminated": containment > 0,
        "item_ids": item_ids,
        "containment": containment,
    }
    return annotated_docs.withColumns(result_columns).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the columns unchanged.

    If passages have been removed from the documents, pass their `originals`. A document is then also dropped if an
    original with the same `doc_id` (compared null-safely) matched an item and any shingle of that item remains.
    """
    if originals is not None:
        find = partial(
            find_contamination, benchmark=benchmark, shingle_words=shingle_words
        )
        docs = _drop_residual_matches(
            docs,
            originals,
            partial(find, max_broadcast_bytes=max_broadcast_bytes),
            threshold,
        )
    annotated_docs, match_col = _with_matches(
        docs,
        benchmark,
        _SearchConfig(shingle_words, threshold, MISS_RATE),
        max_broadcast_bytes,
    )
    return annotated_docs.filter(
        F.zeroifnull(annotated_docs[match_col]["containment"]) == 0
    ).drop(match_col)


def _drop_residual_matches(
    docs: DataFrame, originals: DataFrame, find: Callable, threshold: float
) -> DataFrame:
    def find_item_matches(df: DataFrame, min_containment: float) -> DataFrame:
        # A non-outer explode would add a filter that evaluates the search a second time.
        exploded = find(df, threshold=min_containment).select(
            "*", F.posexplode_outer("item_ids").alias("place", "item_id")
        )
        return exploded.filter(F.isnotnull("place"))

    # Wrap the join keys in structs to make the joins null-safe.
    doc_key = F.struct("doc_id").alias("document")
    pair_key = F.struct("doc_id", "item_id").alias("pair")
    original_matches = save(
        find_item_matches(originals.select("doc_id", text_of()), threshold).select(
            doc_key, pair_key
        )
    )
    candidate_docs = docs.select("doc_id", doc_key, text_of()).join(
        original_matches, "document", "left_semi"
    )
    content_key = F.struct("doc_id", F.xxhash64(text_of()).alias("digest"))
    key_col = unique_column_name(docs, "_text")
    residual_matches = (
        find_item_matches(candidate_docs, _ANY_SHINGLE_THRESHOLD)
        .select(pair_key, content_key.alias(key_col))
        .join(original_matches, "pair", "left_semi")
    )
    return (
        docs.withColumn(key_col, content_key)
        .join(save(residual_matches.select(key_col)), key_col, "left_anti")
        .drop(key_col)
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: _SearchConfig,
    max_broadcast_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column (item_ids, containment) and return the DataFrame and that column's name.

    The struct may be null for uncontaminated documents.
    """
    distinct_items = benchmark.select("item_id", text_of()).distinct()
    items = save(distinct_items.withColumn("item", F.monotonically_increasing_id()))
    match_col = unique_column_name(docs, "_found")
    if (
        total(items, F.octet_length(F.concat_ws(" ", "item_id", "text")))
        <= max_broadcast_bytes
    ):
        return (
            repartition_if_small(docs).withColumn(
                match_col, _match_by_index(items, search)
            ),
            match_col,
        )
    keyed_docs = KeyedRows(docs)
    matches = _match_by_join(
        repartition_if_small(keyed_docs.select(text_of())), items, search
    )
    return (
        keyed_docs.attach(
            save(
                matches.select(
                    "row", F.struct("item_ids", "containment").alias(match_col)
                )
            )
        ),
        match_col,
    )


def _match_by_index(items: DataFrame, search: _SearchConfig) -> Column:
    table = items.toArrow()
    index = minhash.ItemIndex(
        table["text"].combine_chunks(),
        search.shingle_words,
        search.threshold,
        search.bits(),
    )
    # Serialize with cloudpickle so the index's code is shipped to the executors, as it is for tasks.
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((table["item_id"].combine_chunks(), index))
    )
    lengths = _shingle_lengths(Counter(index.lengths), search)

    def make_query_fn() -> batches.MeasureFn:
        return partial(_query_index, *cloudpickle.loads(index_broadcast.value), lengths)

    id_type = items.schema["item_id"].dataType.simpleString()
    return batches.measure_texts(
        text_of(), make_query_fn, f"item_ids array<{id_type}>, containment double"
    )


def _shingle_lengths(
    item_counts_by_length: Mapping[int, int], search: _SearchConfig
) -> list[int]:
    """Return the shingle lengths to generate for documents, and warn if any benchmark items have no words."""
    if num_empty_items := item_counts_by_length.get(0):
        logging.getLogger(__name__).warning(
            "%d benchmark items have no words and cannot be searched for.",
            num_empty_items,
        )
    return sorted({*item_counts_by_length, search.shingle_words} - {0})


def _query_index(
    ids: pa.Array, index: minhash.ItemIndex, lengths: list[int], texts: pa.Array
) -> dict[str, object]:
    shingle_sets = minhash.shingle_sets(texts, *lengths)
    matched_items, containments = zip(*map(index.contained, shingle_sets))
    item_indices = _to_list_array(matched_items)
    return {
        "item_ids": pa.ListArray.from_arrays(
            item_indices.offsets, ids.take(item_indices.values)
        ),
        "containment": containments,
    }


def _match_by_join(
    texts: DataFrame, items: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Join document and item signatures and return (row, item_ids, containment) for each contaminated text."""
    item_signatures = _compute_signatures(
        repartition_if_small(items),
        partial(minhash.item_sets, shingle_words=search.shingle_words),
    )
    lengths = _shingle_lengths(
        dict(item_signatures.groupBy("length").count().collect()), search
    )
    searchable_items = item_signatures.filter("length > 0")
    prefilter = texts.sparkSession.sparkContext.broadcast(
        _build_prefilter(searchable_items)
    )
    doc_signatures = _compute_signatures(
        texts,
        lambda chunk: (minhash.shingle_sets(chunk, *lengths), [None] * len(chunk)),
        prefilter,
    )
    doc_signatures = doc_signatures.filter("size(shingles) > 0")
    prefilter.destroy()

    pairs = _candidates(doc_signatures, searchable_items, search).join(
        searchable_items.select("item", "item_id", "shingles"), "item"
    )
    pairs = pairs.join(doc_signatures.selectExpr("row", "shingles AS held"), "row")
    scored_pairs = pairs.withColumn(
        "containment",
        F.size(F.array_intersect("held", "shingles")) / F.size("shingles"),
    )
    matches = scored_pairs.filter(F.col("containment") >= search.threshold).groupBy(
        "row"
    )
    # Wrap IDs in a struct so that collect_list keeps nulls.
    item_ids = F.collect_list(F.struct("item_id"))["item_id"]
    return matches.agg(
        item_ids.alias("item_ids"), F.max("containment").alias("containment")
    )


def _compute_signatures(
    texts: DataFrame, shingle_fn: Callable, prefilter: Broadcast | None = None
) -> DataFrame:
    """Compute and materialize each text's size `partition`, its `shingles` and their `depths`.

    If a prefilter is given, only the shingles that pass it are kept.
    """

    def compute_chunk_signatures(chunk: pa.Array) -> dict[str, object]:
        (shingle_sets, lengths), partitions, shingles, depths = (
            shingle_fn(chunk),
            [],
            [],
            [],
        )
        for hashes in shingle_sets:
            keep_mask = (
                prefilter.value[hashes >> _PREFILTER_SHIFT] >> (hashes & 63) & 1 == 1
                if prefilter
                else slice(None)
            )
            partitions.append(len(hashes).bit_length())
            shingles.append(hashes[keep_mask].view(np.int64))
            depths.append(minhash.depths(hashes)[keep_mask])
        return dict(
            length=lengths,
            partition=partitions,
            shingles=_to_list_array(shingles),
            depths=_to_list_array(depths),
        )

    schema_ddl = "length int, partition byte, shingles array<long>, depths array<byte>"
    signatures = texts.withColumn(
        "text",
        batches.measure_texts(
            F.col("text"), lambda: compute_chunk_signatures, schema_ddl
        ),
    )
    return save(flatten_struct(signatures, "text"))


def _build_prefilter(wanted: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset that accepts every benchmark shingle and rejects most others before the shuffle."""
    hashes_by_word = wanted.select(F.explode("shingles").alias("hash")).groupBy(
        F.shiftrightunsigned("hash", _PREFILTER_SHIFT)
    )
    word_indices, bitmasks = (
        hashes_by_word.agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
        .columns
    )
    bitset = np.zeros(1 << 64 - _PREFILTER_SHIFT, np.int64)
    bitset[word_indices.to_numpy()] = bitmasks.to_numpy()
    return bitset.view(np.uint64)


def _candidates(held: DataFrame, wanted: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return candidate (row, item) pairs from document signatures (`held`) and item signatures (`wanted`).

    A pair is a candidate if its signatures collide in any bin, at the signature length its size partitions require.
    """
    item_shingles = save(_drop_common_shingles(wanted, search.threshold))
    bits = search.bits()
    max_doc_partition = held.agg(F.max("partition")).first()[0] or 0
    min_item_partition = item_shingles.agg(F.min("partition")).first()[0] or 0

    def select_signature_entries(
        shingles: DataFrame, key: str, max_bits: np.ndarray
    ) -> DataFrame:
        longest_signature_entries = shingles.filter(
            F.col("depths") <= F.lit(max_bits)[F.col("partition")]
        )
        return longest_signature_entries.toDF(
            key, f"{key}_partition", f"{key}_depth", "hash"
        )

    doc_entries = select_signature_entries(
        _explode_shingles(held, "row", "partition"),
        "row",
        bits[:, min_item_partition:].max(axis=1),
    )
    item_entries = select_signature_entries(
        item_shingles, "item", bits[: max_doc_partition + 1].max(axis=0)
    )
    bits_lookup = F.array(*map(F.lit, bits))
    is_candidate = (
        F.greatest("row_depth", "item_depth")
        <= bits_lookup[F.col("row_partition")][F.col("item_partition")]
    )
    return (
        many_to_many_join(doc_entries, item_entries, ["hash"])
        .filter(is_candidate)
        .select("row", "item")
        .distinct()
    )


def _drop_common_shingles(wanted: DataFrame, threshold: float) -> DataFrame:
    """Exclude common shingles from candidate generation, using the same rule as `minhash.ItemIndex`.

    Returns (item, partition, depths, shingles), with one row per remaining shingle.
    """
    item_shingles = _explode_shingles(wanted, "item", F.size("shingles").alias("size"))
    common_shingles = (
        item_shingles.groupBy("shingles")
        .count()
        .filter(F.col("count") > minhash.COMMON_SHINGLE_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    min_overlap = F.ceil(threshold * F.col("size") - minhash.ROUNDING_TOLERANCE)
    # Hashes are unsigned but stored as signed longs, so negative values must sort last.
    rank = F.row_number().over(
        item_window.orderBy(F.desc("count"), F.col("shingles") < 0, "shingles")
    )
    flagged_shingles = item_shingles.join(
        common_shingles, "shingles", "left"
    ).withColumn("muted", F.isnotnull("count") & (rank < min_overlap))
    effective_size = F.least(
        F.floor((min_overlap - F.count_if("muted").over(item_window)) / threshold),
        "size",
    )
    with_partition = flagged_shingles.withColumn(
        "partition", F.length(F.bin(effective_size))
    )
    return with_partition.filter("NOT muted").select(
        "item", "partition", "depths", "shingles"
    )


def _explode_shingles(signatures: DataFrame, *columns: Column | str) -> DataFrame:
    zipped = signatures.select(
        *columns, F.arrays_zip("depths", "shingles").alias("entries")
    )
    return zipped.select("*", F.inline("entries")).drop("entries")


def _to_list_array(groups: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        batches.sizes_to_bounds([len(group) for group in groups]),
        np.concatenate(groups),
    )
