"""Near-duplicate detection with SimHash, computing Hamming distances on bit planes.

Identical fingerprints are deduplicated first. Two fingerprints that differ in at most r bits must match on one of
any r + 1 disjoint bit sets, so only fingerprints in the same bucket of such a set are compared. An oversized bucket
is split recursively on its remaining bits, which preserves every edge and keeps the work per task bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.components import connected_components, union_sets
from clausegrid.llm.common.frames import KeyedRows, lookup, save
from clausegrid.llm.common.words import Words
from clausegrid.operators.common.parallelism import (
    repartition_if_small,
    repartition_by_key,
)

SHINGLE_SEED = 42
MAX_BUCKET = 16_384

_BITS = 64
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Add `fingerprint` (64 bits in a long), `component_id` and `is_representative`.

    Documents are linked when their fingerprints differ in at most `radius` bits. `component_id` is the smallest
    `doc_id` in the connected component, and that row is the group's representative. A fingerprint bit is set when
    it is set in more than half of the XXH64 hashes of the text's shingles, so a tie gives 0. Text is
    ASCII-lowercased first. `max_bucket` affects only how the work is partitioned.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint 0 and are linked like
    any other. Among duplicate rows, at most one is a representative. Null ids sort last, so `component_id` is null
    only if no member has an id. Texts are never truncated, and empty input returns an empty result.
    """
    keyed = KeyedRows(docs)
    return keyed.attach(_assign_groups(keyed, shingle_words, radius, max_bucket))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the representative of each group of `near_duplicate_groups`, with its columns unchanged."""
    keyed = KeyedRows(docs)
    return keyed.without(
        save(
            _assign_groups(keyed, shingle_words, radius, MAX_BUCKET).filter(
                "NOT is_representative"
            )
        )
    )


def _assign_groups(
    keyed: KeyedRows, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < _BITS:
        raise ValueError(
            "A shingle needs a word, and the radius must be between 0 and 63."
        )
    simhash = batches.measure_texts(
        F.col("text"),
        lambda: partial(_compute_fingerprints, length=shingle_words),
        "bits long",
    )
    texts = repartition_if_small(keyed.select("doc_id", text_of()))
    members = keyed.with_order(
        save(texts.select("row", "doc_id", simhash["bits"].alias("fingerprint"))),
        "place",
    )
    nodes = save(
        members.groupBy("fingerprint").agg(
            F.min("place").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("uses"),
        )
    )

    buckets = repartition_by_key(
        _buckets(nodes.select("fingerprint", "node"), radius, max_bucket), "bucket"
    )
    edges = buckets.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_edges, radius=radius), "node long, parent long"
    )
    root_ids = nodes.selectExpr("node AS root", "doc_id AS root_id")
    roots = connected_components(edges).join(root_ids, "root")
    labelled = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint",
        "uses",
        "coalesce(root, node) AS root",
        "coalesce(root_id, doc_id) AS component_id",
    )
    return lookup(
        members.select("row", "place", "fingerprint"), save(labelled), "fingerprint"
    ).selectExpr(
        "row", "fingerprint", "component_id", "place = root AS is_representative"
    )


def _compute_fingerprints(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    data, word_bounds = words.spaced()
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    starts = batches.concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, length), counts)
    slices = map(slice, word_bounds[starts].tolist(), (word_bounds[ends] - 1).tolist())
    shingles = map(data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        np.uint64,
        len(starts),
    )

    # A per-text histogram of one hash byte gives the votes for eight bits at once.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    votes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        votes.append(
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ _BITS_OF_BYTE
        )
    return {
        "bits": np.packbits(
            2 * np.hstack(votes) > counts[:, None], bitorder="little"
        ).view(np.int64)
    }


def _buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return (bucket, fingerprint, node) rows such that any two fingerprints within the radius share a bucket.

    A bucket holds the fingerprints that match on the bits of the mask in the `fixed` column.
    """
    # A bucket larger than this has more free bits than the radius, so splitting it makes progress.
    limit = max(max_bucket, 2**radius)
    pending, masks, finished = fingerprints.withColumn("fixed", F.lit(0)), [0], []
    while masks:
        refined_masks = F.coalesce(
            *(
                F.when(F.col("fixed") == mask, F.lit(_refine_masks(mask, radius)))
                for mask in masks
            )
        )
        bucketed = pending.select(
            "fingerprint", "node", F.explode(refined_masks).alias("fixed")
        )
        bucketed = bucketed.withColumn(
            "bucket",
            F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))),
        )
        oversized = save(
            bucketed.groupBy("bucket", "fixed").count().filter(f"count > {limit}")
        )
        # The number of masks depends on the radius and the depth, not on the data.
        masks = [mask for (mask,) in oversized.select("fixed").distinct().collect()]
        if masks:
            pending = save(bucketed.join(oversized, "bucket", "left_semi").distinct())
            bucketed = bucketed.join(oversized, "bucket", "left_anti")
        finished.append(bucketed.drop("fixed"))
    return reduce(DataFrame.unionByName, finished)


def _refine_masks(mask: int, radius: int) -> np.ndarray:
    """Split the bits outside `mask` round-robin into radius + 1 sets, and return `mask` combined with each set."""
    free_bits = np.int64(1) << np.array(
        [bit for bit in range(_BITS) if not mask >> bit & 1]
    )
    return np.array(
        [
            np.bitwise_or.reduce(free_bits[part :: radius + 1], initial=mask)
            for part in range(radius + 1)
        ]
    )


def _find_edges(
    sorted_rows: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket, and emit one edge per linked node rather than one per pair."""
    for table in _iter_complete_buckets(sorted_rows):
        nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        for left, right in find_pairs_within_radius(
            fingerprints, table["bucket"].to_numpy(), radius
        ):
            roots = union_sets(roots, node_indices[left], node_indices[right])
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _iter_complete_buckets(sorted_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no bucket is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in sorted_rows:
        buckets = batch["bucket"].to_numpy()
        if last_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j that share a bucket and are within Hamming distance `radius`.

    `buckets` must be sorted. Fingerprints are bit-sliced in blocks of 64: planes[p, b] holds bit p of every
    fingerprint in block b, one per lane, so each machine word operation updates 64 distances.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )

    starts = np.arange(1, len(buckets) + 1)
    ends = np.searchsorted(buckets, buckets, side="right")
    bounds = batches.sizes_to_bounds(
        np.where(starts < ends, (ends - 1) // _BITS - starts // _BITS + 1, 0)
    )
    for offset in range(0, bounds[-1], _COMPARISONS_PER_BATCH):
        comparison_ids = np.arange(
            offset, min(offset + _COMPARISONS_PER_BATCH, bounds[-1])
        )
        queries = np.searchsorted(bounds, comparison_ids, side="right") - 1
        blocks = starts[queries] // _BITS + comparison_ids - bounds[queries]
        lanes_before = np.maximum(starts[queries] - blocks * _BITS, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * _BITS - ends[queries], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        matches, lanes = _lanes_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        hits, lane = np.nonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        )
        yield queries[matches[hits]], blocks[matches[hits]] * _BITS + lane


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return matching query indices and their lane masks."""
    num_digits = max(radius.bit_length(), 1)
    # Initialize the counters so that they overflow at a distance of radius + 1.
    counters = np.zeros((num_digits, len(queries)), np.uint64)
    counters[[digit for digit in range(num_digits) if not radius >> digit & 1]] = (
        _ALL_LANES
    )
    candidates = np.arange(len(queries))
    for plane in range(0, _BITS, 2):
        first, second = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit and propagates a single carry.
        half_sum = first ^ second
        carry = first & second | counters[0] & half_sum
        counters[0] ^= half_sum
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            candidates, queries, blocks, lanes = (
                candidates[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = counters[:, active]
    return candidates, lanes
