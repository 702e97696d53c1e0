"""Size-partitioned MinHash signatures for containment search over shingle sets.

A short item contained in a long document has a very low Jaccard similarity to it, so no single signature length suits
all documents. Documents and items are therefore partitioned by size, and each pair of partitions uses the shortest
signature that still detects a contained item. Partition p covers sizes in [2^(p - 1), 2^p).

Signatures use one-permutation hashing: the hash range is split into 2^k equal bins, and a set's signature is its
minimum hash in each bin. A document and an item that collide in any bin form a candidate pair.

Boilerplate, such as a prompt template, would make every item containing it a candidate for every document containing
it. An item's most frequent shingles are therefore excluded from candidate generation, though always fewer than a match
requires. To compensate, the item moves to the partition for its reduced effective size, which has a longer signature.

An item shorter than the shingle length becomes a single shingle, and documents are also shingled at that length.
In scripts written without spaces, each character counts as a word.
"""

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clausegrid.llm.common import batches
from clausegrid.llm.common.words import SPACE, Windows, Words, byte_lookup_table

# A shingle that occurs in more than this many items is treated as boilerplate.
COMMON_SHINGLE_THRESHOLD = 16
# Prevents floating-point error from rounding a product such as 0.8 * 15 up past its exact value.
ROUNDING_TOLERANCE = 1e-9

_HASH_BITS = 64
_FILTER_BITS = 22
# Enough for Spark's maximum string length.
_PARTITIONS = 32
_POWERS_OF_TWO = np.uint64(1) << np.arange(_HASH_BITS, dtype=np.uint64)
_PUNCTUATION_AS_SPACE = np.where(
    byte_lookup_table(string.punctuation.encode()), SPACE, np.arange(256)
).astype(np.uint8)
# Code point ranges: general, CJK and full-width punctuation.
_UNICODE_PUNCTUATION_RANGES = (
    (0x2000, 0x203F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)
# Code point ranges: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and three blocks of Han characters.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


def shingle_sets(texts: pa.Array, *lengths: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes for the given shingle lengths."""
    words = _normalize_words(texts)
    for hashes_by_length in zip(*_hash_shingles(words, lengths)):
        yield _sorted_unique(np.concatenate(hashes_by_length))


def item_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return each item's sorted, distinct shingle hashes and its shingle length (0 for an item with no words)."""
    words = _normalize_words(texts)
    lengths = np.minimum(words.counts, shingle_words).tolist()
    hashes_by_length = _hash_shingles(
        words, [max(length, 1) for length in range(max(lengths, default=0) + 1)]
    )
    return [
        _sorted_unique(hashes_by_length[length][item_id])
        for item_id, length in enumerate(lengths)
    ], lengths


def _hash_shingles(words: Words, lengths: Sequence[int]) -> list[list[np.ndarray]]:
    hashes = words.hashes()
    return [
        np.split(windows.hashes, windows.bounds[1:])[:-1]
        for windows in (Windows(words, n, hashes) for n in lengths)
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    return hashes[batches.run_starts(hashes)]


def _normalize_words(texts: pa.Array) -> Words:
    data, bounds = batches.from_binary(pc.utf8_lower(texts), np.uint8)
    data = _PUNCTUATION_AS_SPACE.take(data)
    char_starts = np.flatnonzero(data >= 0xE0)
    byte_lengths = 3 + (data[char_starts] >= 0xF0)
    code_points = np.frombuffer(
        data[batches.concat_ranges(char_starts, byte_lengths)]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )

    def is_in_ranges(ranges: Sequence[tuple[int, int]]) -> np.ndarray:
        return np.any(
            [(first <= code_points) & (code_points <= last) for first, last in ranges],
            axis=0,
        )

    is_punctuation = is_in_ranges(_UNICODE_PUNCTUATION_RANGES)
    is_unspaced = is_in_ranges(_UNSPACED_SCRIPT_RANGES)
    data[
        batches.concat_ranges(char_starts[is_punctuation], byte_lengths[is_punctuation])
    ] = SPACE
    if is_unspaced.any():
        split_offsets = np.union1d(
            char_starts[is_unspaced], (char_starts + byte_lengths)[is_unspaced]
        )
        data = np.insert(data, split_offsets, SPACE)
        bounds = bounds + np.searchsorted(split_offsets, bounds)
    return Words(batches.to_binary(data, bounds))


def depths(shingles: np.ndarray) -> np.ndarray:
    """Return, for each sorted hash, the smallest k at which it appears in the signature with 2^k bins.

    This is the first bit where it differs from the previous hash, so the array encodes a set's signatures for all k.
    """
    hash_depths = np.ones(len(shingles), np.int8)
    hash_depths[1:] = (
        _HASH_BITS
        + 1
        - np.searchsorted(_POWERS_OF_TWO, shingles[1:] ^ shingles[:-1], side="right")
    )
    return hash_depths


def signature_bits(
    document_size: int, item_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the smallest k for which 2^k bins meet `miss_rate`, given a maximum document size and a minimum item size."""
    min_overlap = math.ceil(threshold * item_size - ROUNDING_TOLERANCE)
    # Upper bound on the union: at most a fraction 1 - threshold of a contained item lies outside the document.
    max_union_size = document_size / threshold
    for bits in range(1, _HASH_BITS):
        hashes_per_bin = max_union_size / 2**bits
        bin_min_probability = -math.expm1(-hashes_per_bin) / hashes_per_bin
        if (1 - bin_min_probability) ** min_overlap <= miss_rate:
            return bits
    return _HASH_BITS


def bits_by_partitions(threshold: float, miss_rate: float) -> np.ndarray:
    """Build a `signature_bits` lookup table indexed by [document partition, item partition]."""
    sizes = [2**partition for partition in range(_PARTITIONS)]
    return np.array(
        [
            [
                signature_bits(doc_limit, item_limit // 2, threshold, miss_rate)
                for item_limit in sizes
            ]
            for doc_limit in sizes
        ]
    )


class ItemIndex:
    """Inverted index of item signatures, keyed by hash value. `lengths` holds each item's shingle length."""

    def __init__(
        self, texts: pa.Array, shingle_words: int, threshold: float, bits: np.ndarray
    ):
        hash_sets, self.lengths = item_sets(texts, shingle_words)
        hash_sets = hash_sets or [np.empty(0, np.uint64)]
        self.shingles = np.concatenate(hash_sets)
        self.sizes = np.array([len(shingles) for shingles in hash_sets])
        self.bounds = batches.sizes_to_bounds(self.sizes)
        self.threshold = threshold
        self.bits = bits

        min_overlap = np.ceil(threshold * self.sizes - ROUNDING_TOLERANCE).astype(
            np.int64
        )
        is_excluded = self._stock_phrases(min_overlap - 1)
        effective_sizes = np.minimum(
            np.floor(
                (min_overlap - batches.group_sums(is_excluded, self.bounds)) / threshold
            ),
            self.sizes,
        )
        self.partitions = np.array(
            [int(size).bit_length() for size in effective_sizes.tolist()]
        )

        order = np.argsort(self.shingles)
        order = order[~is_excluded[order]]
        self.values, self.items = (
            self.shingles[order],
            batches.group_indices(self.bounds)[order],
        )
        self.depths = np.concatenate([depths(shingles) for shingles in hash_sets])[
            order
        ]
        self.occupied = np.zeros(1 << _FILTER_BITS, bool)
        self.occupied[self.values >> _HASH_BITS - _FILTER_BITS] = True

    def _stock_phrases(self, max_excluded: np.ndarray) -> np.ndarray:
        """Flag each item's most frequent boilerplate shingles, up to `max_excluded`. Ties go to the lower hash."""
        _, inverse, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        frequencies = counts[inverse]
        item_ids = batches.group_indices(self.bounds)
        ranks = np.empty(len(item_ids), np.int64)
        ranks[np.lexsort((-frequencies, item_ids))] = (
            np.arange(len(item_ids)) - self.bounds[item_ids]
        )
        return (frequencies > COMMON_SHINGLE_THRESHOLD) & (
            ranks < max_excluded[item_ids]
        )

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return the items that collide with the document in any bin, at the signature length for their partitions."""
        probes = np.flatnonzero(self.occupied[shingles >> _HASH_BITS - _FILTER_BITS])
        starts, ends = (
            np.searchsorted(self.values, shingles[probes], side)
            for side in ("left", "right")
        )
        if np.array_equal(starts, ends):
            return probes[:0]
        entries = batches.concat_ranges(starts, ends - starts)
        item_ids = self.items[entries]
        doc_depths = np.repeat(depths(shingles)[probes], ends - starts)
        bits = self.bits[len(shingles).bit_length(), self.partitions[item_ids]]
        return np.unique(item_ids[np.maximum(doc_depths, self.depths[entries]) <= bits])

    def contained(self, shingles: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the candidates whose exact containment meets the threshold, and their highest score (0 if none)."""
        item_ids = self.candidates(shingles)
        if not len(item_ids):
            return item_ids, 0.0
        item_shingles = self.shingles[
            batches.concat_ranges(self.bounds[item_ids], self.sizes[item_ids])
        ]
        in_document = (
            shingles.take(np.searchsorted(shingles, item_shingles), mode="clip")
            == item_shingles
        )
        containment = (
            batches.group_sums(
                in_document, batches.sizes_to_bounds(self.sizes[item_ids])
            )
            / self.sizes[item_ids]
        )
        is_match = containment >= self.threshold
        return item_ids[is_match], containment[is_match].max(initial=0.0)
