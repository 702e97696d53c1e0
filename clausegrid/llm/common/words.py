"""Vectorized word tokenization and hashing that operates directly on UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clausegrid.llm.common.batches import (
    sizes_to_bounds,
    from_binary,
    group_sums,
    is_repeated,
    group_indices,
    concat_ranges,
    to_binary,
)

SPACE, NEWLINE = 0x20, 0x0A

# Words of up to this many bytes use the vectorized hash, which consumes eight bytes per step.
_SHORT_WORD_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# SplitMix64 multipliers.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


class Words:
    """Whitespace-delimited words for a batch of non-null texts.

    `data` holds the concatenated texts, each followed by a newline, and `byte_bounds` holds their byte offsets.
    Word i is data[starts[i]:ends[i]]. `bounds` holds the word offsets of each text, and `counts` its word count.
    """

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.data, self.byte_bounds = from_binary(terminated_texts, np.uint8)
        self.in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary(
            self.data[self.in_word], sizes_to_bounds(self.ends - self.starts)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by a single space, and the per-word bounds."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        bounds = sizes_to_bounds(self.ends - self.starts + 1)
        data[bounds[1:] - 1] = SPACE
        return data, bounds

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over `data`."""
        return group_sums(mask, self.byte_bounds)

    def count_characters(self) -> np.ndarray:
        """Count the Unicode code points in each text's words."""
        return self.count_bytes(self.in_word & (self.data & 0xC0 != 0x80))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * _GOLDEN
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix_bits(hashes[pending] ^ block)
            pending = np.flatnonzero(sizes > offset + 8)
        for word_index in pending:
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


class Windows:
    """Sliding windows of `length` consecutive words (n-grams) that do not cross text boundaries.

    Window i has hash `hashes[i]` and starts at word `firsts[i]`. `bounds` holds the window offsets of each text.
    """

    def __init__(
        self, words: Words, length: int, word_hashes: np.ndarray | None = None
    ):
        word_hashes = words.hashes() if word_hashes is None else word_hashes
        counts = np.maximum(words.counts - length + 1, 0)
        self.length = length
        self.bounds = sizes_to_bounds(counts)
        self.firsts = concat_ranges(words.bounds[:-1], counts)
        rolling_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            rolling_hashes *= _GOLDEN
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        self.hashes = mix_bits(rolling_hashes[self.firsts])

    def count_repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by a window occurring more than once in that text."""
        text_indices = group_indices(self.bounds)
        is_duplicate = is_repeated(self.hashes + text_indices.astype(np.uint64))
        newly_covered = np.minimum(
            np.diff(self.firsts[is_duplicate], prepend=-self.length), self.length
        )
        return np.bincount(
            text_indices[is_duplicate], newly_covered, len(self.bounds) - 1
        ).astype(np.int64)


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text, and how many of those duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, index] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
