"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between many words and a few landmarks.

Two words are similar to the extent that they share three-character subsequences, contiguous or not. Each skipped
character multiplies an occurrence's weight by `decay`, and at most `max_gaps` are skipped, which makes the cost
linear in word length. Both word boundaries count as characters. For example, "idxiot" remains similar to "idiot".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clausegrid.llm.common import batches
from clausegrid.llm.common.words import mix_bits

# Each occurrence is packed into one integer sort key: word index, subsequence hash and gap count.
_WORD_BITS, _HASH_BITS, _GAP_BITS = 9, 51, 4


class Spectrum(NamedTuple):
    """The distinct subsequences of a batch of words, with word indices and weights (L2-normalized per word)."""

    words: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """The normalized kernel to the power of `sharpness`, so that weak similarities do not add up over a sentence."""

    decay: float = 0.8
    max_gaps: int = 2
    sharpness: int = 4

    def __post_init__(self):
        if not (
            0 < self.decay <= 1
            and 0 <= self.max_gaps < 2**_GAP_BITS
            and self.sharpness >= 1
        ):
            raise ValueError(
                f"The decay must be in (0, 1], the gaps below {2**_GAP_BITS} and the sharpness positive."
            )

    def spectra(self, words: list[str]) -> Iterator[tuple[int, Spectrum]]:
        """Yield the size and spectrum of each batch of words. Words must be non-empty."""
        for start in range(0, len(words), 2**_WORD_BITS):
            batch = words[start : start + 2**_WORD_BITS]
            yield len(batch), self._spectrum(batch)

    def _spectrum(self, words: list[str]) -> Spectrum:
        characters = np.frombuffer(
            f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        char_word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        first, second, third = (
            mix_bits(3 * characters + position) >> 64 - _HASH_BITS << _GAP_BITS
            for position in (1, 2, 3)
        )
        first |= char_word_ids << 64 - _WORD_BITS

        packed_keys = []
        for gaps in range(self.max_gaps + 1):
            count = max(len(characters) - gaps - 2, 0)
            endpoint_keys, within_word = (
                first[:count] ^ third[gaps + 2 :] | gaps,
                char_word_ids[:count] == char_word_ids[gaps + 2 :],
            )
            packed_keys += [
                (endpoint_keys ^ second[middle : middle + count])[within_word]
                for middle in range(1, gaps + 2)
            ]
        occurrences = np.concatenate(packed_keys)
        occurrences.sort()

        is_run_start = batches.run_starts(occurrences >> _GAP_BITS)
        gap_weights = (self.decay ** np.arange(self.max_gaps + 1)).take(
            occurrences.view(np.int64) & 2**_GAP_BITS - 1
        )
        distinct = occurrences[is_run_start] >> _GAP_BITS
        weights = np.bincount(np.cumsum(is_run_start) - 1, gap_weights)
        word_ids = (distinct >> _HASH_BITS).view(np.int64)
        return Spectrum(
            word_ids,
            distinct & 2**_HASH_BITS - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Reference words that all other words are compared with, stored in an inverted index by subsequence."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel, self.words = kernel, words
        spectra = [Spectrum(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))]
        for batch_index, (_, spectrum) in enumerate(kernel.spectra(words)):
            spectra.append(
                spectrum._replace(words=spectrum.words + (batch_index << _WORD_BITS))
            )
        landmark_ids, subsequences, weights = map(np.concatenate, zip(*spectra))
        order = np.argsort(subsequences, kind="stable")
        self._subsequences, self._firsts, self._counts = np.unique(
            subsequences[order], return_index=True, return_counts=True
        )
        self._holders = landmark_ids[order]
        self._weights = weights[order]

    def similarities(self, words: list[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between words (rows) and landmarks (columns), a few hundred rows at a time."""
        for size, spectrum in self.kernel.spectra(words):
            indices = (
                pc.index_in(spectrum.subsequences, pa.array(self._subsequences))
                .fill_null(-1)
                .to_numpy()
            )
            matched = np.flatnonzero(indices >= 0)
            counts = self._counts[indices[matched]]
            postings = batches.concat_ranges(self._firsts[indices[matched]], counts)
            flat_indices = (
                np.repeat(spectrum.words[matched] * len(self.words), counts)
                + self._holders[postings]
            )
            products = (
                np.repeat(spectrum.weights[matched], counts) * self._weights[postings]
            )
            cosines = np.bincount(
                flat_indices, products, size * len(self.words)
            ).reshape(size, len(self.words))
            yield _power_by_squaring(
                cosines.astype(np.float64, copy=False), self.kernel.sharpness
            )

    def nystrom_basis(self) -> np.ndarray:
        """Return the matrix that projects similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(self.similarities(self.words)))
        )
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _power_by_squaring(values: np.ndarray, exponent: int) -> np.ndarray:
    """Raise `values` to `exponent` by squaring in place, which is many times faster than NumPy's general power."""
    if exponent == 1:
        return values
    if exponent % 2:
        return values * _power_by_squaring(values.copy(), exponent - 1)
    return _power_by_squaring(np.square(values, out=values), exponent // 2)
