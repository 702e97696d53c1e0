"""Sentence splitting and word normalization that reverses simple obfuscation.

Words are lowercased and stripped of everything but letters, marks and digits, so "I.d.i.o.t" becomes "idiot". So does
"i d i o t", because consecutive single characters are merged. Unicode NFKC normalization maps full-width, bold and
circled letters and unusual spaces to their plain forms, and diacritics that do not compose into a letter, such as a
strike-through, are removed. A sentence ends at a line break, after ".", "!" or "?", or after MAX_SENTENCE_WORDS words.
Texts are never truncated.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clausegrid.llm.common import batches
from clausegrid.llm.common.words import NEWLINE, Words, byte_lookup_table

MAX_SENTENCE_WORDS = 32
# Longer words, such as clauses in scripts without spaces, are split into windows of this length with 50% overlap.
MAX_WORD_CHARS = 24

_ENDS_SENTENCE = byte_lookup_table(b".!?")
_IGNORED_CHARS_PATTERN = r"[^\pL\pM\pN]+|[\x{0300}-\x{036F}\x{FE00}-\x{FE0F}]+"


class Sentences(NamedTuple):
    """Dictionary-encoded sentences. Word i is vocabulary[words[i]], and `bounds` holds the sentence offsets."""

    vocabulary: list[str]
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Sentences":
        words = lists.flatten().dictionary_encode()
        bounds = batches.sizes_to_bounds(lists.value_lengths().to_numpy())
        return cls(_to_string_list(words.dictionary), words.indices.to_numpy(), bounds)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds, pa.array(self.vocabulary, pa.string()).take(self.words)
        )


def split_sentences(texts: pa.Array) -> tuple[Sentences, np.ndarray]:
    """Split non-null texts into sentences and return them with the offsets that group them by text."""
    tokens = Words(_normalize_unicode(texts))
    encoded = tokens.strings().dictionary_encode()
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary.view(pa.large_string())),
        _IGNORED_CHARS_PATTERN,
        "",
    )
    vocabulary = _to_string_list(cleaned)
    lengths = pc.utf8_length(cleaned).to_numpy()
    word_ids = encoded.indices.to_numpy()

    # Every text ends in a line break, so sentences never span two texts.
    line_breaks = np.zeros(len(word_ids) + 1, np.int64)
    line_breaks[
        np.searchsorted(tokens.starts, np.flatnonzero(tokens.data == NEWLINE))
    ] = 1
    line_ids = np.cumsum(line_breaks)
    sentence_ids = line_ids + batches.sizes_to_bounds(
        _ENDS_SENTENCE[tokens.data[tokens.ends - 1]]
    )

    positions = np.flatnonzero(lengths[word_ids])
    continues = _continues_spelled_word(
        lengths[word_ids[positions]] == 1, line_ids[positions], sentence_ids[positions]
    )
    word_ids = _merge_word_runs(vocabulary, word_ids[positions], continues)
    positions = positions[~continues]
    word_ids, positions = _window_long_words(vocabulary, word_ids, positions)

    is_start = batches.run_starts(sentence_ids[positions])
    index_in_sentence = (
        np.arange(len(word_ids)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
    )
    starts = np.flatnonzero(index_in_sentence % MAX_SENTENCE_WORDS == 0)
    return Sentences(
        vocabulary, word_ids, np.append(starts, len(word_ids))
    ), np.searchsorted(positions[starts], tokens.bounds)


def _normalize_unicode(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization. Python's implementation has a fast path for already normalized text."""
    return pa.array(
        [unicodedata.normalize("NFKC", text) for text in _to_string_list(texts)],
        texts.type,
    )


def _continues_spelled_word(
    is_single: np.ndarray, line_ids: np.ndarray, sentence_ids: np.ndarray
) -> np.ndarray:
    """Flag single characters that follow another on the same line. A sentence end breaks an unpunctuated run."""
    follows = is_single & np.roll(is_single, 1) & ~batches.run_starts(line_ids)
    after_stop = batches.run_starts(sentence_ids)
    return follows & ~(after_stop & np.roll(follows & ~after_stop, 1))


def _merge_word_runs(
    vocabulary: list[str], word_ids: np.ndarray, continues: np.ndarray
) -> np.ndarray:
    """Merge each word with its continuations, appending the merged words to `vocabulary`."""
    in_run = continues | np.roll(continues, -1)
    run_starts = np.flatnonzero(in_run & ~continues)
    runs = np.split(word_ids[in_run], np.flatnonzero(~continues[in_run]))[1:]
    word_ids[run_starts] = len(vocabulary) + np.arange(len(run_starts))
    vocabulary += [
        "".join([vocabulary[word_id] for word_id in run.tolist()]) for run in runs
    ]
    return word_ids[~continues]


def _window_long_words(
    vocabulary: list[str], word_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each long word with overlapping windows, appending the windows to `vocabulary`."""
    first_ids = np.arange(len(vocabulary))
    counts = np.ones(len(vocabulary), np.int64)
    stride = MAX_WORD_CHARS // 2
    for index in np.flatnonzero(
        np.fromiter(map(len, vocabulary), np.int64) > MAX_WORD_CHARS
    ):
        word = vocabulary[index]
        windows = [
            word[start : start + MAX_WORD_CHARS]
            for start in range(0, len(word) - stride, stride)
        ]
        vocabulary[index], first_ids[index], counts[index] = (
            windows[0],
            len(vocabulary),
            len(windows),
        )
        vocabulary += windows
    return batches.concat_ranges(first_ids[word_ids], counts[word_ids]), np.repeat(
        positions, counts[word_ids]
    )


def _to_string_list(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()
