"""Tokenizer fertility metrics, computed with public tokenizer vocabularies.

Prose in a given language has a stable characters-per-token ratio and diverse tokens. Encoded data needs more tokens
per character, broken encodings trigger byte fallback, and lists, padding and spam repeat a small set of tokens.
"""

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from clausegrid.llm.common import batches
from clausegrid.llm.common.words import Words

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
ENTROPY_WINDOW = 256

# The main Unicode blocks of each script, as ranges of code points.
SCRIPTS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF)],
    "Hangul": [(0xAC00, 0xD7AF)],
}
OTHER_SCRIPT = "Other"

_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


class Vocabulary(NamedTuple):
    """The content of a SentencePiece `.model` file or of a `.tiktoken` file of byte-level ranks."""

    name: str
    content: bytes


def read_vocabulary(path: str | Path) -> Vocabulary:
    if Path(path).suffix not in (".model", ".tiktoken"):
        raise ValueError(f"{path} is neither a .model nor a .tiktoken file.")
    return Vocabulary(Path(path).name, Path(path).read_bytes())


class _SentencePieceEncoder:
    """A SentencePiece encoder. Byte pieces and the unknown piece count as fallback tokens."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.is_fallback = np.array(
            [
                model.IsByte(token) or model.IsUnknown(token)
                for token in range(len(model))
            ]
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-word offsets."""
        tokens = self._model.encode(words, num_threads=1)
        tokens_per_word = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return np.fromiter(
            chain.from_iterable(tokens), np.int32
        ), batches.sizes_to_bounds(tokens_per_word)


class _ByteBpeEncoder:
    """A byte-level BPE encoder. Tokens containing a partial UTF-8 character count as fallback tokens."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._sizes, self.is_fallback = (
            np.zeros(max(ranks.values()) + 1, dtype) for dtype in (np.int64, bool)
        )
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self.is_fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-word offsets. Tokens never cross word boundaries."""
        text = " ".join(["", *words])
        tokens = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        space_offsets = np.flatnonzero(
            np.frombuffer(f"{text} ".encode(), np.uint8) == ord(" ")
        )
        return tokens, np.searchsorted(
            batches.sizes_to_bounds(self._sizes[tokens]), space_offsets
        )


class FertilityMeter:
    """Computes fertility metrics for several vocabularies. Words are encoded independently, once per distinct word."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._encoders = [
            (_SentencePieceEncoder if name.endswith(".model") else _ByteBpeEncoder)(
                content
            )
            for name, content in vocabularies
        ]

    def measure(self, words: Words) -> np.ndarray:
        """Return the MEASURES as an array indexed by (text, metric, vocabulary). All are 0 for a text with no words.

        Only characters within words are counted. Entropy is computed over evenly sized windows of at most
        ENTROPY_WINDOW tokens and normalised by its maximum, so it is comparable across text lengths.
        """
        char_counts = words.count_characters()
        dict_encoded = words.strings().dictionary_encode()
        distinct_words = (
            dict_encoded.dictionary.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        word_ids = dict_encoded.indices.to_numpy()

        metrics = np.zeros((len(words.counts), len(MEASURES), len(self._encoders)))
        for vocab_index, encoder in enumerate(self._encoders):
            dict_tokens, dict_bounds = encoder.encode(distinct_words)
            tokens_per_word = np.diff(dict_bounds)[word_ids]
            tokens = dict_tokens[
                batches.concat_ranges(dict_bounds[word_ids], tokens_per_word)
            ]
            bounds = batches.sizes_to_bounds(tokens_per_word)
            bounds = bounds[words.bounds]
            token_counts = np.maximum(np.diff(bounds), 1)
            fallback_counts = batches.group_sums(encoder.is_fallback[tokens], bounds)
            metrics[:, :, vocab_index] = np.column_stack(
                [
                    char_counts / token_counts,
                    fallback_counts / token_counts,
                    _entropy(tokens, bounds),
                ]
            )
        return metrics


def _entropy(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    token_counts = np.diff(bounds)
    window_counts = -(-token_counts // ENTROPY_WINDOW)
    window_bounds = batches.sizes_to_bounds(window_counts)
    text_indices = batches.group_indices(window_bounds)
    window_sizes = (
        token_counts[text_indices]
        + batches.concat_ranges(np.zeros_like(window_counts), window_counts)
    ) // window_counts[text_indices]

    keys = np.repeat(np.arange(len(window_sizes)) << 32, window_sizes)
    keys |= tokens
    keys.sort()
    run_starts = np.flatnonzero(batches.run_starts(keys))
    n_log_n = np.arange(ENTROPY_WINDOW + 1) * np.log2(
        np.maximum(np.arange(ENTROPY_WINDOW + 1), 1)
    )
    redundant_bits = batches.group_sums(
        n_log_n[np.diff(run_starts, append=len(keys))],
        np.searchsorted(run_starts, bounds),
    )
    max_bits = batches.group_sums(n_log_n[window_sizes], window_bounds)
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)


def detect_dominant_scripts(words: Words) -> np.ndarray:
    """Return the script with the most letters in each text. Ties are broken by the order of SCRIPTS."""
    script_lookup = np.full(0x10000, len(SCRIPTS), np.uint8)
    for index, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            script_lookup[first : last + 1] = index

    lead_byte_offsets = np.flatnonzero((words.data >= 0xC0) & (words.data < 0xF0))
    first, second, third = (
        words.data.take(lead_byte_offsets + i, mode="clip").astype(np.int64)
        for i in range(3)
    )
    two_byte_code_points = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.where(
        first < 0xE0,
        two_byte_code_points,
        (two_byte_code_points << 6 | third & 0x3F) & 0xFFFF,
    )
    letter_counts = np.zeros((len(words.counts), len(SCRIPTS) + 1), np.int64)
    np.add.at(
        letter_counts,
        (
            np.searchsorted(words.byte_bounds, lead_byte_offsets, side="right") - 1,
            script_lookup[code_points],
        ),
        1,
    )
    letter_counts[:, 0] += words.count_bytes(
        (words.data | 0x20) - np.uint8(ord("a")) < 26
    )
    return np.array([*SCRIPTS, OTHER_SCRIPT])[
        np.where(letter_counts.any(1), letter_counts.argmax(1), len(SCRIPTS))
    ]
