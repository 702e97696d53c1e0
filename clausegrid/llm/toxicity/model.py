"""A sentence-level kernel SVM, approximated with a small set of landmark words (the Nystrom method).

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. A sentence's margin
therefore decomposes into per-word scores, which can be cached instead of recomputed against the landmarks.
"""

import json
import random
import string
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa

from clausegrid.llm.common import batches
from clausegrid.llm.toxicity.kernel import Landmarks, SubsequenceKernel
from clausegrid.llm.toxicity.sentences import Sentences
from clausegrid.llm.toxicity.svm import fit_svm

_WORD_CACHE_SIZE = 500_000
_SENTENCES_PER_BATCH = 1024

WordScorer = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier whose margin is `bias` plus the weighted kernel values between words and `landmarks`.

    A positive margin means the sentence is toxic. The log-odds are `slope` times the margin.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    bias: float = -1.0
    slope: float = 1.0

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: list[str],
        sentences: pa.ListArray,
        labels: np.ndarray,
        cost: float,
    ) -> "ToxicityModel":
        """Train on tokenized sentences, labelled 1 for toxic and -1 for non-toxic."""
        index = Landmarks(kernel, landmarks)
        basis = index.nystrom_basis().astype(np.float32)
        features = np.empty((len(sentences), basis.shape[1]), np.float32)
        for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
            vocabulary, word_ids, bounds = Sentences.from_lists(
                sentences.slice(start, _SENTENCES_PER_BATCH)
            )
            similarities = np.concatenate(
                list(index.similarities(vocabulary)), dtype=np.float32
            )
            sentence_sums = [
                similarities[ids].sum(axis=0)
                for ids in np.split(word_ids, bounds[1:-1])
            ]
            features[start : start + _SENTENCES_PER_BATCH] = (
                np.array(sentence_sums) @ basis
            )
        weights, bias = fit_svm(features, labels, cost)
        return cls(kernel, landmarks, (basis @ weights).tolist(), bias)

    def word_valuer(self) -> WordScorer:
        """Return a function that scores each word's contribution to the margin, using a bounded cache."""
        index = Landmarks(self.kernel, self.landmarks)
        weights = np.array(self.weights)
        cache = {}

        def score_words(words: list[str]) -> np.ndarray:
            if len(cache) > _WORD_CACHE_SIZE:
                cache.clear()
            scores = np.fromiter(
                map(cache.get, words, repeat(np.nan)), np.float64, len(words)
            )
            misses = [words[i] for i in np.flatnonzero(np.isnan(scores)).tolist()]
            if new := list(dict.fromkeys(misses)):
                cache.update(
                    zip(
                        new,
                        np.concatenate(
                            [batch @ weights for batch in index.similarities(new)]
                        ).tolist(),
                    )
                )
                scores[np.isnan(scores)] = list(map(cache.get, misses))
            return scores

        return score_words

    def margins(self, sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
        """Compute each sentence's margin from the scores of the vocabulary words."""
        return self.bias + batches.group_sums(
            word_scores[sentences.words], sentences.bounds
        )

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(self.slope * margins / 2)) / 2

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        fields = json.loads(text)
        return cls(**fields | {"kernel": SubsequenceKernel(**fields["kernel"])})


def generate_obfuscated_examples(
    words: list[str], clean_sentences: list[list[str]], rng: random.Random
) -> list[list[str]]:
    """Insert a random letter or digit into each toxic word of 4+ characters and append it to a clean sentence."""

    def obfuscate(word: str) -> str:
        position = rng.randint(1, len(word))
        return (
            word[:position]
            + rng.choice(string.ascii_lowercase + string.digits + word)
            + word[position:]
        )

    return [
        [*rng.choice(clean_sentences), obfuscate(word)]
        for word in words
        if len(word) > 3
    ]
