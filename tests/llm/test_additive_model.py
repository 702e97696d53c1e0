"""Test the quality model's features, fit and scores against a row-wise reference with exhaustive split search."""

import math
import random
import string
from bisect import bisect_left
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from clausegrid.llm.quality import additive_model
from clausegrid.llm.quality.classifier import score_quality
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records, words

PENALTY, RATE = 5, 0.1


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def bin_features(rows, n_bins):
    columns = map(sorted, zip(*rows))
    bin_edges = [
        sorted({column[(len(rows) - 1) * n // n_bins] for n in range(1, n_bins)})
        for column in columns
    ]
    return [
        [bisect_left(edges, value) for edges, value in zip(bin_edges, row)]
        for row in rows
    ]


class RowBooster:
    """Cyclic boosting that keeps log-odds per row instead of tables, and sums over rows instead of histograms."""

    def __init__(self, labels):
        self.labels = labels
        self.all_rows = range(len(labels))
        self._settle(
            [math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))]
            * len(labels)
        )

    def boost(self, bins, terms, cycles):
        for features in terms * cycles:
            steps = self._tree(bins, self.all_rows, features, 2)
            self._settle(
                [logit + RATE * steps[row] for row, logit in enumerate(self.log_odds)]
            )

    def promise(self, bins, features):
        return sum(
            self.slopes[row] * step
            for row, step in self._tree(bins, self.all_rows, features, 2).items()
        )

    def _settle(self, log_odds):
        self.log_odds, probs = log_odds, list(map(logistic, log_odds))
        self.slopes = [label - prob for label, prob in zip(self.labels, probs)]
        self.curvatures = [prob * (1 - prob) for prob in probs]

    def _step(self, rows):
        return sum(self.slopes[row] for row in rows) / (
            sum(self.curvatures[row] for row in rows) + PENALTY
        )

    def _gain(self, rows):
        return sum(self.slopes[row] for row in rows) * self._step(rows)

    def _tree(self, bins, rows, features, depth):
        def iter_splits(subset, feature):
            for threshold in sorted({bins[row][feature] for row in subset})[:-1]:
                yield [
                    [row for row in subset if (bins[row][feature] > threshold) == above]
                    for above in (False, True)
                ]

        def lookahead_gain(side, others):
            return max(
                [
                    self._gain(side),
                    *(
                        sum(map(self._gain, split))
                        for f in others
                        for split in iter_splits(side, f)
                    ),
                ]
            )

        candidates = [(self._gain(rows), None)]
        for feature in features if depth else ():
            others = set(features) - {feature} if depth > 1 else ()
            candidates += [
                (sum(lookahead_gain(side, others) for side in split), split)
                for split in iter_splits(rows, feature)
            ]
        _, best_split = max(candidates, key=lambda candidate: candidate[0])
        if best_split is None:
            return dict.fromkeys(rows, self._step(rows))
        return self._tree(bins, best_split[0], features, depth - 1) | self._tree(
            bins, best_split[1], features, depth - 1
        )


def extract_features(text):
    def count_repeated_tokens(n):
        ngrams = list(zip(*(tokens[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(n)
            }
        )

    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    chars = "".join(tokens)
    word_bytes = [len(word.encode()) for word in tokens]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".",
        ",;:",
        "!?",
        "#$%&*+/<=>@[\\]^_`{|}~",
    )
    char_counts = [
        *(sum(map(chars.count, members)) for members in char_classes),
        sum(ord(c) > 127 for c in chars),
    ]
    word_stats = [
        len(chars),
        sum(size <= 3 for size in word_bytes),
        sum(size >= 15 for size in word_bytes),
    ]
    word_stats += [
        sum(a == b for a, b in pairwise(tokens)),
        count_repeated_tokens(1),
        count_repeated_tokens(5),
    ]
    return [
        *(count / max(len(chars), 1) for count in char_counts),
        len(tokens),
        *(count / max(len(tokens), 1) for count in word_stats),
        *(
            count / max(len(lines), 1)
            for count in (len(tokens), len(lines) - len(set(lines)))
        ),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_fit_matches_row_wise_boosting(seed):
    rng = random.Random(seed)
    rows = [(rng.gauss(), rng.randrange(4), rng.random(), 1.0) for _ in range(150)]
    labels = [
        logistic(2 * a + 6 * (b - 1.5) * (c - 0.5) + rng.gauss()) for a, b, c, _ in rows
    ]
    booster = RowBooster(labels)
    coarse_bins = bin_features(rows, 16)
    booster.boost(
        bin_features(rows, 128), [(feature,) for feature in range(4)], cycles=4
    )
    pair_gains = {
        pair: booster.promise(coarse_bins, pair) for pair in combinations(range(4), 2)
    }
    top_gains = sorted(pair_gains.values(), reverse=True)[:2]

    model = additive_model.fit(
        np.array(rows), np.array(labels), pairs=2, cycles=4, learning_rate=RATE
    )
    # Pairs tie if their trees split only on a shared feature, and may then be selected in any order.
    pairs = [term.features for term in model.terms[4:]]
    assert [pair_gains.pop(pair) for pair in pairs] == pytest.approx(top_gains)
    booster.boost(coarse_bins, pairs, cycles=4)
    assert model.log_odds(np.array(rows)) == pytest.approx(booster.log_odds)


def test_scores_match_table_lookups_on_reference_features(spark):
    def compute_expected_score(text):
        values = np.float32(extract_features(text)).tolist()
        log_odds = model.intercept
        for term in model.terms:
            log_odds += term.table[
                tuple(
                    sum(edges < values[f])
                    for f, edges in zip(term.features, term.edges)
                )
            ]
        return logistic(log_odds)

    # Add noise to the synthetic text so that every feature varies.
    rng, noise = random.Random(0), [
        "LOUD ",
        "2024 ",
        "wow! ",
        "#$% ",
        "é漢 ",
        "x" * 20 + " ",
        "\nbuy it now today\n",
    ]
    texts = [
        prose(n, rng.randrange(80))
        + " "
        + "".join(rng.choices(noise, k=rng.randrange(20)))
        for n in range(80)
    ]
    model = additive_model.fit(
        np.float32([extract_features(text) for text in texts]),
        np.arange(80) % 2,
        cycles=5,
    )
    texts += [row[1] for row in support.make_edge_case_documents()]
    results = collect_records(
        score_quality(
            make_df(spark, [(text,) for text in texts], pa.schema({"text": "string"})),
            model,
        )
    )
    assert len(results) == len(texts)
    assert [row["score"] for row in results] == pytest.approx(
        [compute_expected_score(row["text"]) for row in results]
    )
