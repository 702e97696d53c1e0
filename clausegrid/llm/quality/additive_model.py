"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are an intercept plus one lookup table per feature and one per selected feature pair. Tables are
learned by cyclic boosting: each is updated in turn with a shrunken shallow tree fitted only on its own features.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations
from typing import Self

import numpy as np

_MAIN_BINS, _PAIR_BINS = 128, 16
_TREE_DEPTH = 2
_L2_REGULARIZATION = 5.0


@dataclass
class Term:
    """A lookup table of log-odds over the bins of one or two features. `edges` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table. A value on a bin edge falls in the lower bin."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return self.table.ravel()[self.cells(values)]


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.log_odds(values)
        return log_odds

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(values))

    def to_json(self) -> str:
        """Serialize the model to JSON. The round trip through `from_json` is lossless."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        payload = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                list(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit(
    values: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    cycles: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a model to a feature matrix and labels in [0, 1]. With no training rows, it always predicts 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))), []
    )
    if not len(labels):
        return model
    features = range(values.shape[1])
    main_edges, pair_edges = (
        [_quantile_bin_edges(values[:, feature], n_bins) for feature in features]
        for n_bins in (_MAIN_BINS, _PAIR_BINS)
    )
    _fit_boosted_terms(
        model,
        [_empty_term((feature,), main_edges) for feature in features],
        values,
        labels,
        cycles,
        learning_rate,
    )

    # Rank feature pairs by the gain of a single tree fitted to the residuals of the main effects.
    probabilities = model.probabilities(values)
    bin_indices = [
        np.searchsorted(pair_edges[feature], values[:, feature]) for feature in features
    ]

    def interaction_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        gradients, hessians = _gradient_histograms(term, cells, probabilities, labels)
        return float((gradients * _tree(gradients, hessians, _TREE_DEPTH)).sum())

    ranked_terms = sorted(
        (_empty_term(pair, pair_edges) for pair in combinations(features, 2)),
        key=interaction_gain,
        reverse=True,
    )
    _fit_boosted_terms(
        model, ranked_terms[:pairs], values, labels, cycles, learning_rate
    )
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between each evenly spaced quantile and the next distinct value."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices].astype(float) + distinct[lower_indices + 1]) / 2


def _empty_term(features: tuple[int, ...], edges_by_feature: list[np.ndarray]) -> Term:
    edges = [edges_by_feature[feature] for feature in features]
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _fit_boosted_terms(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Fit `terms` to the model's residuals by cyclic boosting and append them to the model in place."""
    log_odds = model.log_odds(values)
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            step = learning_rate * _tree(
                *_gradient_histograms(term, cells, _logistic(log_odds), labels),
                _TREE_DEPTH
            )
            term.table += step
            log_odds += step.ravel()[cells]
    model.terms += terms


def _gradient_histograms(
    term: Term, cells: np.ndarray, probabilities: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Sum the negative gradient and the Hessian of the log loss in each cell of a term."""
    row_derivatives = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in row_derivatives
    ]


def _tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow tree over a table's cells and return each cell's leaf value, a Newton step."""
    best_gain = _gain(gradients.sum(), hessians.sum())
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        gains = _split_gains(
            np.moveaxis(gradients, axis, 0),
            np.moveaxis(hessians, axis, 0),
            look_ahead=depth > 1,
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + _L2_REGULARIZATION)
        )
    children = zip(np.split(gradients, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _split_gains(
    gradients: np.ndarray, hessians: np.ndarray, look_ahead: bool
) -> np.ndarray:
    """Return the gain of each candidate split on the first axis.

    With `look_ahead`, the gain includes each child's best split on the other axis. This detects pure interactions,
    where no single split has any gain.
    """
    prefix_sums = (
        np.stack([gradients, hessians])
        .reshape(2, len(gradients), -1)
        .cumsum(1)
        .cumsum(2)
    )
    prefix_sums = prefix_sums if look_ahead else prefix_sums[:, :, -1:]
    children = prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1]
    return sum(
        (_gain(*child) + _gain(*(child[:, :, -1:] - child))).max(1)
        for child in children
    )


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_REGULARIZATION)
