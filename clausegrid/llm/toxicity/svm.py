"""A linear support vector machine, solved in the primal by Newton's method (Chapelle, 2007)."""

import numpy as np

# The hinge loss is smoothed within this distance of the margin so that it has a second derivative.
HINGE_SMOOTHING = 0.25
_MAX_ITERATIONS = 100


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing (weights^2 + bias^2) / 2 + cost * total hinge loss. Labels are 1 or -1."""
    signed = np.column_stack([features, np.ones(len(features), features.dtype)])
    signed *= labels[:, None]

    def objective(weights: np.ndarray, margins: np.ndarray) -> float:
        slack = np.maximum(1 + HINGE_SMOOTHING - margins, 0)
        losses = np.where(
            slack < 2 * HINGE_SMOOTHING,
            slack**2 / (4 * HINGE_SMOOTHING),
            slack - HINGE_SMOOTHING,
        )
        return weights @ weights / 2 + cost * losses.sum()

    weights, margins = np.zeros(signed.shape[1]), np.zeros(len(signed))
    for _ in range(_MAX_ITERATIONS):
        slopes = np.clip((1 + HINGE_SMOOTHING - margins) / (2 * HINGE_SMOOTHING), 0, 1)
        gradient = weights - cost * slopes.astype(signed.dtype) @ signed
        near_margin = signed[(slopes > 0) & (slopes < 1)]
        step = -np.linalg.solve(
            np.eye(len(weights))
            + cost / (2 * HINGE_SMOOTHING) * (near_margin.T @ near_margin),
            gradient,
        )
        margin_step, current_loss = signed @ step.astype(signed.dtype), objective(
            weights, margins
        )
        if -gradient @ step <= 1e-3 * current_loss:
            break
        step_size = min(
            0.5 ** np.arange(24),
            key=lambda t: objective(weights + t * step, margins + t * margin_step),
        )
        weights, margins = weights + step_size * step, margins + step_size * margin_step
    return weights[:-1], float(weights[-1])


def fit_platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Fit the slope mapping margins to log-odds (Platt, 1999), with no intercept to preserve the decision boundary."""
    label_smoothing = 1 / (
        np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0)) + 2
    )

    def loss(slope: float) -> float:
        log_odds = slope * labels * margins
        return (np.logaddexp(0, -log_odds) + label_smoothing * log_odds).sum()

    return float(min(np.geomspace(0.1, 20, 100), key=loss))
