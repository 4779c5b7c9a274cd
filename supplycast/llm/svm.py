"""Linear support vector machine training on a bounded sample, with probability calibration of its margins."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The slope and intercept that map margins of -1 and 1 to probabilities of 0.05 and 0.95.
DEFAULT_PLATT_SCALING = (3.0, 0.0)

# Regularization strength towards the default scaling, equivalent to a normal prior with standard deviation 0.5.
_SCALING_PRECISION = 4.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _newton_minimize(
    objective: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
) -> np.ndarray:
    for _ in range(50):
        step = newton_step(params)
        current_loss = objective(params)
        while objective(params + step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        params = params + step
        if np.abs(step).max() < 1e-6:
            break
    return params


def solve_svm(
    features: np.ndarray, signed_labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``|w|^2 / 2 + cost * sum(hinge^2)``, by Newton's method (Chapelle, 2007).

    The bias is regularized towards -1 and the weights towards 0, so a row unlike any training row is negative.
    """
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= signed_labels[:, None]
    target_margins = 1 + signed_labels

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost
            * np.square(np.maximum(target_margins - signed_features @ weights, 0)).sum()
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        violates_margin = target_margins > signed_features @ weights
        support_vectors = signed_features[violates_margin]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / (
            2 * cost
        )
        return (
            np.linalg.solve(
                hessian, support_vectors.T @ target_margins[violates_margin]
            )
            - weights
        )

    solution = _newton_minimize(
        objective, newton_step, np.zeros(signed_features.shape[1])
    )
    return solution[:-1], solution[-1] - 1


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999).

    With few rows, the result stays close to ``DEFAULT_PLATT_SCALING``.
    """
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array(DEFAULT_PLATT_SCALING)

    def objective(scaling: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, np.where(is_positive, -1, 1) * (design_matrix @ scaling)
        ).sum()
        return log_loss + _SCALING_PRECISION * np.square(scaling - prior_mean).sum() / 2

    def newton_step(scaling: np.ndarray) -> np.ndarray:
        probabilities = logistic(design_matrix @ scaling)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + _SCALING_PRECISION * np.eye(2)
        return np.linalg.solve(
            hessian,
            design_matrix.T @ (is_positive - probabilities)
            + _SCALING_PRECISION * (prior_mean - scaling),
        )

    return tuple(_newton_minimize(objective, newton_step, prior_mean))
