"""Detect constant and highly correlated features, and measure multicollinearity among the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.operators.covariance import moments

CORRELATION_LIMIT = 0.95

# A feature is treated as constant if its range (max - min) is within this tolerance.
CONSTANT_TOLERANCE = 1e-6

# Above this VIF, a feature is a linear combination of the others to within the precision of the sums.
MAX_VIF = 10_000

DIAGNOSTIC_SCHEMA = "feature string, position int, status string, partner string, correlation double, vif double"


@dataclass
class FeatureDiagnostic:
    """A feature's pruning result: ``constant``, ``correlated`` with an earlier kept ``partner``, or ``kept``."""

    feature: str
    position: int
    status: str
    partner: str | None = None
    correlation: float | None = None
    vif: float | None = None


def compute_vif(correlations: np.ndarray) -> np.ndarray:
    """Compute variance inflation factors (VIF) as the diagonal of the inverse correlation matrix.

    Each VIF is 1 / (1 - R^2) from regressing a feature on all the others. Clamping the eigenvalues to at least
    rounding-error size gives perfectly collinear features a very large VIF without affecting the rest.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    return np.maximum(
        np.square(eigenvectors)
        @ (1 / np.maximum(eigenvalues, 1e-15 * len(eigenvalues))),
        1,
    )


def prune_features(
    df: DataFrame, features: Sequence[str], threshold: float = CORRELATION_LIMIT
) -> list[FeatureDiagnostic]:
    """Select features greedily in input order and return a diagnostic for each.

    A feature is kept unless it is constant or its absolute correlation with a kept feature exceeds ``threshold``.
    Kept features have ``vif`` set unless it exceeds ``MAX_VIF``. Requires a single pass over the data.
    """
    if not 0 <= threshold <= 1:
        raise SettingError(
            f"The correlation limit must lie between 0 and 1, not {threshold}."
        )
    stats = moments(df, features)
    correlations = stats.correlations
    diagnostics = []
    selected_indices = []
    for index, name in enumerate(features):
        correlated_index = next(
            (
                other
                for other in selected_indices
                if abs(correlations[index, other]) > threshold
            ),
            None,
        )
        if stats.highs[index] - stats.lows[index] <= CONSTANT_TOLERANCE:
            diagnostics.append(FeatureDiagnostic(name, index, "constant"))
        elif correlated_index is not None:
            diagnostics.append(
                FeatureDiagnostic(
                    name,
                    index,
                    "correlated",
                    features[correlated_index],
                    correlations[index, correlated_index],
                )
            )
        else:
            diagnostics.append(FeatureDiagnostic(name, index, "kept"))
            selected_indices.append(index)
    for index, vif in zip(
        selected_indices,
        compute_vif(correlations[np.ix_(selected_indices, selected_indices)]).tolist(),
    ):
        diagnostics[index].vif = vif if vif <= MAX_VIF else None
    return diagnostics
