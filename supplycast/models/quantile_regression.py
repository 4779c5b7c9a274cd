"""Scalable linear quantile regression, solved to provable optimality using only aggregates.

Pinball loss is linear on either side of 0, so rows whose residuals share a sign can be replaced by their sum
without changing the loss, and aggregating any other rows can only lower it. Each iteration sums the rows by group
and solves the reduced problem, giving a fit and a lower bound on the minimum loss. The next iteration splits every
group by the sign of its residuals under that fit. A fit is optimal once its loss on all rows reaches the bound
(Park and Klabjan, 2016). The number of groups depends on the iteration count, not the row count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from supplycast.defaults import QUANTILE
from supplycast.errors import SettingError
from supplycast.functions.columns import double, to_aliased_columns
from supplycast.functions.numbers import is_finite
from supplycast.sources.storage import materialize, release

log = logging.getLogger(__name__)

# Within these limits, the fitted hyperplanes split the rows into fewer than a million groups.
MAX_PASSES, MAX_TERMS = 40, 5

# A fit is considered optimal once its loss is within this relative tolerance of the lower bound.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients by SQL term, their mean loss, and a lower bound on the achievable mean loss."""

    coefficients: dict[str, float]
    loss: float | None
    lower_bound: float | None
    passes: int

    @property
    def formula(self) -> str:
        """The SQL expression for a row's predicted quantile."""
        return _linear_combination_sql(
            list(self.coefficients), list(self.coefficients.values())
        )


def _linear_combination_sql(terms: Sequence[str], coefficients: Sequence[float]) -> str:
    return f"({' + '.join(f'{double(weight)} * ({term})' for term, weight in zip(terms, coefficients))})"


def _total_pinball_loss(residuals: np.ndarray, quantile: float) -> float:
    return float(np.maximum(quantile * residuals, (quantile - 1) * residuals).sum())


def solve_interior_point(
    features: np.ndarray, labels: np.ndarray, quantile: float
) -> np.ndarray:
    """Fit optimal coefficients on a small dataset with an interior-point method (Portnoy and Koenker, 1997).

    Each residual is split into ``pos_resid - neg_resid``, and each row has a ``dual`` variable from 0 to 1.
    Newton steps drive ``dual * neg_resid`` and ``(1 - dual) * pos_resid`` to 0 together.
    """
    feature_scales = np.abs(features).max(axis=0)
    label_scale = np.abs(labels).max() or 1.0
    feature_scales[feature_scales == 0] = 1
    features = features / feature_scales
    labels = labels / label_scale
    coefficients = np.zeros(len(feature_scales))
    dual = np.full(len(labels), 1 - quantile)
    slack = np.full(len(labels), quantile)
    pos_resid = np.maximum(labels, 0) + 1
    neg_resid = np.maximum(-labels, 0) + 1
    for _ in range(200):
        if (duality_gap := dual @ neg_resid + slack @ pos_resid) < 1e-13:
            break
        barrier = 0.1 * duality_gap / len(labels)
        sqrt_weights = (neg_resid / dual + pos_resid / slack) ** -0.5
        rhs = labels - features @ coefficients + barrier / dual - barrier / slack
        coef_step = np.linalg.lstsq(
            features * sqrt_weights[:, None], rhs * sqrt_weights, rcond=None
        )[0]
        dual_step = sqrt_weights**2 * (rhs - features @ coef_step)
        pos_step = (barrier + pos_resid * dual_step) / slack - pos_resid
        neg_step = (barrier - neg_resid * dual_step) / dual - neg_resid
        max_relative_decrease = max(
            (-dual_step / dual).max(),
            (dual_step / slack).max(),
            (-pos_step / pos_resid).max(),
            (-neg_step / neg_resid).max(),
        )
        step_size = 0.99 / max(max_relative_decrease, 0.99)
        coefficients = coefficients + step_size * coef_step
        pos_resid = pos_resid + step_size * pos_step
        neg_resid = neg_resid + step_size * neg_step
        dual = dual + step_size * dual_step
        slack = slack - step_size * dual_step
    return coefficients * label_scale / feature_scales


def fit_linear_quantile(
    df: DataFrame, terms: Sequence[str], label: str, quantile: float = QUANTILE
) -> LinearFit:
    """Fit the linear combination of SQL terms that minimizes pinball loss; use the term ``1`` for an intercept.

    Rows with a null or non-finite term or label are dropped. If no rows remain, all coefficients are 0.
    If the optimum is not unique, any optimal solution may be returned.
    """
    if not 0 < quantile < 1 or not 1 <= len(terms) <= MAX_TERMS:
        raise SettingError(
            f"Give a quantile strictly between 0 and 1, and 1 to {MAX_TERMS} terms."
        )
    feature_exprs = {f"x{i}": f"CAST({term} AS DOUBLE)" for i, term in enumerate(terms)}
    numeric_df = df.select(
        to_aliased_columns(feature_exprs, y=f"CAST({label} AS DOUBLE)")
    )
    numeric_df = materialize(
        numeric_df.filter(" AND ".join(map(is_finite, numeric_df.columns)))
    )
    agg_exprs = to_aliased_columns(
        {name: f"sum({name})" for name in numeric_df.columns}, n="count(*)"
    )

    fits, losses = [np.zeros(len(terms))], []
    while True:
        sign_bits = (
            f"shiftleft(bigint(y > {_linear_combination_sql(list(feature_exprs), fit)}), {i})"
            for i, fit in enumerate(fits)
        )
        groups = (
            numeric_df.groupBy(to_aliased_columns(sides=" | ".join(sign_bits)))
            .agg(*agg_exprs)
            .toArrow()
            .sort_by("sides")
        )
        if not groups.num_rows:
            return LinearFit(dict.fromkeys(terms, 0.0), None, None, 1)
        x = np.column_stack([groups[name] for name in feature_exprs])
        y = groups["y"].to_numpy()
        losses.append(_total_pinball_loss(y - x @ fits[-1], quantile))
        fits.append(solve_interior_point(x, y, quantile))
        lower_bound = _total_pinball_loss(y - x @ fits[-1], quantile)
        if min(losses) - lower_bound <= TOLERANCE * max(lower_bound, 1e-3 * losses[0]):
            break
        if len(losses) == MAX_PASSES:
            log.warning(
                "The linear fit may lose up to %.2g more than the best one.",
                min(losses) - lower_bound,
            )
            break
    release(numeric_df)
    n_rows = int(groups["n"].to_numpy().sum())
    best_fit = fits[int(np.argmin(losses))]
    return LinearFit(
        dict(zip(terms, best_fit.tolist())),
        min(losses) / n_rows,
        lower_bound / n_rows,
        len(losses),
    )
