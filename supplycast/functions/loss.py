"""Loss functions for evaluating forecasts."""

from __future__ import annotations

from supplycast.defaults import QUANTILE
from supplycast.functions.columns import double

# Penalty per unit of deviation between the under-forecast rate and its target.
UNDER_RATE_PENALTY = 1000


def pinball_loss(actual: str, forecast: str, quantile: float = QUANTILE) -> str:
    """Compute per-row pinball loss: ``quantile`` per kg under-forecast and ``1 - quantile`` per kg over-forecast."""
    error = f"(({actual}) - ({forecast}))"
    return (
        f"(abs({error}) * if({error} > 0, {double(quantile)}, {double(1 - quantile)}))"
    )


def under_rate(actual: str, forecast: str) -> str:
    """Build an aggregate for the fraction of forecasts strictly below the actual value."""
    return f"avg(CAST(({forecast}) < ({actual}) AS INT))"


def calibration_error(rate: str, quantile: float = QUANTILE) -> str:
    """Compute the absolute difference between the under-forecast rate and that of a well-calibrated model."""
    return f"abs({rate} - {double(1 - quantile)})"


def penalized_loss(mean_loss: str, rate: str, quantile: float = QUANTILE) -> str:
    """Add a penalty proportional to the calibration error to the mean loss."""
    return f"({mean_loss} + {UNDER_RATE_PENALTY} * {calibration_error(rate, quantile)})"
