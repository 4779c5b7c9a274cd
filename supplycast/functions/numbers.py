"""Numeric helpers: cleaning, clipping, and statistics from power sums."""

from __future__ import annotations

from supplycast.functions.columns import double


def try_cast_long(value: str) -> str:
    """Cast an ID to long without precision loss. ``123.0`` gives 123; non-numeric and fractional values give null."""
    as_string = f"CAST({value} AS STRING)"
    as_decimal = f"try_cast({value} AS DECIMAL(38, 18))"
    # Handle the common formats without the much slower decimal cast.
    fast_path = f"try_cast(if(endswith({as_string}, '.0'), left({as_string}, length({as_string}) - 2), {as_string}) AS BIGINT)"
    return f"coalesce({fast_path}, CASE WHEN {as_decimal} = floor({as_decimal}) THEN try_cast({as_decimal} AS BIGINT) END)"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < {double(float('inf'))}, false)"


def raise_if(result: str, condition: str, message: str) -> str:
    """Build an expression that fails the job with ``message`` if ``condition`` holds, and otherwise returns ``result``."""
    return f"if({condition}, raise_error('{message}'), {result})"


def clip_at_zero(value: str) -> str:
    """Clip negative values to 0. Nulls are preserved so a missing forecast is not mistaken for a forecast of 0."""
    return f"if(({value}) <= 0, 0D, {value})"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {double(low)}), {double(high)}))"


# The functions below take a count n and the sums s1 to s4 of the first four powers of the values.
# Power sums are additive across days, so history can be aggregated once for all anchors. The results
# are shift-invariant, so callers preserve precision by subtracting one of the observed values
# before computing the sums.


def _sum_squared_deviations(n: str, s1: str, s2: str) -> str:
    return f"greatest({s2} - {s1} * {s1} / {n}, 0D)"


def sample_std(n: str, s1: str, s2: str) -> str:
    """Compute the sample standard deviation; null for fewer than two values."""
    return f"CASE WHEN {n} > 1 THEN sqrt({_sum_squared_deviations(n, s1, s2)} / ({n} - 1)) END"


def sample_skew(n: str, s1: str, s2: str, s3: str) -> str:
    """Compute bias-corrected skewness; null for fewer than three values or zero variance."""
    mean = f"({s1} / {n})"
    central_s3 = f"({s3} - 3 * {mean} * {s2} + 2 * {n} * pow({mean}, 3))"
    ratio = f"try_divide({central_s3}, pow({_sum_squared_deviations(n, s1, s2)}, 1.5))"
    return f"CASE WHEN {n} > 2 THEN {ratio} * {n} * sqrt({n} - 1) / ({n} - 2) END"


def sample_kurtosis(n: str, s1: str, s2: str, s3: str, s4: str) -> str:
    """Compute bias-corrected excess kurtosis; null for fewer than four values or zero variance."""
    mean = f"({s1} / {n})"
    central_s4 = f"({s4} - 4 * {mean} * {s3} + 6 * pow({mean}, 2) * {s2} - 3 * {n} * pow({mean}, 4))"
    excess = f"(try_divide({central_s4}, pow({_sum_squared_deviations(n, s1, s2)}, 2)) * {n} - 3)"
    return f"CASE WHEN {n} > 3 THEN ({excess} * ({n} + 1) + 6) * ({n} - 1) / ({n} - 2) / ({n} - 3) END"
