"""Calendar, seasonality and horizon features."""

from __future__ import annotations

HORIZON_DAYS = "CAST(datediff(forecast_end_date, forecast_start_date) + 1 AS BIGINT)"

HORIZON_COLUMNS = {
    "horizon_weeks": "horizon_days / 7",
    "forecast_end_month": "month(forecast_end_date)",
    "forecast_end_quarter": "quarter(forecast_end_date)",
}

# Weeks are ISO weeks, from 1 to 53, and Monday is day 0 of the week.
_PART_FUNCTIONS = {
    "year": "year",
    "quarter": "quarter",
    "month": "month",
    "day": "dayofmonth",
    "day_of_year": "dayofyear",
    "week_of_year": "weekofyear",
    "day_of_week": "weekday",
}


def calendar_parts(day: str, *parts: str) -> dict[str, str]:
    """Extract the named date parts, in the order given."""
    return {part: f"{_PART_FUNCTIONS[part]}({day})" for part in parts}


def cyclical_encoding(name: str, value: str, period: float) -> dict[str, str]:
    """Encode a periodic value as sine and cosine, so that December is adjacent to January, for example."""
    angle = f"2 * pi() * {value} / {period}"
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}


def period_flags(day: str, *flags: str) -> dict[str, str]:
    """Build 0/1 flags for the first and last day of a month or quarter. Defaults to all four flags."""
    conditions = {
        "is_month_end": f"{day} = last_day({day})",
        "is_month_start": f"dayofmonth({day}) = 1",
        "is_quarter_end": f"{day} = last_day({day}) AND month({day}) IN (3, 6, 9, 12)",
        "is_quarter_start": f"{day} = trunc({day}, 'quarter')",
    }
    return {flag: f"CAST({conditions[flag]} AS INT)" for flag in flags or conditions}


def calendar_columns(day: str) -> dict[str, str]:
    """Build the 13 calendar feature columns of the daily grid."""
    return {
        **calendar_parts(
            day, "day_of_week", "week_of_year", "month", "quarter", "year"
        ),
        **cyclical_encoding("month", f"month({day})", 12),
        **cyclical_encoding("week", f"weekofyear({day})", 52),
        **period_flags(day),
    }
