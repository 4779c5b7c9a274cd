"""Helpers for UTC timestamps and the integer ticks used in range calculations.

Timestamps are ``timestamp_ntz`` values in UTC, so results are independent of the session time zone.
A *tick* is a timestamp in microseconds since the Unix epoch. Exported timestamps have second precision,
so offsets of under half a second can order events that share a timestamp without colliding with another.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime

SECOND = 1_000_000
DAY = 86_400 * SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Timestamp format of the exports. 0 stands for a digit, and the offset may be negative.
_TIMESTAMP_TEMPLATE = "0000-00-00 00:00:00 +00:00"


def parse_utc_timestamp(text: str) -> str:
    """Parse an exported timestamp string to UTC; null for any other format or an invalid date.

    This runs on every scan of an export, so the format is validated byte by byte, which is cheaper
    than a regular expression. Each of the two casts validates all of its digits except the last.
    """
    raw_bytes = f"CAST({text} AS BINARY)"

    def byte_at(position: int) -> str:
        return f"substr({raw_bytes}, {position}, 1)"

    def binary_literal(char: str) -> str:
        return f"X'{char.encode().hex()}'"

    checks = [
        f"octet_length({text}) = {len(_TIMESTAMP_TEMPLATE)}",
        *(
            f"{byte_at(position)} = {binary_literal(char)}"
            for position, char in enumerate(_TIMESTAMP_TEMPLATE, 1)
            if char not in "0+"
        ),
        *(
            f"{byte_at(position)} BETWEEN {binary_literal('0')} AND {binary_literal('9')}"
            for position in (19, 26)
        ),
    ]
    local_time = (
        f"try_cast(CAST(substr({raw_bytes}, 1, 19) AS STRING) AS TIMESTAMP_NTZ)"
    )
    offset = f"(try_cast('1970-01-01 ' || CAST(substr({raw_bytes}, 22) AS STRING) AS TIMESTAMP_NTZ) - {_EPOCH})"
    sign = f"CASE {byte_at(21)} WHEN {binary_literal('+')} THEN 1 WHEN {binary_literal('-')} THEN -1 END"
    return f"CASE WHEN {' AND '.join(checks)} THEN {local_time} - {offset} * {sign} END"


def timestamp_to_tick(timestamp: str) -> str:
    """Convert a UTC timestamp to a tick."""
    return f"(CAST({timestamp} - {_EPOCH} AS BIGINT) * {SECOND})"


def date_to_tick(day: str) -> str:
    """Convert a date to the tick at the start of that day."""
    return f"(unix_date({day}) * {DAY}L)"


def datetime_to_tick(dt: date) -> int:
    """Convert a Python date (at midnight) or naive UTC datetime to a tick."""
    return calendar.timegm(dt.timetuple()) * SECOND


def tick_to_timestamp(tick: str) -> str:
    """Convert a tick to a UTC timestamp."""
    return f"({_EPOCH} + INTERVAL '1' SECOND * (({tick}) DIV {SECOND}))"


def tick_to_date(tick: str) -> str:
    """Convert a tick to a UTC date."""
    return f"date_from_unix_date(CAST(floor(({tick}) / {DAY}) AS INT))"


def floor_to_day(tick: str) -> str:
    """Round a tick down to midnight."""
    return f"(({tick}) - pmod({tick}, {DAY}))"


def full_days_between(start_tick: str, end_tick: str) -> str:
    """Count full 24-hour periods between two ticks, rounding down: minus one hour gives -1."""
    return f"floor((({end_tick}) - ({start_tick})) / {DAY})"


def timestamp_literal(dt: date) -> str:
    """Format a Python date (at midnight) or naive UTC datetime as a timestamp literal with second precision."""
    return f"TIMESTAMP_NTZ '{datetime(*dt.timetuple()[:6]).isoformat(' ')}'"


def date_literal(day: date) -> str:
    """Format a Python date as a date literal."""
    return f"DATE '{day.year:04}-{day.month:02}-{day.day:02}'"
