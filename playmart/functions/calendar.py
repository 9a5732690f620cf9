"""UTC calendar expressions over epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    isnull,
    lit,
    month,
    pmod,
    trunc,
    try_multiply,
    weekofyear,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = date(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_day(day: date) -> int:
    """Convert a date to days since the Unix epoch."""
    return (day - EPOCH).days


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return epoch_day(day) * DAY_MS


def slot(ts: Column | str, width_ms: int) -> Column:
    """Return the index of the ``width_ms`` time bucket containing ``ts``, counted from the epoch."""
    ts, width = _to_column(ts), lit(width_ms)
    return call_function("div", ts - pmod(ts, width), width)


def epoch_second(ts: Column | str) -> Column:
    """Convert epoch milliseconds to whole seconds, truncating toward zero."""
    return call_function("div", _to_column(ts), lit(SECOND_MS))


def second_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``, or null if out of range."""
    elapsed = try_multiply(expr("INTERVAL '1' SECOND"), _to_column(seconds))
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC ``TIMESTAMP_NTZ``, truncated to whole seconds."""
    return second_to_timestamp(epoch_second(ts))


def utc_date(ts: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return date_from_unix_date(slot(ts, DAY_MS).try_cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(slot(ts, HOUR_MS), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def weekday_digit(day: Column | str) -> Column:
    """Return the day of the week as a string, '0' for Sunday to '6' for Saturday."""
    return (dayofweek(day) - 1).cast("string")


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. Uses the ISO week but the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday_digit(timestamp),
    }


def is_invalid_timestamp(ts: str) -> Column:
    """Check whether :func:`epoch_ms_to_timestamp` returns null. Supports predicate pushdown."""
    limit = ((2**63 - 1) // 10**6 + 1) * SECOND_MS
    return isnull(ts) | (col(ts) >= limit) | (col(ts) <= -limit)
