"""Time helpers on epoch milliseconds.

Every computation on event time is integer arithmetic on epoch milliseconds,
so windows, hours and days are aligned to the epoch in UTC whatever the
session time zone is, and every expression stays inside generated JVM code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

_UNITS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": MS_PER_SECOND, "sec": MS_PER_SECOND, "second": MS_PER_SECOND, "seconds": MS_PER_SECOND,
    "m": MS_PER_MINUTE, "min": MS_PER_MINUTE, "minute": MS_PER_MINUTE, "minutes": MS_PER_MINUTE,
    "h": MS_PER_HOUR, "hour": MS_PER_HOUR, "hours": MS_PER_HOUR,
    "d": MS_PER_DAY, "day": MS_PER_DAY, "days": MS_PER_DAY,
}


def duration_ms(value: int | str) -> int:
    """Milliseconds of a duration given as an int of ms or a text like '10 seconds'."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"not a duration: {value!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def interval_text(ms: int) -> str:
    """A duration as the interval text Spark's window and watermark take."""
    return f"{ms} milliseconds"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(col_of(ms))


def ts_to_ms(ts: str | Column) -> Column:
    """A timestamp to epoch milliseconds, truncating microseconds."""
    return F.unix_millis(col_of(ts))


def floor_ms(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    c = col_of(ms)
    return c - F.pmod(c, F.lit(size_ms))


def bucket_start(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of a timestamp, as a timestamp."""
    return ms_to_ts(floor_ms(ts_to_ms(ts), size_ms))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(ts_to_ms(ts) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
