"""Time helpers that do not depend on the session time zone.

Days and hours are UTC.  They are computed from epoch arithmetic rather than
``to_date``/``date_trunc`` so that a session set to another zone still groups
by UTC calendar days.  All of them stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def period_seconds(period: int | str) -> int:
    """Window length in whole seconds from ``60``, ``"60"``, ``"60 seconds"`` or ``"1 minute"``."""
    if isinstance(period, int):
        seconds = period
    else:
        text = period.strip().lower()
        parts = text.split()
        units = {"second": 1, "seconds": 1, "sec": 1, "s": 1, "minute": 60, "minutes": 60,
                 "min": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}
        if len(parts) == 1:
            seconds = int(parts[0])
        elif len(parts) == 2 and parts[1] in units:
            seconds = int(parts[0]) * units[parts[1]]
        else:
            raise ValueError(f"unsupported period: {period!r}")
    if seconds <= 0:
        raise ValueError(f"period must be positive, got {period!r}")
    return seconds


def _floor_micros(ts: Column, micros: int | Column) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``micros`` (integer arithmetic)."""
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    day = 86_400_000_000
    return F.date_from_unix_date((_floor_micros(ts, day) / F.lit(day)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, 3_600_000_000))


def window_start(ts: Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + seconds)``; ``seconds`` may be a bigint column."""
    return F.timestamp_micros(_floor_micros(ts, seconds * 1_000_000))
