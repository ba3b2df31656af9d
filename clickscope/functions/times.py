"""Parsing and bucketing of event times.

All expressions are JVM built-ins and stay inside whole-stage codegen.  Text
that does not parse becomes null instead of failing the job (ANSI-safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Logged action time: date, hour of one or two digits, minutes and seconds.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(c: Column | str) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text to a timestamp in the session zone (UTC); else null."""
    return F.try_to_timestamp(_col(c), F.lit(ACTION_TIME_FORMAT))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else null."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(DATE_FORMAT)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``; null when either is null."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def time_buckets(ts: Column | str) -> dict[str, Column]:
    """Date and time keys of an event time: date, ``yyyyMMdd``, hour key and minute key."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "date_key": F.date_format(t, "yyyyMMdd"),
        "hour_key": F.date_format(t, "yyyy-MM-dd_HH"),
        "minute_key": F.date_format(t, "yyyyMMddHHmm"),
        "hour": F.hour(t),
        "minute": F.minute(t),
    }
