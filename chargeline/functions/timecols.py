"""Timestamp arithmetic in integer microseconds.

All durations are computed from ``unix_micros`` differences so that midpoints and
sums never pass through floating-point seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def add_micros(ts: Column, amount) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + amount)


def midpoint(earlier: Column, later: Column) -> Column:
    """earlier + (later - earlier) / 2, floored to the microsecond."""
    a = F.unix_micros(earlier)
    diff = F.unix_micros(later) - a
    return F.timestamp_micros(a + F.floor(diff / F.lit(2)).cast("long"))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC: 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00'.

    The fraction is omitted when it is zero. The text is built from the epoch
    value so it does not depend on the session time zone.
    """
    us = F.unix_micros(ts)
    seconds = F.floor(us / F.lit(MICROS_PER_SECOND)).cast("long")
    fraction = us - seconds * F.lit(MICROS_PER_SECOND)
    days = F.floor(seconds / F.lit(86_400)).cast("int")
    of_day = seconds - days.cast("long") * F.lit(86_400)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(of_day / 3_600)),
        F.lit(":"),
        two(F.floor((of_day % 3_600) / 60)),
        F.lit(":"),
        two(of_day % 60),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )
