"""Lenient ``yyyy-MM-dd HH:mm:ss`` timestamps and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading spaces, Y-M-D, one or more spaces, h:m:s; every part 1 to 4
# ASCII digits.  Whatever follows the seconds is ignored.
LENIENT_DATE_TIME = (
    r"^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})"
)


def lenient_timestamp(text: Column) -> Column:
    """Parse ``text`` as a lenient local date-time (``TIMESTAMP_NTZ``).

    Out-of-range fields roll forward the way a lenient calendar does: the
    result is 1 January of year Y plus M-1 months, D-1 days, h hours, m minutes
    and s seconds, so month 13 is January of the next year and 30 February is
    early March.  NULL when the text does not start with the pattern.
    """
    parts = [F.regexp_extract(text, LENIENT_DATE_TIME, i).try_cast("int") for i in range(1, 7)]
    matched = F.coalesce(text.rlike(LENIENT_DATE_TIME), F.lit(False))
    return F.when(matched, date_time_from_parts(*parts))


def date_time_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column
) -> Column:
    """1 January of ``year`` plus the other parts, each of which may overflow.

    NULL when the year is out of range or any part is NULL.
    """
    start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    shift = F.make_interval(
        F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, second.cast("decimal(18,6)")
    )
    return start + shift


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a ``TIMESTAMP`` whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def year_bounds(first: int, last: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open local timestamp bounds covering the years ``first``..``last``."""
    return dt.datetime(first, 1, 1), dt.datetime(last + 1, 1, 1)
