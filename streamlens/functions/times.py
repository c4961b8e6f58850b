"""Strict time parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zero-padded ``yyyy-MM-dd HH:mm:ss`` with seconds 00-59 and nothing else.
SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_utc_seconds(col: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp.

    Returns NULL for anything else: wrong shape, unpadded fields, ``T``
    separators, trailing text, month 13, day 31 of a 30-day month, hour 24.
    """
    parts = [F.substring(col, start, length).cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    made = F.try_make_timestamp(*parts, timezone=F.lit("UTC"))
    return F.when(col.rlike(SECONDS_TEXT), made)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def format_utc(ts: Column, pattern: str = SECOND_PATTERN) -> Column:
    """Format an instant in UTC, whatever the session time zone."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def floor_micros(ts: Column, micros: int) -> Column:
    """Epoch-aligned bucket start: ``ts`` rounded down to a multiple of ``micros``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def bucket_index(ts: Column, micros: int) -> Column:
    """Epoch-aligned bucket number of ``ts`` for buckets of ``micros``."""
    us = F.unix_micros(ts)
    # The numerator is an exact multiple, so the division is exact.
    return ((us - F.pmod(us, F.lit(micros))) / F.lit(micros)).cast("long")
