"""Strict parsing of check-in time text into UTC timestamps.

The source keeps check-in time as text. Only a valid calendar date
``yyyy-MM-dd``, optionally followed by one space and ``HH:mm:ss`` with up to six
fractional digits, is a time; surrounding white space is ignored and a bare date
means midnight. Everything else (empty text, ``N/A``, US-style dates, month 13,
30 February, year 0000, hour 25, error messages) becomes NULL and the row is
kept. The result is an instant in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: date, or date + time with an optional fraction of 1 to 6 digits.
# Hours above 23 and minutes or seconds above 59 are rejected by the pattern,
# year 0000 by a comparison, and impossible calendar days (30 February) by
# try_make_timestamp.
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)


def parse_utc_time(text) -> Column:
    """Parse check-in time text to a UTC ``timestamp``; malformed text gives NULL.

    One pattern match validates the shape; the parts are then read from their
    fixed positions, which costs far less than extracting regex groups.
    """
    s = F.trim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\f\v"))
    ok = s.rlike(TIME_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    has_time = F.length(s) > F.lit(10)
    zero = F.lit(0)
    second = F.when(has_time, F.substring(s, 18, 9).try_cast("decimal(8,6)")).otherwise(
        zero.cast("decimal(8,6)"))
    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(zero),
        F.when(has_time, part(15, 2)).otherwise(zero),
        second, F.lit("UTC"),
    )
    return F.when(ok, ts).cast("timestamp")


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact microseconds from ``earlier`` to ``later`` (negative if later is before)."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored, computed to the microsecond."""
    return F.floor(micros_between(later, earlier) / F.lit(86_400_000_000.0))
