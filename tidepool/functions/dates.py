"""Date and time functions.

All parsing goes through ``try_to_timestamp`` / ``try_to_date`` so unreadable
text or impossible dates give null instead of failing the job under ANSI mode.
Functions returning wall-clock text use the session time zone; jobs set it to
UTC (see :func:`tidepool.session.use_utc`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Text to timestamp with a datetime pattern; null when it does not fit."""
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_date(text: Column, pattern: str) -> Column:
    """Text to date; missing month and day default to 1; null when it does not fit."""
    return F.try_to_date(text, pattern)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC, rounded down."""
    return F.unix_seconds(ts.cast("timestamp"))


def format_timestamp(ts: Column, pattern: str = STANDARD_FORMAT) -> Column:
    return F.date_format(ts, pattern)


def reformat_timestamp(text: Column, source: str, target: str = STANDARD_FORMAT) -> Column:
    """Rewrite timestamp text from one pattern to another; null when unreadable."""
    return F.date_format(parse_timestamp(text, source), target)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp exact to the millisecond."""
    return F.timestamp_millis(ms)


def millis_to_seconds(ms: Column) -> Column:
    """Epoch milliseconds to whole seconds, rounded down (also below zero)."""
    return F.floor(ms.cast("decimal(20,0)") / F.lit(1000)).cast("long")


def seconds_to_text(seconds: Column, pattern: str = STANDARD_FORMAT) -> Column:
    """Epoch seconds to formatted text in the session time zone."""
    return F.from_unixtime(seconds, pattern)


def date_parts(ts: Column) -> dict[str, Column]:
    """Calendar year, month (1-12) and day of year (1-366) as integers."""
    return {"year": F.year(ts), "month": F.month(ts), "day_of_year": F.dayofyear(ts)}


def date_parts_text(ts: Column) -> dict[str, Column]:
    """The same parts as unpadded text."""
    return {
        "year": F.date_format(ts, "y"),
        "month": F.date_format(ts, "M"),
        "day_of_year": F.date_format(ts, "D"),
    }


def from_utc(ts: Column, zone: str) -> Column:
    """The wall clock shown in ``zone`` at the UTC instant ``ts``."""
    return F.from_utc_timestamp(ts, zone)


def to_utc(wall: Column, zone: str) -> Column:
    """The UTC instant at which clocks in ``zone`` showed ``wall``.

    Uses the zone's daylight-saving rules for that date. A wall time that was
    skipped by a spring change takes the offset in force after the change;
    a repeated autumn hour takes the earlier (summer) offset.
    """
    first = F.to_utc_timestamp(wall, zone)
    shown = F.from_utc_timestamp(first, zone)
    # Inside a gap the first answer shows a later wall clock; the offset in
    # force at that instant is the one after the change.
    later_offset = F.unix_micros(shown) - F.unix_micros(first)
    shifted = F.timestamp_micros(F.unix_micros(wall) - later_offset)
    return F.when(shown == wall, first).otherwise(shifted)


def run_stamp(as_of: str | datetime | None = None) -> dict[str, Column]:
    """The run's date, timestamp and epoch seconds; fixed when ``as_of`` is given."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return {
        "run_date": F.to_date(now),
        "run_ts": now,
        "run_epoch": F.unix_seconds(now),
    }


def elapsed_seconds(start: Column, as_of: str | datetime | None = None) -> Column:
    """Seconds from ``start`` to the run time (or ``as_of``)."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.unix_seconds(now) - F.unix_seconds(start.cast("timestamp"))


def age_years(birth: Column, death: Column, as_of: str | None = None) -> Column:
    """Fractional age: absolute days from birth to death (or today) over 365."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.abs(F.datediff(F.coalesce(death, today), birth)) / F.lit(365)


def years_since(year_text: Column, as_of: str | None = None) -> Column:
    """Fractional years from 1 January of a year (text) to today, over 365 days."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.abs(F.datediff(today, parse_date(year_text, "yyyy"))) / F.lit(365)
