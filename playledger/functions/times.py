"""Date and timestamp expressions that are independent of the session time zone.

An *instant* is a ``TIMESTAMP``; a *local time* is a ``TIMESTAMP_NTZ`` at a fixed UTC offset. Spark's casts
between the two, and its day arithmetic on instants, depend on the session time zone, so these functions use
microsecond arithmetic instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

# Accepted input formats for play timestamps and release dates.
PLAYED_AT_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})\z"
RELEASE_DATE_PATTERN = r"\A(?!0000)\d{4}(?:-\d{2}){0,2}\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_WALL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def instant_literal(dt: datetime) -> Column:
    """Create a ``TIMESTAMP`` literal. ``dt`` must be timezone-aware."""
    return timestamp_micros(lit(to_micros(dt - _EPOCH)))


def parse_played_at(text: Column) -> Column:
    """Parse an ISO-8601 string as an instant. Return null if it is invalid or has no time zone."""
    return when(text.rlike(PLAYED_AT_PATTERN), text.try_cast("timestamp"))


def parse_release_date(text: Column) -> Column:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` as a date, or null if invalid. Missing parts default to 01."""
    return when(text.rlike(RELEASE_DATE_PATTERN), text.try_cast("date"))


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to an instant, even across a daylight-saving transition."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def to_local_time(instant: Column | str, utc_offset: timedelta) -> Column:
    """Convert an instant to local time at a fixed UTC offset, preserving fractional seconds."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant) + to_micros(utc_offset), expr(_WALL_EPOCH)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return to_date(to_local_time(instant, timedelta(0)))


def month_start(local_time: Column | str) -> Column:
    """Return the first day of the month containing ``local_time``."""
    return trunc(to_date(local_time), "month")


def interval_since_calendar_start(local_time: Column) -> Column:
    """Convert a local time to an interval since 0001-01-01, which supports negation and division."""
    return local_time - expr(_CALENDAR_START)


def time_bucket(local_time: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``local_time``."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"a block must last a positive whole number of seconds, not {width}"
        )
    return floor(interval_since_calendar_start(local_time).cast("bigint") / seconds)
