"""UTC timestamp arithmetic, independent of the system, JVM and session time zones.

Timestamps pass between Spark and Python as microseconds since the epoch. Collecting a timestamp
column directly would convert it to the system time zone, and a watermark shifted by a few hours
silently skips rows.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

END_OF_TIME = datetime.max.replace(tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime, or return None if ``micros`` is None."""
    return None if micros is None else _EPOCH + micros * MICROSECOND


def parse_instant(text: str) -> datetime:
    """Parse an ISO date or timestamp to a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit((timestamp - _EPOCH) // MICROSECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if nonzero."""
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch_ntz).cast(
        "string"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
