"""Date and time expressions. All use UTC and are independent of the session time zone.

Dates are represented as epoch days (days since 1970-01-01) for grouping, joins and arithmetic,
and are formatted as strings only for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Timestamp format used by exports and the feed, e.g. 2023-09-14 08:30:00 UTC
_EXPORT_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"


def parse_utc_time(text: Column) -> Column:
    """Parse an export timestamp, returning null for other formats and invalid times."""
    return when(text.rlike(_EXPORT_TIME_PATTERN), text.try_cast("timestamp"))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str = "event_time") -> Column:
    """Convert a timestamp to its UTC epoch day."""
    return time_bucket(timestamp, DAY).cast("int")


def date_to_epoch_day(date: str) -> Column:
    """Convert a ``yyyy-MM-dd`` date string to an epoch day."""
    return unix_date(lit(date).cast("date"))


def start_of_day(epoch_day: Column) -> Column:
    """Return midnight UTC of an epoch day. Filtering timestamps against it allows file skipping."""
    return timestamp_seconds(epoch_day.cast("long") * DAY)


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return date_from_unix_date(epoch_day).cast("string")


def format_utc_date(timestamp: Column | str = "event_time") -> Column:
    """Format a timestamp's UTC date as ``yyyy-MM-dd``."""
    return format_epoch_day(utc_day(timestamp))


def iso_weekday(epoch_day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Epoch day 0 was a Thursday."""
    return pmod(epoch_day + 3, 7) + 1


def start_of_week(epoch_day: Column) -> Column:
    """Return the epoch day of the Monday on or before the given day."""
    return epoch_day - iso_weekday(epoch_day) + 1


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
