"""Timestamp parsing and conversion helpers.

Instants are represented as UTC epoch seconds in columns named ``*_s`` and are converted to TIMESTAMP_NTZ
only for output. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000
HOURS_PER_DAY = 24

# Accepted timestamp and date formats. Calendar validity is checked by the cast.
_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d?-\d\d?\s+\d\d?:\d\d?:\d\d?\z"
_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"

# Fast path: nearly all timestamps are zero-padded, and a regex would dominate the parsing cost. These
# byte checks reject the signs, fractional seconds and time zones that the cast would otherwise accept.
_PADDED_TIME_SQL = """
    CASE WHEN octet_length({text}) = 19
        AND {text} >= '1'
        AND substr(binary({text}), 5, 1) = binary('-')
        AND substr(binary({text}), 11, 1) = binary(' ')
        AND substr(binary({text}), 17, 1) = binary(':')
        AND substr(binary({text}), 19) >= binary('0')
        AND substr(binary({text}), 19) <= binary('9')
    THEN try_cast({text} AS TIMESTAMP_NTZ) END
"""


def is_missing(text: Column) -> Column:
    """Return true for null or empty strings. A single space is unparseable but does not count as missing."""
    return text.isNull() | (text == "")


def parse_time(col_name: str) -> Column:
    """Parse ``Y-M-D H:M:S`` strings, with optional zero padding, as TIMESTAMP_NTZ; null if invalid."""
    normalized = F.when(
        F.col(col_name).rlike(_TIME_PATTERN), F.regexp_replace(col_name, r"\s+", " ")
    )
    return F.coalesce(
        F.expr(_PADDED_TIME_SQL.format(text=col_name)),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_seconds(col_name: str) -> Column:
    """Parse UTC timestamp strings as epoch seconds; null if missing or invalid."""
    return to_epoch_seconds(parse_time(col_name))


def parse_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD`` strings as dates; null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both TIMESTAMP_NTZ."""
    return (end - start).cast("long")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds."""
    return F.unix_timestamp(timestamp)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return F.call_function(
        "div", timestamp - _epoch(), F.expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ."""
    return _epoch() + seconds.cast("interval second")


def local_seconds(seconds: Column, time_zone: Column | str) -> Column:
    """Shift epoch seconds by the UTC offset of ``time_zone`` at that instant."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def local_time(seconds: Column, time_zone: Column | str) -> Column:
    """Convert UTC epoch seconds to wall-clock time in ``time_zone``."""
    return from_epoch_seconds(local_seconds(seconds, time_zone))


def to_partition_date(timestamp: Column) -> Column:
    """Return a timestamp's partition date. Sentinels shifted past year 9999 are clamped to 9999-12-31."""
    day = timestamp.cast("date")
    max_date = F.lit(date.max)
    return F.when(day > max_date, max_date).otherwise(day)


def midnight_after(day: Column) -> Column:
    """Return the start of the next day as a TIMESTAMP_NTZ."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def floor_to(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def as_date(day: date | str) -> date:
    """Convert a job parameter, given as a date or an ISO string, to a date."""
    return (
        date.fromisoformat(day)
        if isinstance(day, str)
        else date(day.year, day.month, day.day)
    )


def as_utc(text: str) -> datetime:
    """Parse a job's ISO timestamp parameter as a naive UTC datetime. Assume UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def day_before(as_of: date | str) -> date:
    """Return the day before ``as_of``, the run's business date. Never reads the system clock."""
    return as_date(as_of) - timedelta(days=1)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
