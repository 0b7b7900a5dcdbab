"""Timestamp arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    unix_micros,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_ONE_MICROSECOND = "interval '0.000001' second"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return expr(f"timestamp_ntz'{value.isoformat()}'")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", _to_column(timestamp) - expr(_EPOCH), expr(_ONE_MICROSECOND)
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_ONE_MICROSECOND) * _to_column(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including the fractional part."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / 1e6


def floor_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    micros = to_epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(interval // MICROSECOND)))


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return floor_to_interval(timestamp, timedelta(seconds=1))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware `timestamp` to a UTC `timestamp_ntz`."""
    return from_epoch_micros(unix_micros(timestamp))


def format_interval(interval: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{interval // timedelta(milliseconds=1)} milliseconds"


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_number(timestamp: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 202503."""
    day = day_of(timestamp)
    return year(day) * 100 + month(day)


def day_number(timestamp: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer, such as 20250314."""
    return month_number(timestamp) * 100 + dayofmonth(day_of(timestamp))


def parse_event_time(column: str = "event_timestamp") -> Column:
    """Parse a producer's ISO timestamp, returning null for malformed strings or invalid dates."""
    return when(
        col(column).rlike(_ISO_TIMESTAMP_PATTERN), col(column).try_cast("timestamp_ntz")
    )


def in_range(
    column: str, since: datetime | None = None, until: datetime | None = None
) -> Column:
    """Return whether a timestamp is in `[since, until)`. None leaves that end unbounded."""
    condition = lit(True)
    if since is not None:
        condition &= col(column) >= timestamp_literal(since)
    if until is not None:
        condition &= col(column) < timestamp_literal(until)
    return condition
