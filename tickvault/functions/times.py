"""Timestamp arithmetic, parsing and formatting. All timestamps are UTC with microsecond precision."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    lit,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def to_timestamp_column(ts: datetime | Column) -> Column:
    return ts if isinstance(ts, Column) else lit(as_utc(ts))


def ceil_duration(duration: timedelta, step: timedelta) -> timedelta:
    """Round ``duration`` up to a multiple of ``step``."""
    return -(-duration // step) * step


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(step))))


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``step`` since the epoch."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(micros(step))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the full periods elapsed from ``start`` to a later ``end``, ignoring calendar boundaries."""
    return call_function("div", micros_between(start, end), lit(micros(period)))


def parse_time(text: Column, separator: str) -> Column:
    """Parse ``yyyy-MM-dd<separator>HH:mm:ss[.fraction]``. Return null for other formats and invalid timestamps."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d+)?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def format_time(ts: Column, separator: str) -> Column:
    """Format a timestamp as ``parse_time`` expects, with six fractional digits unless they are all zero."""
    formatted = date_format(ts, f"yyyy-MM-dd'{separator}'HH:mm:ss.SSSSSS")
    return replace(formatted, lit(".000000"), lit(""))
