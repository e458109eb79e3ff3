"""Event-time, window and date helpers.

Durations are in milliseconds and window ends are epoch milliseconds. Nothing here depends on the
session or system time zone: the zone is always passed as an argument.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    ltrim,
    pmod,
    timestamp_add,
    timestamp_millis,
    try_add,
    unix_millis,
    when,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# How far out of order events may arrive and still count in all their windows.
MAX_OUT_OF_ORDERNESS = 5 * SECOND

# Inactivity timeout: a longer gap between two requests ends a client's session.
SESSION_GAP = 30 * MINUTE

# The last millisecond of the year 9999. Log timestamps must be between 0 and this value.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# The last millisecond of the year 9998. Window ends up to this can be formatted in any time zone.
MAX_WINDOW_END = MAX_EPOCH_MILLIS - 365 * DAY


@dataclass(frozen=True)
class Windows:
    """Half-open windows of ``size`` milliseconds, one ending at every multiple of ``slide``."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(f"size must be a positive multiple of slide, got {self}")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide


SLIDING_HOUR = Windows(HOUR, 5 * MINUTE)
TUMBLING_HOUR = Windows(HOUR, HOUR)


def format_interval(millis: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{millis} milliseconds"


def to_micros(millis: int) -> int:
    """Convert milliseconds to microseconds, the precision of Spark timestamps."""
    return millis * 1000


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Rejects naive datetimes, which imply the system time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt.isoformat()).cast("timestamp")


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Also correct for negative values."""
    return value - pmod(value, lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round ``value`` up to a multiple of ``step``. Returns null on 64-bit overflow."""
    return try_add(value, pmod(-(value % step), lit(step)))


def period_number(millis: Column, period_millis: int) -> Column:
    """Return the index of the period containing ``millis``; negative before the epoch."""
    return call_function("div", floor_to(millis, period_millis), lit(period_millis))


def period_end(timestamp: Column | str, period_millis: int) -> Column:
    """Return the exclusive end of the period containing ``timestamp``, in epoch milliseconds."""
    return floor_to(unix_millis(timestamp), period_millis) + period_millis


def hour_of_day(millis: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(period_number(millis, HOUR), lit(24))


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return when(millis.between(0, MAX_EPOCH_MILLIS), timestamp_millis(millis))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(unix_millis(timestamp), DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def to_local_timestamp(millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc = timestamp_add(
        "MILLISECOND", millis, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def format_window_time(millis: Column, zone: str = "UTC") -> Column:
    """An instant as a report shows it: ``2024-01-01 01:00:00.0``, with at least one decimal."""
    text = ltrim(to_local_timestamp(millis, zone).cast("string"), lit("+"))
    return when(millis % SECOND == 0, concat(text, lit(".0"))).otherwise(text)
