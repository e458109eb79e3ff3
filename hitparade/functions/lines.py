"""Column expressions for formatting events as three-field log lines and decoding bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    unix_millis,
    when,
)

from hitparade.functions.times import MAX_EPOCH_MILLIS

_SEPARATOR = r"[ \r\n]"


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD. Preserves nulls."""
    return make_valid_utf8(value.cast("string"))


def format_log_line() -> Column:
    """Format an event as ``<ip> <epoch milliseconds> <url>``, using ``-`` for a null IP."""
    return concat_ws(" ", coalesce("ip", lit("-")), unix_millis("event_time"), "url")


def log_line_rejection_reason() -> Column:
    """Return the reason an event cannot round-trip through a log line, or null if it can."""
    url = col("url")
    return (
        when(isnull("event_time"), "missing_time")
        .when(
            ~unix_millis("event_time").between(0, MAX_EPOCH_MILLIS), "time_out_of_range"
        )
        .when(url.isNull() | (url == ""), "missing_url")
        .when(url.rlike(_SEPARATOR), "separator_in_url")
        .when(col("ip").rlike(_SEPARATOR), "separator_in_ip")
    )
