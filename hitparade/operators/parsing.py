"""Parse log lines into typed events, for batch and streaming DataFrames.

Each parser reads the column ``line``, keeps the other columns and adds the event's fields.
``on_error`` controls how a malformed line is handled: ``fail`` stops the job, ``drop``
filters it out, and ``flag`` keeps it with null fields and a ``reason``.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    rtrim,
    size,
    split,
    substring,
    translate,
    trim,
    unix_millis,
    when,
)

from hitparade.functions.times import millis_to_timestamp

OnError = Literal["fail", "drop", "flag"]

EVENT_FIELDS = ("ip", "event_time", "url", "host", "http_status", "user_agent")
EVENT_SCHEMA = (
    "ip STRING, event_time TIMESTAMP, url STRING, host STRING, http_status STRING, "
    "user_agent STRING"
)

_EPOCH_MILLIS_PATTERN = r"\A[+-]?[0-9]+\z"
_ISO_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that later filters reuse its result instead of recomputing.

    Spark inlines a projected expression into every filter that references it, but never inlines
    the output of a generator.
    """
    return explode(array(expr))


def _split_short_line() -> Column:
    return prevent_inlining(split(rtrim("line"), " ", 4))


def _parse_short_time(tokens: Column, max_millis: Column | None = None) -> Column:
    text = get(tokens, 1)
    millis = text.try_cast("bigint")
    is_valid = (size(tokens) >= 3) & text.rlike(_EPOCH_MILLIS_PATTERN)
    if max_millis is not None:
        is_valid &= millis <= max_millis
    return when(is_valid, millis_to_timestamp(millis))


def _extract_short_fields(tokens: Column) -> dict[str, Column]:
    return {"ip": get(tokens, 0), "url": get(tokens, 2)}


def _split_extended_line() -> Column:
    # Spark recompiles a split pattern for each row, unless it is a single literal character.
    line = trim("line")
    tokens = when(line.contains("  "), split(line, " +", 6)).otherwise(
        split(line, " ", 6)
    )
    return prevent_inlining(tokens)


def _has_extended_layout(tokens: Column) -> Column:
    raw_agent = get(tokens, 5)
    is_quoted = (
        raw_agent.startswith('"')
        & raw_agent.endswith('"')
        & (octet_length(raw_agent) > 1)
    )
    return (size(tokens) == 6) & is_quoted


def _parse_iso_millis(text: Column) -> Column:
    return when(text.rlike(_ISO_TIME_PATTERN), unix_millis(text.try_cast("timestamp")))


def _parse_extended_time(tokens: Column) -> Column:
    text = get(tokens, 1)
    is_valid = _has_extended_layout(tokens) & text.rlike(_ISO_TIME_PATTERN)
    return when(is_valid, millis_to_timestamp(unix_millis(text.try_cast("timestamp"))))


def _extract_extended_fields(tokens: Column) -> dict[str, Column]:
    raw_agent = get(tokens, 5)
    return {
        "ip": get(tokens, 0),
        "url": get(tokens, 2),
        "host": get(tokens, 3),
        "http_status": get(tokens, 4),
        "user_agent": substring(raw_agent, 2, length(raw_agent) - 2),
    }


def _add_parsed_fields(
    lines: DataFrame,
    event_time: Column,
    fields: dict[str, Column],
    error_reason: Column,
    on_error: OnError,
) -> DataFrame:
    """Add parsed fields to lines with an ``event_time``, and apply ``on_error`` to the rest."""
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, got {on_error!r}"
        )
    reason = when(isnull("line"), "missing_line").otherwise(error_reason)
    if on_error == "fail":
        message = format_string("unreadable log line (%s): %s", reason, "line")
        event_time = coalesce(event_time, raise_error(message))
    is_valid = isnotnull("event_time")
    events = lines.withColumn("event_time", prevent_inlining(event_time)).withColumns(
        {name: when(is_valid, value) for name, value in fields.items()}
    )
    if on_error == "flag":
        return events.withColumn("reason", when(~is_valid, reason))
    return events.filter(is_valid)


def parse_access_log(
    lines: DataFrame, on_error: OnError = "fail", max_millis: Column | None = None
) -> DataFrame:
    """Parse ``<ip> <epoch milliseconds> <url>`` into ``ip``, ``event_time`` and ``url``.

    Every space is a delimiter, so the IP address or the URL may be empty. Trailing spaces and
    extra fields are ignored. The error reasons are ``too_few_fields`` and ``bad_timestamp``, which
    also covers times after ``max_millis`` (epoch milliseconds), if given.
    """
    tokens = col("_pieces")
    error_reason = when(size(tokens) < 3, "too_few_fields").otherwise("bad_timestamp")
    tokenized = lines.withColumn("_pieces", _split_short_line())
    events = _add_parsed_fields(
        tokenized,
        _parse_short_time(tokens, max_millis),
        _extract_short_fields(tokens),
        error_reason,
        on_error,
    )
    return events.drop("_pieces")


def parse_extended_log(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse ``<ip> <ISO-8601 time> <url> <host> <status> "<user agent>"`` into all six fields.

    Fields are delimited by one or more spaces, and the time must have a UTC offset. The error
    reasons are ``bad_layout`` and ``bad_timestamp``.
    """
    tokens = col("_pieces")
    error_reason = when(_has_extended_layout(tokens), "bad_timestamp").otherwise(
        "bad_layout"
    )
    tokenized = lines.withColumn("_pieces", _split_extended_line())
    events = _add_parsed_fields(
        tokenized,
        _parse_extended_time(tokens),
        _extract_extended_fields(tokens),
        error_reason,
        on_error,
    )
    return events.drop("_pieces")


def parse_mixed_log(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse lines of either layout into all six fields, trying the extended layout first.

    ``layout`` is ``extended``, ``short`` or null. Short lines get nulls for the fields they lack.
    """
    extended_tokens = col("_long")
    short_tokens = col("_short")
    is_extended = isnotnull("_long_time")
    tokenized = (
        lines.withColumn("_long", _split_extended_line())
        .withColumn(
            "_long_time", prevent_inlining(_parse_extended_time(extended_tokens))
        )
        .withColumn("_short", _split_short_line())
    )
    short_fields = _extract_short_fields(short_tokens)
    fields = {
        name: when(is_extended, value).otherwise(short_fields.get(name))
        for name, value in _extract_extended_fields(extended_tokens).items()
    }
    fields["layout"] = when(is_extended, "extended").otherwise("short")
    event_time = coalesce("_long_time", _parse_short_time(short_tokens))
    events = _add_parsed_fields(
        tokenized, event_time, fields, lit("unknown_layout"), on_error
    )
    return events.drop("_long", "_long_time", "_short")


def parse_access_log_lenient(lines: DataFrame, on_error: OnError = "flag") -> DataFrame:
    """Parse like ``parse_access_log``, but accept irregular whitespace and other time formats.

    Fields are delimited by one or more spaces or tabs. The time may be 13 digits of milliseconds,
    16 of microseconds, seconds with three decimals, or ISO-8601 with an offset. It is rounded down
    to milliseconds.
    """
    tokens = col("_pieces")
    text = get(tokens, 1)
    is_epoch = text.rlike(r"\A([0-9]{13}|[0-9]{16}|[0-9]{10}\.[0-9]{3})\z")
    leading_digits = translate(text, ".", "").substr(1, 13).try_cast("bigint")
    millis = when(is_epoch, leading_digits).otherwise(_parse_iso_millis(text))
    error_reason = when(size(tokens) < 3, "too_few_fields").otherwise("bad_timestamp")
    tokenized = lines.withColumn(
        "_pieces", prevent_inlining(array_remove(split("line", "[ \t]"), ""))
    )
    event_time = when(size(tokens) >= 3, millis_to_timestamp(millis))
    return _add_parsed_fields(
        tokenized, event_time, _extract_short_fields(tokens), error_reason, on_error
    ).drop("_pieces")


def filter_valid(flagged: DataFrame) -> DataFrame:
    """Return the rows with no error ``reason``."""
    return flagged.filter("reason IS NULL").drop("reason")


def filter_invalid(flagged: DataFrame) -> DataFrame:
    """Return the rows with an error ``reason``."""
    return flagged.filter("reason IS NOT NULL")
