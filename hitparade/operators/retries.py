"""Match server errors to the same client's next successful request for the same URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from hitparade.functions.statuses import is_server_error, is_success
from hitparade.functions.times import MINUTE, floor_to, to_micros
from hitparade.operators.counting import filter_countable_events

OUTCOME_SCHEMA = "ip STRING, url STRING, time BIGINT, failed BOOLEAN, succeeded BOOLEAN"
MATCH_SCHEMA = "ip STRING, url STRING, failed_at TIMESTAMP, recovered_at TIMESTAMP"


def get_request_outcomes(events: DataFrame) -> DataFrame:
    """Return each request's IP, URL, ``time`` in microseconds, and failure and success flags."""
    return filter_countable_events(events, "ip", "url").select(
        "ip",
        "url",
        unix_micros("event_time").alias("time"),
        is_server_error().alias("failed"),
        is_success().alias("succeeded"),
    )


def match_retries(outcomes: DataFrame, max_delay: int = MINUTE) -> DataFrame:
    """Return one row per distinct error, with the first later success within ``max_delay``.

    ``outcomes`` is the output of ``get_request_outcomes``. Joining errors to successes would be
    quadratic for a high-volume client. This as-of match instead scans time buckets of length
    ``max_delay`` in descending order, tracking the earliest success seen so far. Each error is
    looked up in its own bucket and in the next.
    """
    max_delay_micros = to_micros(max_delay)
    time = col("time")
    first_bucket = floor_to(time, max_delay_micros)
    last_bucket = when(col("failed"), first_bucket + max_delay_micros).otherwise(
        first_bucket
    )
    lookahead_window = (
        Window.partitionBy("slice", "ip", "url")
        .orderBy(time.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outcomes.filter("failed OR succeeded")
        .groupBy("ip", "url", "time")
        .agg(F.max("failed").alias("failed"), F.max("succeeded").alias("succeeded"))
        .withColumn(
            "slice", explode(sequence(first_bucket, last_bucket, lit(max_delay_micros)))
        )
        .withColumn(
            "success", F.min(when(col("succeeded"), time)).over(lookahead_window)
        )
        .filter("failed")
        .groupBy("ip", "url", timestamp_micros(time).alias("failed_at"))
        .agg(
            F.min(
                when(col("success") - time <= max_delay_micros, col("success"))
            ).alias("success")
        )
        .selectExpr(
            "ip", "url", "failed_at", "timestamp_micros(success) AS recovered_at"
        )
    )
