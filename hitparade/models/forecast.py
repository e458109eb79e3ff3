"""Forecast one day of hourly request counts per URL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    least,
    lit,
    sqrt,
    timestamp_millis,
)

from hitparade.functions.times import DAY, HOUR, hour_of_day, period_number
from hitparade.functions.urls import ascii_lower, path_segments
from hitparade.operators.counting import count_by_window
from hitparade.sources.scratch import materialize

# Prior strength: the request count at which a section or URL profile and its parent's weigh equally.
_SECTION_PRIOR = 1000
_URL_PRIOR = 200


def _count_hourly_between(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    start_ts = timestamp_millis(lit(start_ms))
    end_ts = timestamp_millis(lit(end_ms))
    return count_by_window(
        events.filter((events.event_time >= start_ts) & (events.event_time < end_ts))
    )


def _compute_baseline_hits(history: DataFrame, days: int) -> DataFrame:
    """Return ``(url, section, hour, hits, url_hits)`` for all 24 hours of each URL seen every day.

    For each hour, the peak day's count is capped relative to the mean of the other days, so a
    one-off spike does not inflate the forecast.
    """
    window_start = col("window_end") - HOUR
    non_peak_mean = (F.sum("hits") - F.max("hits")) / (days - 1)
    capped_peak = least(
        F.max("hits"), 1.5 * non_peak_mean + 3 * sqrt(non_peak_mean + 1)
    )
    section = coalesce(ascii_lower(get(path_segments("url"), 0)), lit(""))
    return (
        history.groupBy("url", hour_of_day(window_start).alias("hour"))
        .agg(
            (non_peak_mean * (days - 1) + capped_peak).alias("hits"),
            collect_set(period_number(window_start, DAY)).alias("days"),
        )
        .groupBy("url")
        .agg(
            expr("map_from_entries(collect_list(struct(hour, hits))) AS by_hour"),
            expr("size(array_distinct(flatten(collect_list(days)))) AS days_seen"),
            F.sum("hits").alias("url_hits"),
        )
        .filter(col("days_seen") == days)
        .withColumn("section", section)
        .withColumn("hour", expr("explode(sequence(0L, 23L))"))
        .selectExpr(
            "url", "section", "hour", "coalesce(by_hour[hour], 0) AS hits", "url_hits"
        )
    )


def _smoothed_share(
    hits: Column, total: Column, parent_share_col: str, prior: int
) -> Column:
    return (hits + prior * col(parent_share_col)) / (total + prior)


def _compute_section_profiles(baseline: DataFrame) -> DataFrame:
    """Return ``(section, hour, section_share)``, smoothed towards the site-wide daily profile."""
    hits = col("hits")
    section_counts = baseline.groupBy("section", "hour").agg(
        F.sum("hits").alias("hits")
    )
    site_hits = baseline.agg(F.sum("hits")).scalar()
    site_profile = (
        section_counts.groupBy("hour")
        .agg(F.sum("hits").alias("hits"))
        .select("hour", ((hits + 1) / (site_hits + 24)).alias("site_share"))
    )
    section_hits = F.sum("hits").over(Window.partitionBy("section"))
    share = _smoothed_share(hits, section_hits, "site_share", _SECTION_PRIOR)
    # The site profile has only 24 rows, so it is safe to broadcast.
    with_site_share = section_counts.join(broadcast(site_profile), "hour")
    return with_site_share.select("section", "hour", share.alias("section_share"))


def forecast_day(events: DataFrame, day_start: int, history_days: int = 6) -> DataFrame:
    """Forecast the 24 hours from ``day_start`` for each URL requested on every day of the history.

    The forecast is the URL's daily volume times its daily profile. Low-traffic URLs are smoothed
    towards their section's profile, and low-traffic sections towards the site's. Training uses only
    events before ``day_start``, a UTC midnight in epoch milliseconds. ``actual_hits`` is the
    observed count, or 0 if there were no requests.
    """
    if day_start % DAY or history_days < 2:
        raise ValueError(
            "a forecast starts at a UTC midnight and needs two days of history"
        )
    history = _count_hourly_between(events, day_start - history_days * DAY, day_start)
    baseline = materialize(_compute_baseline_hits(history, history_days))
    share = _smoothed_share(col("hits"), col("url_hits"), "section_share", _URL_PRIOR)
    predicted = baseline.join(
        _compute_section_profiles(baseline), ["section", "hour"]
    ).select(
        "url",
        (day_start + (col("hour") + 1) * HOUR).alias("window_end"),
        (share * col("url_hits") / history_days).alias("predicted_hits"),
    )
    actual = _count_hourly_between(events, day_start, day_start + DAY)
    return predicted.join(actual, ["url", "window_end"], "left").selectExpr(
        "url", "window_end", "coalesce(hits, 0) AS actual_hits", "predicted_hits"
    )
