"""Detect hours in which a host's traffic deviates from its own baseline.

Observed and expected counts are compared using the signed root deviance, which is approximately
standard normal for Poisson counts of any size. Real traffic is overdispersed, so each host's
deviances are then standardised by their own median and spread. Using medians keeps incidents from
contaminating the baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    percentile,
    sequence,
    signum,
    some,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_millis,
    when,
)

from hitparade.functions.times import DAY, HOUR, MINUTE, hour_of_day, period_end
from hitparade.functions.urls import route
from hitparade.operators.counting import filter_countable_events
from hitparade.operators.ranking import top_n
from hitparade.sources.scratch import materialize

_HOST_HOUR_KEY = ["host", "window_end"]
_SIGNAL_VALUE_KEY = ["host", "signal", "value"]
_FINDING_KEY = [*_HOST_HOUR_KEY, "signal", "value"]

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# An ingestion delay outside this range indicates clock skew in the event time.
_VALID_DELAY_RANGE = (-MINUTE, 3 * DAY)
# A longer site-wide gap ends the current logging period; later events start a new one.
_MAX_OUTAGE = 7 * DAY
# Routes, agents and statuses with at least this share of host traffic are also monitored for drops.
_USUAL_SHARE = 0.01


def _deviance(observed: Column, expected: Column) -> Column:
    o, e = observed + 0.5, expected + 0.5
    return signum(o - e) * sqrt(F.abs(2 * (o * log(o / e) - (o - e))))


def _count_hourly_hits(events: DataFrame) -> DataFrame:
    """Count hits by host, hour, URL, status class and unversioned user agent, and add the route."""
    status = col("http_status")
    status_class = when(
        status.rlike(r"\A[1-5][0-9]{2}\z"), concat(status[1:1], lit("xx"))
    )
    counts = (
        filter_countable_events(events, "host")
        .groupBy(
            "host",
            period_end("event_time", HOUR).alias("window_end"),
            "url",
            coalesce(status_class, lit("other")).alias("status"),
            expr(
                "coalesce(regexp_replace(user_agent, '/?[0-9][0-9._]*', ''), '-') AS agent"
            ),
        )
        .agg(count("*").alias("hits"))
    )
    return counts.withColumn("route", coalesce(route("url"), lit("-")))


def _unpivot_signals(hourly_counts: DataFrame) -> DataFrame:
    # Track server errors separately from other statuses so that scanner 404s do not mask them.
    signals = """stack(5,
        'volume', 'all',
        'url_mix', route,
        'agent_mix', agent,
        'status_mix', nullif(status, '5xx'),
        'server_errors', if(status = '5xx', status, 'none')
    ) AS (signal, value)"""
    return hourly_counts.selectExpr(*_HOST_HOUR_KEY, signals, "url", "hits").filter(
        "value IS NOT NULL"
    )


def _build_site_hour_spine(host_hours: DataFrame) -> DataFrame:
    """Return each ``window_end``, including empty hours, with its logging period ID (``spell``).

    The unpartitioned window sorts only one row per hour. Periods shorter than a day are dropped
    because they have no baseline.
    """
    time_window = Window.orderBy("window_end")
    end = col("window_end")
    previous_end = when(
        end - lag(end).over(time_window) <= _MAX_OUTAGE, lag(end).over(time_window)
    )
    return (
        host_hours.filter("is_timely")
        .select(end)
        .distinct()
        .withColumn("since", previous_end + HOUR)
        .withColumn("spell", count_if(isnull("since")).over(time_window))
        .withColumn(
            "window_end", explode(sequence(coalesce("since", end), end, lit(HOUR)))
        )
        .withColumn("spell_hours", count("*").over(Window.partitionBy("spell")))
        .filter(col("spell_hours") >= DAY // HOUR)
        .select("window_end", "spell")
    )


def _build_host_hour_spine(events: DataFrame) -> DataFrame:
    """Return hits and baseline ``usual_hits`` for each host-hour with actual or expected traffic.

    A host is monitored from its first request with a valid delay to the end of the logging period.
    Only hours up to its last such request form the baseline (``is_normal``), so a host that went
    down early does not get a zero-traffic baseline.
    """
    delay = unix_millis("received_at") - unix_millis("event_time")
    host_hours = materialize(
        filter_countable_events(events, "host")
        .groupBy("host", period_end("event_time", HOUR).alias("window_end"))
        .agg(
            count("*").alias("hour_hits"),
            some(delay.between(*_VALID_DELAY_RANGE)).alias("is_timely"),
        )
    )
    site_spine = materialize(_build_site_hour_spine(host_hours))
    active_periods = (
        host_hours.filter("is_timely")
        .join(site_spine, "window_end")
        .groupBy("host", "spell")
        .agg(F.min("window_end").alias("first"), F.max("window_end").alias("last"))
    )
    host_spine = active_periods.join(site_spine, "spell").filter("window_end >= first")
    hour_of_day_window = Window.partitionBy("host", hour_of_day(col("window_end")))
    median = expr("percentile(if(is_normal, hour_hits, NULL), 0.5)").over(
        hour_of_day_window
    )
    return (
        host_spine.join(host_hours, _HOST_HOUR_KEY, "full")
        .selectExpr(*_HOST_HOUR_KEY, "hour_hits", "window_end <= last AS is_normal")
        .fillna(0, ["hour_hits"])
        .withColumn("usual_hits", coalesce(median, "hour_hits"))
        # Outside a host's monitored period, spikes can be flagged but drops cannot.
        .withColumn(
            "usual_hits", expr("least(usual_hits, nvl2(is_normal, NULL, hour_hits))")
        )
    )


def _compute_volume_deviations(host_hours: DataFrame) -> DataFrame:
    """Compare each hour's hits with the host's median for that hour of day."""
    return host_hours.selectExpr(
        *_HOST_HOUR_KEY,
        "'volume' AS signal",
        "'all' AS value",
        "is_normal",
        "hour_hits AS observed",
        "usual_hits AS expected",
    )


def _compute_mix_deviations(
    hourly_counts: DataFrame, host_hours: DataFrame
) -> DataFrame:
    """Compare each value's hourly hits with those implied by its share in the host's other hours.

    Each hour's weight is capped at its baseline hits, so a spike cannot dominate the baseline mix.
    A value matches its expectation if either its share or its hit count is stable, so it is not
    flagged because another value changed.
    """
    host_hours = host_hours.filter("hour_hits > 0").withColumn(
        "weight", least("hour_hits", "usual_hits")
    )
    host_hours = host_hours.withColumn(
        "host_weight", F.sum("weight").over(Window.partitionBy("host"))
    )
    observed_counts = materialize(
        _unpivot_signals(hourly_counts)
        .filter("signal != 'volume'")
        .groupBy(*_FINDING_KEY)
        .agg(F.sum("hits").alias("observed"))
    )
    row_weight = expr("observed * weight / hour_hits")
    value_weights = materialize(
        observed_counts.join(host_hours, _HOST_HOUR_KEY)
        .groupBy(*_SIGNAL_VALUE_KEY)
        .agg(
            F.sum(row_weight).alias("value_weight"),
            F.max("host_weight").alias("of_weight"),
        )
    )
    frequent_values = value_weights.filter(
        col("value_weight") >= _USUAL_SHARE * col("of_weight")
    )
    missing_values = frequent_values.join(host_hours, "host").join(
        observed_counts, _FINDING_KEY, "left_anti"
    )
    share = try_divide(col("value_weight") - row_weight, expr("host_weight - weight"))
    low, high = (
        F.abs(share) * bound_fn("hour_hits", "usual_hits")
        for bound_fn in (least, greatest)
    )
    return (
        observed_counts.unionByName(
            missing_values.selectExpr(*_FINDING_KEY, "0L AS observed")
        )
        .join(host_hours, _HOST_HOUR_KEY)
        .join(value_weights, _SIGNAL_VALUE_KEY)
        .withColumn("expected", greatest(low, least(high, "observed")))
        .select(*_FINDING_KEY, "is_normal", "observed", "expected")
    )


def _score_deviations(deviations: DataFrame) -> DataFrame:
    """Standardise deviances by the median and 90th percentile of the baseline hourly maxima.

    A deviation that occurs in one hour out of ten is therefore treated as normal.
    """
    deviance = _deviance(col("observed"), col("expected"))
    median, p90 = (percentile("largest", quantile) for quantile in (0.5, 0.9))
    baseline_stats = (
        deviations.groupBy(*_HOST_HOUR_KEY, "signal")
        .agg(F.max(when(col("is_normal"), deviance)).alias("largest"))
        .groupBy("host", "signal")
        .agg(
            greatest(median, lit(0)).alias("median"),
            greatest((p90 - median) / _P90_Z_SCORE, lit(1)).alias("spread"),
        )
    )
    excess = greatest(F.abs(deviance) - col("median"), lit(0))
    score = (signum(deviance) * excess / col("spread")).alias("score")
    with_stats = deviations.join(materialize(baseline_stats), ["host", "signal"])
    return with_stats.select(*_FINDING_KEY, "observed", "expected", score)


def _collect_top_urls(df: DataFrame, group_cols: list[str], n: int) -> DataFrame:
    counts = (
        df.filter("url IS NOT NULL")
        .groupBy(*group_cols, "url")
        .agg(F.sum("hits").alias("hits"))
    )
    ranked_urls = sort_array(collect_list(struct("rank", "url")))["url"]
    return (
        top_n(counts, n, group_cols)
        .groupBy(*group_cols)
        .agg(ranked_urls.alias("top_urls"))
    )


def detect_anomalous_hours(
    events: DataFrame, threshold: float = 4.0, max_urls: int = 3
) -> DataFrame:
    """Return one row per host, hour, ``signal`` and ``value`` where ``abs(score) >= threshold``.

    The signals are ``volume``, ``url_mix``, ``agent_mix``, ``status_mix`` and ``server_errors``.
    ``value`` is the route, agent or status class, with its ``observed`` and ``expected`` hits.
    ``score`` is negative for a drop. ``top_urls`` lists the most requested URLs among those hits
    or, for a drop, among that value's hits across all hours. Every hour with events is evaluated.
    """
    hourly_counts = materialize(_count_hourly_hits(events))
    host_hours = materialize(_build_host_hour_spine(events))
    deviations = materialize(
        _compute_volume_deviations(host_hours).unionByName(
            _compute_mix_deviations(hourly_counts, host_hours)
        )
    )
    scored = _score_deviations(deviations).filter(
        "signal != 'server_errors' OR value = '5xx'"
    )
    findings = materialize(scored.filter(F.abs("score") >= threshold))
    is_drop = col("score") < 0
    # Findings are inherently hot keys, so repartition with the URL after the join to avoid skew.
    finding_hits = (
        _unpivot_signals(hourly_counts)
        .join(findings, _FINDING_KEY, "left_semi")
        .repartition(*_FINDING_KEY, "url")
    )
    finding_urls = _collect_top_urls(finding_hits, _FINDING_KEY, max_urls)
    baseline_hits = _unpivot_signals(hourly_counts).join(
        findings.filter(is_drop), _SIGNAL_VALUE_KEY, "left_semi"
    )
    baseline_urls = _collect_top_urls(
        baseline_hits.repartition(*_SIGNAL_VALUE_KEY, "url"),
        _SIGNAL_VALUE_KEY,
        max_urls,
    ).toDF(*_SIGNAL_VALUE_KEY, "usual_urls")
    top_urls = when(is_drop, col("usual_urls")).otherwise(col("top_urls"))
    return (
        findings.join(finding_urls, _FINDING_KEY, "left")
        .join(baseline_urls, _SIGNAL_VALUE_KEY, "left")
        .select(*findings.columns, coalesce(top_urls, array()).alias("top_urls"))
    )
