"""Audience analytics: query parameter usage, conversion funnels and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lag,
    lit,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
)

from hitparade.functions.times import (
    SECOND,
    SESSION_GAP,
    to_micros,
    period_end,
    utc_date,
)
from hitparade.functions.urls import form_decode, query_parameters
from hitparade.operators.counting import filter_countable_events

# Maximum time range of a single client whose timestamps are collected into one array.
_TIME_BUCKET_MILLIS = 10 * SECOND


def _compute_stage_transitions(
    events: DataFrame, stages: Sequence[Column], bucket_millis: int
) -> DataFrame:
    """Map each start stage, including 0, to its end stage (``leads_to``) per client and bucket."""
    matches = array(*(coalesce(F.max(stage), lit(False)) for stage in stages))
    timestamp_matches = (
        filter_countable_events(events, "ip", "url")
        .groupBy("ip", "event_time")
        .agg(matches.alias("matches"))
    )
    buckets = timestamp_matches.groupBy(
        "ip", period_end("event_time", bucket_millis)
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        sort_array(collect_list(struct("event_time", "matches"))).alias("instants"),
    )
    advance_stage_sql = (
        "(stage, instant) -> if(get(instant.matches, stage), stage + 1, stage)"
    )
    start_stages_sql = f"sequence(0, {len(stages)})"
    transitions_sql = f"transform({start_stages_sql}, start -> aggregate(instants, start, {advance_stage_sql}))"
    return buckets.selectExpr("ip", "first", "last", f"{transitions_sql} AS leads_to")


def visit_funnel(
    events: DataFrame, stages: Sequence[Column], session_gap: int = SESSION_GAP
) -> DataFrame:
    """Return ``(visit_date, stage, visits, conversion)``; ``stages`` are per-request predicates.

    A visit reaches a stage if it matches every predicate up to that stage at strictly increasing
    timestamps. Each short time bucket is reduced independently to its stage transitions, which are
    then composed per visit. Group sizes are therefore bounded by time, even for high-volume clients.
    """
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    client_window = Window.partitionBy("ip").orderBy("first")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(client_window))
    final_stage_sql = """aggregate(
        sort_array(collect_list(struct(first, leads_to))), 0, (stage, next) -> next.leads_to[stage]
    )"""
    visits = (
        _compute_stage_transitions(
            events, stages, min(session_gap, _TIME_BUCKET_MILLIS)
        )
        .withColumn("opens", gap_micros > to_micros(session_gap))
        .withColumn("visit", count_if("opens").over(client_window))
        .groupBy("ip", "visit")
        .agg(
            utc_date(F.min("first")).alias("visit_date"),
            expr(final_stage_sql).alias("reached"),
        )
    )
    return (
        visits.withColumn("stage", expr(f"explode(sequence(1L, {len(stages)}))"))
        .groupBy("visit_date", "stage")
        .agg(
            expr("count_if(reached >= stage) AS visits"),
            expr(
                "avg(if(reached >= stage - 1, int(reached >= stage), NULL)) AS conversion"
            ),
        )
    )


def visitor_retention(events: DataFrame) -> DataFrame:
    """Count how many clients first seen on each ``cohort_date`` are active ``days_later``."""
    daily_active = (
        filter_countable_events(events, "ip")
        .select("ip", utc_date("event_time").alias("date"))
        .distinct()
    )
    return (
        daily_active.withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("ip"))
        )
        .groupBy(
            "cohort_date", expr("bigint(date_diff(date, cohort_date)) AS days_later")
        )
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", expr("visitors / cohort_size"))
    )


def count_parameter_values(events: DataFrame) -> DataFrame:
    """Return ``(param_name, param_value, hits, visitors)`` for each decoded query parameter.

    Rows are pre-aggregated by URL and client, so each combination is decoded only once.
    """

    def decode_parameter(parameter: Column) -> Column:
        parts = split(parameter, "=", 2)
        name = parts[0]
        value = coalesce(get(parts, 1), lit(""))
        return struct(
            form_decode(name).alias("param_name"),
            form_decode(value).alias("param_value"),
        )

    parameters = array_distinct(transform(query_parameters("url"), decode_parameter))
    return (
        events.filter(col("url").contains("?"))
        .groupBy("url", "ip")
        .agg(count("*").alias("hits"))
        .select(inline(parameters), "ip", "hits")
        .groupBy("param_name", "param_value")
        .agg(F.sum("hits").alias("hits"), count_distinct("ip").alias("visitors"))
    )
