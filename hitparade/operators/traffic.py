"""Traffic aggregates: dashboard rollups, concentration metrics and heavy-hitter path prefixes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    unix_millis,
    when,
)

from hitparade.functions.statuses import is_server_error
from hitparade.functions.times import DAY, HOUR, floor_to, format_window_time
from hitparade.functions.urls import join_path, path_segments
from hitparade.operators.counting import count_by_key, filter_countable_events

# Deeper prefixes are generated only if their ancestor at this depth is frequent.
_SHALLOW_DEPTH = 8


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Roll up hits, errors and exact distinct visitors and URLs at four levels of time and host.

    Events are pre-aggregated to one row per hour, host and IP or URL, so only those rows are
    replicated for the coarser levels.
    """
    hourly_counts = (
        filter_countable_events(events)
        .select(
            floor_to(unix_millis("event_time"), HOUR).alias("hour"),
            coalesce("host", lit("-")).alias("host"),
            is_server_error().alias("failed"),
            array("ip", "url").alias("values"),
        )
        .select("hour", "host", "failed", posexplode("values").alias("is_url", "value"))
        .groupBy("hour", "host", "is_url", "value")
        .agg(count("*").alias("hits"), count_if("failed").alias("errors"))
    )
    levels_expr = f"""stack(4,
        'hour_host', hour, host,
        'day_host', hour - hour % {DAY}, host,
        'day', hour - hour % {DAY}, '*',
        'total', 0L, '*') AS (level, start, host)"""
    formatted_start = format_window_time(col("start"))
    period = (
        when(col("level") == "total", "all")
        .when(col("level") == "hour_host", substring_index(formatted_start, ":", 1))
        .otherwise(substring_index(formatted_start, " ", 1))
    )
    return (
        hourly_counts.selectExpr(levels_expr, "is_url", "value", "hits", "errors")
        .groupBy("level", "start", "host", "is_url", "value")
        .agg(F.sum("hits").alias("hits"), F.sum("errors").alias("errors"))
        .groupBy("level", "start", "host")
        .agg(
            expr("sum(hits * is_url) AS hits"),
            expr("sum(errors * is_url) AS errors"),
            expr("count_if(is_url = 0 AND value IS NOT NULL) AS visitors"),
            expr("count_if(is_url = 1 AND value IS NOT NULL) AS urls"),
        )
        .select(
            "level",
            period.alias("period"),
            "host",
            "hits",
            "errors",
            "visitors",
            "urls",
        )
    )


def traffic_concentration(counts: DataFrame) -> DataFrame:
    """Compute each window's top-10 share of hits and the number of URLs covering 90% of hits.

    URLs with equal counts are first grouped into tiers. A window of N hits has fewer than
    sqrt(2N) tiers, so sorting them is cheap even with a long tail.
    """
    total_window = Window.partitionBy("window_end")
    cumulative_window = total_window.orderBy(desc("each"))
    tiers = (
        counts.groupBy("window_end", col("hits").alias("each"))
        .agg(count("*").alias("urls"), F.sum("hits").alias("hits"))
        .withColumns(
            {
                "total": F.sum("hits").over(total_window),
                "urls_above": F.sum("urls").over(cumulative_window) - col("urls"),
                "hits_above": F.sum("hits").over(cumulative_window) - col("hits"),
            }
        )
        .withColumn("lacking", expr("(9 * total + 9) DIV 10 - hits_above"))
    )

    def clamp(count_expr: str) -> Column:
        return greatest(lit(0), least("urls", expr(count_expr)))

    return tiers.groupBy("window_end").agg(
        F.sum("hits").alias("hits"),
        F.sum("urls").alias("urls"),
        expr("sum(if(each = 1, urls, 0)) AS single_hit_urls"),
        (F.sum(clamp("10 - urls_above") * col("each")) / F.sum("hits")).alias(
            "top10_share"
        ),
        F.sum(clamp("(lacking + each - 1) DIV each")).alias("urls_for_90"),
    )


def _count_by_prefix(paths: DataFrame, min_depth: int, max_depth: Column) -> DataFrame:
    return (
        paths.withColumn("depth", explode(sequence(lit(min_depth), max_depth)))
        .groupBy("depth", join_path(F.slice("segments", 1, "depth")).alias("prefix"))
        .agg(F.sum("hits").alias("total_hits"))
    )


def _find_frequent_prefixes(events: DataFrame, inverse_support: int) -> DataFrame:
    """Find prefixes that cover at least 1 / ``inverse_support`` of the rows.

    There are at most ``inverse_support`` such prefixes per depth.
    """
    counts = count_by_key(events)
    is_frequent = (
        col("total_hits") * inverse_support >= counts.agg(F.sum("hits")).scalar()
    )
    paths = counts.select(path_segments("url").alias("segments"), "hits")
    depth = size("segments")
    shallow = _count_by_prefix(paths, 0, least(depth, lit(_SHALLOW_DEPTH))).filter(
        is_frequent
    )
    deep_paths = (
        paths.filter(depth > _SHALLOW_DEPTH)
        .withColumn("prefix", join_path(F.slice("segments", 1, _SHALLOW_DEPTH)))
        .join(shallow, "prefix", "left_semi")
    )
    return shallow.unionByName(
        _count_by_prefix(deep_paths, _SHALLOW_DEPTH + 1, depth).filter(is_frequent)
    )


def heavy_path_prefixes(events: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Compute the exact hierarchical heavy hitters of the URL tree.

    A prefix is heavy if it covers at least 1 / ``inverse_support`` of all rows, not counting those
    under deeper heavy prefixes; the remaining rows are its ``own_hits``. Only prefixes whose total
    meets the threshold are candidates. There are at most ``inverse_support`` per depth, so a
    single bottom-up fold evaluates them all.
    """
    root_hits = element_at("busy", -1)["total_hits"]

    def append_if_heavy(acc: Column, node: Column) -> Column:
        subtree = when(node["depth"] == 0, "/").otherwise(
            concat(node["prefix"], lit("/"))
        )
        own_hits = aggregate(
            F.filter(acc, lambda entry: entry["prefix"].startswith(subtree)),
            node["total_hits"],
            lambda remaining, descendant: remaining - descendant["own_hits"],
        )
        row = struct(
            node["prefix"].alias("prefix"),
            node["depth"].cast("bigint").alias("depth"),
            own_hits.alias("own_hits"),
            node["total_hits"].alias("total_hits"),
        )
        return when(
            own_hits * inverse_support >= root_hits, concat(acc, array(row))
        ).otherwise(acc)

    empty_array = array().cast(
        "ARRAY<STRUCT<prefix: STRING, depth: BIGINT, own_hits: BIGINT, total_hits: BIGINT>>"
    )
    deepest_first = sort_array(
        collect_list(struct("depth", "prefix", "total_hits")), False
    )
    return (
        _find_frequent_prefixes(events, inverse_support)
        .agg(deepest_first.alias("busy"))
        .select(inline(aggregate("busy", empty_array, append_if_heavy)))
    )
