"""Window-over-window changes in rankings and traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hitparade.functions.times import HOUR
from hitparade.operators.ranking import top_n
from hitparade.sources.scratch import materialize

# Number of salt buckets for joining an hour's counts to the next hour's top URLs.
_SHARDS_PER_HOUR = 64


def rank_movement(hourly_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each hour's top ``n`` URLs with their rank and hits in the previous hour.

    The previous rank may be outside the top ``n``. It is computed by counting higher-ranked URLs,
    which avoids sorting the previous hour.
    """
    hourly_counts = materialize(hourly_counts)
    previous_counts = hourly_counts.withColumn("window_end", col("window_end") + HOUR)
    ranking = materialize(top_n(hourly_counts, n))
    rank_targets = materialize(
        previous_counts.join(ranking, ["window_end", "url"], "left_semi")
        .groupBy("window_end")
        .agg(collect_list(struct("hits", "url")).alias("sought"))
        .withColumn("shard", expr(f"explode(sequence(0L, {_SHARDS_PER_HOUR - 1}))"))
    )
    previous_ranks = (
        previous_counts.withColumn(
            "shard", pmod(xxhash64("url"), lit(_SHARDS_PER_HOUR))
        )
        .join(rank_targets, ["window_end", "shard"])
        .selectExpr(
            "window_end", "struct(hits, url) AS other", "explode(sought) AS leader"
        )
        .groupBy(
            "window_end",
            expr("leader.url AS url"),
            expr("leader.hits AS previous_hits"),
        )
        .agg(expr("count_if(other >= leader) AS previous_rank"))
    )
    return ranking.join(previous_ranks, ["window_end", "url"], "left").selectExpr(
        "window_end",
        "rank",
        "url",
        "hits",
        "previous_rank",
        "coalesce(previous_hits, 0) AS previous_hits",
        "previous_rank - rank AS places_gained",
    )


def ranking_streaks(ranking: DataFrame, slide: int) -> DataFrame:
    """Return a row per streak of consecutive windows, ``slide`` apart, in which a URL is ranked."""
    row_num = (
        row_number()
        .over(Window.partitionBy("url").orderBy("window_end"))
        .cast("bigint")
    )
    return (
        ranking.withColumn("streak", col("window_end") - row_num * slide)
        .groupBy("url", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("hits").alias("peak_hits"),
        )
        .drop("streak")
    )


def ranking_changes(ranking: DataFrame, slide: int) -> DataFrame:
    """Detect when a URL ``entered`` or ``left`` a ranking, keyed by the later window's end.

    ``rank`` and ``hits`` come from the window in which the URL is ranked.
    """
    url_window = Window.partitionBy("url").orderBy("window_end")
    end = col("window_end")
    entered = ~lag(end).over(url_window).eqNullSafe(end - slide)
    exited = ~lead(end).over(url_window).eqNullSafe(end + slide)
    return (
        ranking.withColumn(
            "changes", array(when(entered, "entered"), when(exited, "left"))
        )
        .select("window_end", "url", explode("changes").alias("change"), "rank", "hits")
        .filter("change IS NOT NULL")
        .withColumn(
            "window_end", when(col("change") == "left", end + slide).otherwise(end)
        )
    )


def url_spikes(
    hourly_counts: DataFrame,
    lookback_hours: int = 24,
    factor: int = 5,
    min_hits: int = 10,
) -> DataFrame:
    """Find hours in which a URL's hits are at least ``factor`` times its trailing hourly average.

    The ``baseline`` only includes hours in which the site had traffic, so a logging outage does
    not cause a false spike for every URL.
    """
    lookback = (
        Window.partitionBy("url")
        .orderBy("window_end")
        .rangeBetween(-lookback_hours * HOUR, -1)
    )
    end = col("window_end")
    following_hours = sequence(end + HOUR, end + lookback_hours * HOUR, lit(HOUR))
    coverage = (
        hourly_counts.groupBy("window_end")
        .agg(F.sum("hits").alias("hits"))
        .filter("hits > 0")
        .select(explode(following_hours).alias("window_end"))
        .groupBy("window_end")
        .agg(count("*").alias("prior_hours"))
    )
    return (
        hourly_counts.withColumn(
            "prior_hits", coalesce(F.sum("hits").over(lookback), lit(0))
        )
        .filter(col("hits") >= min_hits)
        .join(coverage, "window_end")
        .filter(col("hits") * col("prior_hours") >= factor * col("prior_hits"))
        .withColumn("baseline", expr("prior_hits / prior_hours"))
    )
