"""Frequent itemset mining for URLs that are requested together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array

from hitparade.functions.times import HOUR, period_end
from hitparade.operators.counting import filter_countable_events
from hitparade.session import shuffle_partitions
from hitparade.sources.scratch import materialize, materialize_counted

_RESULT_SCHEMA = "urls ARRAY<STRING>, set_size BIGINT, baskets BIGINT, support DOUBLE"


def frequent_url_sets(
    events: DataFrame, min_baskets: int = 5, support_denominator: int = 100
) -> DataFrame:
    """Return all frequent itemsets of two or more URLs.

    A basket holds the URLs one client requested in one clock hour. An itemset is frequent if it
    appears in at least ``min_baskets`` baskets with a support of at least ``1 / support_denominator``.
    Infrequent URLs cannot be in such an itemset and are pruned before baskets are collected, which
    keeps even a crawler's basket small. Parallel FP-growth then mines the itemsets without
    enumerating the pairs in each basket.
    """
    spark = events.sparkSession
    items = materialize(
        filter_countable_events(events, "ip", "url")
        .select("ip", period_end("event_time", HOUR).alias("hour"), "url")
        .distinct()
    )
    total_baskets = items.select("ip", "hour").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    frequent_urls = materialize(
        items.groupBy("url").count().filter(col("count") >= min_count)
    )
    baskets, retained_count = materialize_counted(
        items.join(frequent_urls, "url", "left_semi")
        .groupBy("ip", "hour")
        .agg(collect_list("url").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    if retained_count < min_count:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    # Subtract 0.5 so floating-point rounding cannot change the effective minimum count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / retained_count,
        numPartitions=shuffle_partitions(spark),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter("size(items) > 1")
        .select(
            sort_array("items").alias("urls"),
            size("items").cast("bigint").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / total_baskets).alias("support"),
        )
    )
