"""Cluster URLs by their daily traffic profiles."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, unix_millis

from hitparade.functions.times import hour_of_day
from hitparade.operators.counting import filter_countable_events
from hitparade.sources.scratch import materialize

_HOURS = range(24)


def compute_daily_profiles(events: DataFrame, min_hits: int = 24) -> DataFrame:
    """Return ``(url, hits, peak_hour, profile)``; ``profile`` is the share of hits per UTC hour."""
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, hits, 0)) / sum(hits)" for hour in _HOURS
    )
    return (
        filter_countable_events(events, "url")
        .groupBy("url", hour_of_day(unix_millis("event_time")).alias("hour"))
        .agg(count("*").alias("hits"))
        .groupBy("url")
        .agg(F.sum("hits").alias("hits"), expr(f"array({shares_sql}) AS profile"))
        .filter(col("hits") >= min_hits)
        .withColumn(
            "peak_hour", expr("array_position(profile, array_max(profile)) - 1")
        )
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, attempts: int
) -> DataFrame:
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=100, tol=1e-4)
    # Extra initialisation steps help find rare distinct profiles when most are nearly identical.
    models = (
        kmeans.setSeed(i).setInitSteps(2 + i).fit(features)
        for i in range(10 * attempts)
    )
    valid_models = (
        m for m in models if sum(size > 0 for size in m.summary.clusterSizes) == k
    )
    best_model = min(
        islice(valid_models, attempts),
        key=lambda m: m.summary.trainingCost,
        default=None,
    )
    if best_model is None:
        raise RuntimeError(f"the profiles are too alike to be split into {k} clusters")
    return best_model.transform(features).drop("features")


def cluster_daily_profiles(
    events: DataFrame, num_clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Cluster URLs by daily profile and return ``(url, hits, peak_hour, cluster, distance)``.

    K-means can converge to a poor local optimum, so the lowest-cost of ``attempts`` runs is used.
    ``distance`` is the Euclidean distance from the URL's profile to its cluster centroid.
    """
    assignments = _assign_clusters(
        materialize(compute_daily_profiles(events)), num_clusters, attempts
    )
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    # There is only one centroid row per cluster, so it is safe to broadcast.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "url",
        "hits",
        "peak_hour",
        "bigint(cluster) AS cluster",
        f"sqrt({squared_distance_sql}) AS distance",
    )
