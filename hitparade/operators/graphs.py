"""Iterative graph algorithms over DataFrames of ``node`` and of ``(src, dst)`` edges.

Neighbours are only joined and aggregated, never collected into a list, so high-degree nodes need no
extra memory. Each pass is materialized to the shared scratch directory, so losing an executor only
recomputes one pass. Its output is deleted once the next pass has been written.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from hitparade.operators.ranking import top_n
from hitparade.session import cached, configured, shuffle_partitions
from hitparade.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_counted,
    materialize_measured,
)

# PageRank: iterations between materializations, and the minimum link count that justifies a task.
_STEPS_PER_PASS = 10
_MIN_LINKS_PER_TASK = 10_000

# Breadth-first search finishes within this many levels on most graphs. Deeper ones use shortcuts.
_PLAIN_LEVELS = 16

# Number of contraction passes that order nodes by name before switching to hash order.
_PASSES_BY_NAME = 2


def _assign_node_ids(nodes: DataFrame, edges: DataFrame, shard_edges: int) -> DataFrame:
    outgoing = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(count("*") / shard_edges).alias("shards"),
    )
    vertices = nodes.join(outgoing, "node", "left").fillna(
        {"out_weight": 0, "shards": 1}
    )
    return vertices.withColumn("id", monotonically_increasing_id())


def _build_transition_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Build edges between node IDs, each with its ``share`` of the source's outgoing weight.

    Each edge belongs to one ``shard`` of its source and stores its target's number of ``shards``.
    Every node also gets a self-loop with a share of zero. It preserves the node and its previous
    score through the last iteration of a pass, which avoids a second join.
    """
    sources = vertices.selectExpr(
        "node AS src", "id", "out_weight", "shards AS own_shards"
    )
    targets = vertices.selectExpr("node AS dst", "id AS target", "shards")
    shard = "pmod(hash(target), own_shards) AS shard"
    transitions = (
        edges.join(sources, "src")
        .join(targets, "dst")
        .selectExpr("id", shard, "target", "weight / out_weight AS share", "shards")
    )
    self_loops = vertices.selectExpr(
        "id", "0L AS shard", "id AS target", "0D AS share", "shards"
    )
    return transitions.unionByName(self_loops)


def _partition_by_shard(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition by ``task``, which is derived from each row's node ``id`` and ``shard``."""
    task = expr(f"int(pmod(hash(id) + shard, {tasks:d})) AS task")
    return df.select(task, "*").drop("shard").repartitionById(tasks, "task")


def _replicate_to_shards(df: DataFrame, node: str, value: str, tasks: int) -> DataFrame:
    """Replicate a node's value once to each partition that holds some of its links."""
    shard = f"explode(sequence(0L, least(shards, {tasks:d}) - 1)) AS shard"
    # A page's long-tail targets get equal values, which compress well when sorted together.
    sorted_df = df.selectExpr(f"{node} AS id", value, shard).sortWithinPartitions(
        value, "id"
    )
    return _partition_by_shard(sorted_df, tasks)


def _run_page_rank_steps(
    scores: DataFrame, links: DataFrame, damping: float, tasks: int
) -> DataFrame:
    """Run several iterations of ``x = 1 + damping * (inflow of x)``.

    PageRank is proportional to ``x``, and solving for it needs no sum over dangling nodes. Each
    task pre-aggregates a node's inflow before sending it to the node's shards. A node with no
    inflow has a score of 1. The ``before`` column holds the score before the last iteration.
    """
    join_keys = ["id", "task"]
    score = expr("coalesce(score, 1D)")
    inflow = F.sum(score * col("share"))
    updated_score = (1 + damping * F.sum("inflow")).alias("score")
    transitions = links.filter("share > 0")
    shard_scores = _replicate_to_shards(scores, "id", "score", tasks)
    for _ in range(_STEPS_PER_PASS - 1):
        by_target = transitions.join(shard_scores, join_keys, "left").groupBy(
            "target", "task", "shards"
        )
        contributions = _replicate_to_shards(
            by_target.agg(inflow.alias("inflow")), "target", "inflow", tasks
        )
        shard_scores = contributions.groupBy(*join_keys).agg(updated_score)
    return (
        links.join(shard_scores, join_keys, "left")
        .groupBy(col("target").alias("id"))
        .agg(
            (1 + damping * inflow).alias("score"),
            F.max(when(col("share") == 0, score)).alias("before"),
            F.max("shards").alias("shards"),
        )
    )


def _static_plan_settings(tasks: int) -> dict[str, str]:
    """Return Spark settings that let uniform, balanced iterations reuse a plan and its codegen."""
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.shuffle.partitions": str(tasks),
    }


def _iterate_until_converged(
    vertices: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    size: int,
    tolerance: float,
) -> DataFrame:
    scores = previous_scores = vertices.selectExpr("id", "1D AS score", "shards")
    delta = expr("score - before")
    while True:
        scores, metrics = materialize_measured(
            step(scores),
            total=F.sum("score"),
            grown=F.sum(delta),
            moved=F.sum(F.abs(delta)),
        )
        drop_materialized(previous_scores)
        previous_scores = scores
        if metrics["moved"] < tolerance * metrics["total"]:
            return scores.select("id", (col("score") / metrics["total"]).alias("score"))
        # The total converges slowest, so rescale the scores to put it at its fixed point.
        scale = size / (size - metrics["grown"])
        scores = scores.withColumn("score", 1 + scale * (col("score") - 1))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    shard_edges: int = 250_000,
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` over edges with a positive ``weight``. Scores sum to 1.

    Iteration stops when the total absolute change in scores is below ``tolerance``. A node with
    more than ``shard_edges`` outgoing edges is sharded across tasks. The links are shuffled and
    sorted once, then cached. Each iteration then needs a single shuffle of numeric values, with
    or without high-degree nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    spark = nodes.sparkSession
    vertices, node_count = materialize_counted(
        _assign_node_ids(nodes, edges, shard_edges)
    )
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    links, link_count = materialize_counted(_build_transition_edges(vertices, edges))
    tasks = min(shuffle_partitions(spark), 1 + link_count // _MIN_LINKS_PER_TASK)
    with (
        configured(spark, _static_plan_settings(tasks)),
        cached(
            _partition_by_shard(links, tasks).sortWithinPartitions("id", "task")
        ) as cached_links,
    ):
        step = partial(
            _run_page_rank_steps, links=cached_links, damping=damping, tasks=tasks
        )
        scores = _iterate_until_converged(vertices, step, node_count, tolerance)
    return vertices.join(scores, "id").select("node", "score")


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with the walk that starts at its last edge."""
    extensions = walks.toDF("last_src", "last_dst", "end_src", "end_dst")
    joined = walks.join(extensions, ["last_src", "last_dst"])
    return joined.selectExpr("src", "dst", "end_src AS last_src", "end_dst AS last_dst")


def _build_initial_walks(edges: DataFrame) -> DataFrame:
    """Extend each edge to the next node with the highest out-degree, avoiding backtracking."""
    out_degrees = edges.groupBy(col("src").alias("dst")).agg(
        count("*").alias("fan_out")
    )
    candidates = edges.join(materialize(out_degrees), "dst")
    next_hops = (
        top_n(candidates, 2, ["src"], by="fan_out", key="dst")
        .groupBy("src")
        .agg(min_by("dst", "rank").alias("best"), max_by("dst", "rank").alias("second"))
    )
    return edges.join(
        materialize(next_hops.withColumnRenamed("src", "dst")), "dst"
    ).selectExpr(
        "src", "dst", "dst AS last_src", "if(best = src, second, best) AS last_dst"
    )


def _get_candidate_depths(nodes: DataFrame, hops: DataFrame, length: int) -> DataFrame:
    outgoing_hops = nodes.join(hops, expr("node = src"))
    return outgoing_hops.selectExpr("dst AS node", f"depth + {length} AS depth")


def _search_with_shortcuts(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Finish a shortest-path search on a deep graph, such as a crawler's chain of requests.

    Each pass relaxes the edges of the nodes that improved, and also one walk per edge whose length
    doubles from pass to pass. Walks avoid dead ends, so a chain is traversed in a logarithmic
    number of passes. They follow real edges, and the search ends only when no edge improves any
    depth, so the depths are exact on any graph.
    """
    walks = _build_initial_walks(edges)
    stride = 1
    improved = True
    depths = updated = frontier.select("node", "depth")
    materialized_dfs = []
    while improved:
        walks = materialize(walks)
        shortcut_depths = _get_candidate_depths(
            depths, walks.selectExpr("src", "last_dst AS dst"), stride + 1
        )
        min_depths = (
            depths.withColumn("before", col("depth"))
            .unionByName(
                _get_candidate_depths(updated, edges, 1).union(shortcut_depths),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                F.min("depth").alias("depth"),
                expr("NOT min(depth) <=> min(before) AS is_new"),
            )
        )
        min_depths, counts = materialize_measured(
            min_depths, improved=count_if("is_new"), nodes=count("*")
        )
        for df in materialized_dfs:
            drop_materialized(df)
        materialized_dfs = [min_depths, walks]
        depths = min_depths.drop("is_new")
        updated = min_depths.filter("is_new")
        improved = counts["improved"]
        if stride < counts["nodes"]:
            walks, stride = _double_walks(walks), 2 * stride
    candidates = edges.join(depths, expr("node = src")).selectExpr(
        "dst AS node", "depth + 1 AS depth", "src"
    )
    shortest_path_edges = candidates.join(depths, ["node", "depth"], "left_semi")
    return shortest_path_edges.groupBy("node", "depth").agg(F.min("src").alias("via"))


def _drop_edges_to(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return materialize(edges.join(nodes, expr("dst = node"), "left_anti"))


def shortest_paths(
    sources: DataFrame,
    edges: DataFrame,
    bfs_levels: int = _PLAIN_LEVELS,
    prune_after: int = 100_000,
) -> DataFrame:
    """Return ``(node, depth, via)`` for every node reachable from ``sources``.

    ``depth`` is the minimum hop count, and ``via`` the smallest predecessor on a shortest path. The
    search is breadth-first. When the frontier becomes small after ``prune_after`` or more visited
    nodes, the edges into those nodes are pruned, so the many small levels that follow scan less.
    """
    frontier = materialize(
        sources.selectExpr("node", "0L AS depth", "nullif(node, node) AS via")
    )
    edges = edges.select("src", "dst")
    visited = frontier
    unpruned = frontier
    unpruned_count = 0
    for depth in range(1, bfs_levels + 1):
        frontier, frontier_size = materialize_counted(
            edges.join(frontier, expr("src = node"), "left_semi")
            .groupBy(expr("dst AS node"))
            .agg(expr(f"{depth}L AS depth"), expr("min(src) AS via"))
            .join(unpruned, "node", "left_anti")
        )
        if not frontier_size:
            return visited
        visited = visited.unionByName(frontier)
        unpruned = unpruned.unionByName(frontier)
        unpruned_count += frontier_size
        if unpruned_count >= max(prune_after, 8 * frontier_size):
            edges = _drop_edges_to(unpruned, edges)
            unpruned = frontier
            unpruned_count = 0
    return visited.unionByName(
        _search_with_shortcuts(frontier, _drop_edges_to(unpruned, edges))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src != dst").distinct()


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    label_mapping = later.toDF("component", "final")
    joined = earlier.join(label_mapping, "component", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")


def _find_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Find the minimum of each node and its neighbours: by hash if ``seed`` is set, else name."""

    def sort_key(endpoint: str) -> Column:
        order = lit(0) if seed is None else xxhash64(lit(seed), endpoint)
        return struct(order.alias("order"), col(endpoint).alias("node"))

    endpoints = explode(array("src", "dst")).alias("node")
    return (
        edges.select(endpoints, least(sort_key("src"), sort_key("dst")).alias("lowest"))
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for nodes with an edge to another; the label is a member node.

    In each pass every node merges into its minimum neighbour. The first passes compare names,
    which collapses stars around a smallest node at once. Later ones compare hashes, as in the
    randomised contraction of Bögeholz, Brand and Todor (ICDE 2020). That removes a constant
    fraction of the nodes each time, so even a long chain takes a logarithmic number of passes.
    """
    edges, edge_count = materialize_counted(_to_undirected(edges))
    labels_by_pass = []
    while edge_count:
        seed = None if len(labels_by_pass) < _PASSES_BY_NAME else len(labels_by_pass)
        labels = materialize(_find_min_neighbours(edges, seed))
        labels_by_pass.append(labels)
        relabelled = (
            edges.join(labels.toDF("src", "new_src"), "src")
            .join(labels.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
        )
        contracted, edge_count = materialize_counted(_to_undirected(relabelled))
        drop_materialized(edges)
        edges = contracted
    return (
        reduce(_compose_labels, reversed(labels_by_pass))
        if labels_by_pass
        else edges.toDF("node", "component")
    )
