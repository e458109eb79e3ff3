"""Tests for graph algorithms on worst-case topologies: high-degree hubs and long chains."""

import random
from itertools import pairwise

import pytest

from hitparade.operators import graphs
from tests import brute_force
from tests.building import make_df, collect_sorted

EDGE_SCHEMA = "src STRING, dst STRING"


def make_shuffled_node_names(count: int) -> list[str]:
    return [f"n{number}" for number in random.Random(count).sample(range(count), count)]


def create_nodes_df(spark, nodes):
    return make_df(spark, "node STRING", [(node,) for node in nodes])


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames that an algorithm materializes with metrics, one per pass."""
    materialized_dfs = []

    def make_spy(function):
        return lambda df, **aggregates: materialized_dfs.append(df) or function(
            df, **aggregates
        )

    for name in "materialize_counted", "materialize_measured":
        monkeypatch.setattr(graphs, name, make_spy(getattr(graphs, name)))
    return materialized_dfs


def test_page_rank_with_sharded_hub_matches_brute_force(spark):
    leaves = make_shuffled_node_names(40)
    weights = {("hub", leaf): 1 + i % 3 for i, leaf in enumerate(leaves)}
    weights |= {("door", "hub"): 2, (leaves[0], leaves[1]): 1, (leaves[2], "hub"): 1}
    nodes = ["hub", "door", "alone", *leaves]
    edges_df = make_df(
        spark,
        f"{EDGE_SCHEMA}, weight BIGINT",
        [(*edge, w) for edge, w in weights.items()],
    )
    scores_df = graphs.page_rank(create_nodes_df(spark, nodes), edges_df, shard_edges=7)
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        brute_force.page_rank(nodes, weights), rel=1e-5
    )


def test_page_rank_reuses_cached_edges_in_every_pass(spark, monkeypatch, capsys):
    materialize = graphs.materialize_measured
    monkeypatch.setattr(graphs, "_MIN_LINKS_PER_TASK", 1)
    monkeypatch.setattr(
        graphs,
        "materialize_measured",
        lambda df, **aggregates: df.explain() or materialize(df, **aggregates),
    )
    edges_df = make_df(spark, f"{EDGE_SCHEMA}, weight BIGINT", [("a", "b", 1)])
    graphs.page_rank(create_nodes_df(spark, "ab"), edges_df)
    last_plan = capsys.readouterr().out.rpartition("== Physical Plan ==")[2]
    assert last_plan.count("InMemoryTableScan") == last_plan.count("SortMergeJoin") > 0


def test_page_rank_shuffles_once_per_iteration_with_hub(spark, monkeypatch, capsys):
    materialize = graphs.materialize_measured
    monkeypatch.setattr(graphs, "_MIN_LINKS_PER_TASK", 1)
    monkeypatch.setattr(
        graphs,
        "materialize_measured",
        lambda df, **aggregates: df.explain() or materialize(df, **aggregates),
    )
    leaves = make_shuffled_node_names(30)
    weights = {("hub", leaf): 1 for leaf in leaves} | {
        (leaf, "hub"): 1 for leaf in leaves[:3]
    }
    nodes = ["hub", "alone", *leaves]
    edges_df = make_df(
        spark,
        f"{EDGE_SCHEMA}, weight BIGINT",
        [(*edge, w) for edge, w in weights.items()],
    )
    scores_df = graphs.page_rank(create_nodes_df(spark, nodes), edges_df, shard_edges=3)
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        brute_force.page_rank(nodes, weights), rel=1e-5
    )
    last_plan = capsys.readouterr().out.rpartition("== Physical Plan ==")[2]
    # Each scan of the cached edges also lists the Exchange that originally partitioned them.
    shuffle_count = last_plan.count("Exchange") - last_plan.count("InMemoryTableScan")
    assert shuffle_count == graphs._STEPS_PER_PASS + 1


def test_shortest_paths_converges_in_few_passes_on_long_bidirectional_chain(
    spark, passes
):
    chain = make_shuffled_node_names(150)
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        (chain[3], chain[6]),
        ("island", chain[2]),
    ]
    edges += [(chain[4], "a"), ("a", chain[7])]
    paths_df = graphs.shortest_paths(
        create_nodes_df(spark, chain[:1]), make_df(spark, EDGE_SCHEMA, edges), 1
    )
    actual = {row[0]: row[1:] for row in collect_sorted(paths_df)}
    assert actual == brute_force.shortest_paths(chain[0], edges)
    assert len(passes) < 20


@pytest.mark.parametrize("has_way_back", [False, True])
def test_shortest_paths_converges_in_few_passes_on_chain_with_leaves(
    spark, passes, has_way_back
):
    chain = make_shuffled_node_names(40)
    edges = [*pairwise(chain), *((node, f"dead end {node}") for node in chain)]
    edges += [(dst, src) for src, dst in edges if has_way_back]
    paths_df = graphs.shortest_paths(
        create_nodes_df(spark, chain[:1]), make_df(spark, EDGE_SCHEMA, edges), 1
    )
    actual = {row[0]: row[1:] for row in collect_sorted(paths_df)}
    assert actual == brute_force.shortest_paths(chain[0], edges)
    assert len(passes) <= 10


def test_edge_pruning_after_large_frontiers_preserves_shortest_paths(spark):
    leaves = make_shuffled_node_names(20)
    edges = [("home", leaf) for leaf in leaves] + [(leaf, "a") for leaf in leaves[:3]]
    edges += [
        ("a", "b"),
        ("b", "c"),
        ("b", "home"),
        ("c", "b"),
        ("c", "a"),
        ("c", leaves[9]),
    ]
    sources_df = create_nodes_df(spark, ["home"])
    paths = collect_sorted(
        graphs.shortest_paths(
            sources_df, make_df(spark, EDGE_SCHEMA, edges), prune_after=10
        )
    )
    assert paths == sorted(
        (n, *p) for n, p in brute_force.shortest_paths("home", edges).items()
    )


def test_connected_components_converges_in_few_passes_on_chains_and_star(spark, passes):
    edges = [
        *pairwise(make_shuffled_node_names(200)),
        *(("hub", f"leaf{i}") for i in range(200)),
        ("a", "b"),
    ]
    edges += pairwise(f"in order {i:03d}" for i in range(200))
    labels = collect_sorted(
        graphs.connected_components(
            make_df(spark, EDGE_SCHEMA, [*edges, ("self", "self")])
        )
    )
    components = {
        frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == brute_force.components(edges)
    assert len(passes) < 20
