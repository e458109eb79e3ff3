"""Tests comparing exact queries that have no SQL equivalent with pure Python implementations."""

from collections import defaultdict
from urllib.parse import parse_qsl

import pytest

from tests import brute_force
from tests.brute_force import log_events
from tests.comparing import to_hashable_rows
from tests.running import parametrize_query


@parametrize_query("heavy_path_prefixes", "odd", "medium")
def test_heavy_path_prefixes(result, data, data_dirs):
    urls = [e.url for e in log_events(data_dirs[data]) if e.url is not None]
    assert sorted(to_hashable_rows(result)) == sorted(brute_force.heavy_prefixes(urls))


@parametrize_query("frequent_url_sets", "odd", "medium")
def test_frequent_url_sets(result, data, data_dirs):
    expected = brute_force.frequent_itemsets(log_events(data_dirs[data]))
    assert expected
    assert sorted(to_hashable_rows(result)) == sorted(expected)


@parametrize_query("url_importance", "odd", "small")
def test_url_importance(result, data, data_dirs):
    nodes, weights = brute_force.site_graph(log_events(data_dirs[data]))
    rows = to_hashable_rows(result)
    assert len(rows) == len(nodes)
    scores = {url: score for url, _, score in rows}
    assert scores == pytest.approx(brute_force.page_rank(nodes, weights), rel=1e-5)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    for url, weighted_in_degree, _ in rows:
        assert weighted_in_degree == sum(
            weight for (_, dst), weight in weights.items() if dst == url
        )


@parametrize_query("url_depth", "odd", "small")
def test_url_depth(result, data, data_dirs):
    nodes, edges = brute_force.site_graph(log_events(data_dirs[data]))
    paths = brute_force.shortest_paths("/", edges)
    expected = [(url, *paths.get(url, (None, None))) for url in nodes]
    assert sorted(to_hashable_rows(result)) == sorted(expected)


@parametrize_query("scanner_groups", "odd", "medium")
def test_scanner_groups(result, data, data_dirs):
    probe_edges = {
        (("ip", e.ip), ("url", e.url))
        for e in log_events(data_dirs[data])
        if e.status == "404" and None not in (e.ip, e.url)
    }
    expected = []
    for component in brute_force.components(probe_edges):
        ips = [name for node_type, name in component if node_type == "ip"]
        expected += [(ip, min(ips), len(ips), len(component) - len(ips)) for ip in ips]
    assert sorted(to_hashable_rows(result)) == sorted(expected)


@parametrize_query("query_parameter_values", "odd", "medium")
def test_query_parameter_values(result, data, data_dirs):
    ips_by_param = defaultdict(list)
    for e in log_events(data_dirs[data]):
        query_string = (e.url or "").partition("#")[0].partition("?")[2]
        for param in set(parse_qsl(query_string, keep_blank_values=True)):
            ips_by_param[param].append(e.ip)
    expected = [
        (*param, len(ips), len(set(ips) - {None}))
        for param, ips in ips_by_param.items()
    ]
    assert sorted(to_hashable_rows(result)) == sorted(expected)


@parametrize_query("cache_savings", "odd", "medium")
def test_cache_savings(result, data, data_dirs):
    requests_by_url, expected = defaultdict(set), []
    for e in brute_force.filter_valid_events(log_events(data_dirs[data]), "url"):
        if e.status == "200":
            requests_by_url[e.url].add((e.time, e.event_id))
    for url, requests in requests_by_url.items():
        for ttl_seconds in 1, 60, 3600:
            cache_misses = expiry_us = 0
            for time_us, _ in sorted(requests):
                if time_us >= expiry_us:
                    cache_misses = cache_misses + 1
                    expiry_us = time_us + ttl_seconds * 1_000_000
            expected.append(
                (
                    url,
                    ttl_seconds,
                    len(requests),
                    cache_misses,
                    len(requests) - cache_misses,
                )
            )
    assert sorted(to_hashable_rows(result)) == sorted(expected)
