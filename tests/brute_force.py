"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict, namedtuple
from functools import cache
from heapq import nlargest
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from hitparade.sources.tables import table_path
from tests.comparing import to_hashable_rows

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

Event = namedtuple("Event", "event_id ip time url host status agent received")


@cache
def log_events(data_dir: str) -> list[Event]:
    """Read all rows of ``log_events``, with timestamps in epoch microseconds."""
    return [
        Event(*row)
        for row in to_hashable_rows(pq.read_table(table_path(data_dir, "log_events")))
    ]


def filter_valid_events(events: list[Event], *fields: str) -> list[Event]:
    """Return the events at or after the Unix epoch whose ``fields`` are all non-null."""
    timestamped = [e for e in events if e.time is not None and e.time >= 0]
    return [
        e for e in timestamped if all(getattr(e, field) is not None for field in fields)
    ]


def top_ten(counts_by_window: dict[int, Counter]) -> list[tuple]:
    """Return each window's top ten URLs as sorted ``(window_end, rank, url, hits)`` rows."""
    return [
        (window_end, rank, url, hits)
        for window_end, counts in sorted(counts_by_window.items())
        for rank, (hits, url) in enumerate(
            nlargest(10, zip(counts.values(), counts)), 1
        )
    ]


def requests_and_transitions(events: list[Event]) -> tuple[list, list]:
    """Return distinct ``(ip, time, url)`` requests and their consecutive pairs within a session."""
    requests = sorted(
        {(e.ip, e.time, e.url) for e in filter_valid_events(events, "ip", "url")}
    )
    transitions = [
        (a, b)
        for a, b in pairwise(requests)
        if a[0] == b[0] and b[1] - a[1] <= HOUR_US / 2
    ]
    return requests, transitions


def site_graph(events: list[Event]) -> tuple[set, Counter]:
    requests, transitions = requests_and_transitions(events)
    return {url for *_, url in requests}, Counter(
        (a[2], b[2]) for a, b in transitions if a[2] != b[2]
    )


def page_rank(nodes, weights) -> dict:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    index = {node: i for i, node in enumerate(nodes)}
    size = len(index)
    transitions = np.zeros((size, size))
    for (src, dst), weight in weights.items():
        transitions[index[src], index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    return dict(zip(index, scores))


def shortest_paths(source, edges) -> dict:
    """Map each reachable node to its ``(depth, predecessor)`` using breadth-first search."""
    visited, frontier, depth = {source: (0, None)}, {source}, 0
    while frontier:
        depth += 1
        next_edges = sorted(
            (src, dst) for src, dst in edges if src in frontier and dst not in visited
        )
        frontier = {dst for _, dst in next_edges}
        for src, dst in next_edges:
            visited.setdefault(dst, (depth, src))
    return visited


def components(edges) -> set[frozenset]:
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, groups))


def heavy_prefixes(urls: list[str], threshold_divisor: int = 100) -> set[tuple]:
    path_counts = Counter(
        tuple(filter(None, url.replace("#", "?").split("?")[0].split("/")))
        for url in urls
    )
    residual, heavy_hitters = dict(path_counts), set()
    for depth in range(max(map(len, path_counts)), -1, -1):
        prefix_counts = Counter()
        for path, hits in residual.items():
            if len(path) >= depth:
                prefix_counts[path[:depth]] += hits
        for prefix, hits in prefix_counts.items():
            if hits * threshold_divisor >= len(urls):
                total = sum(
                    n for path, n in path_counts.items() if path[:depth] == prefix
                )
                heavy_hitters.add(("/" + "/".join(prefix), depth, hits, total))
                residual = {
                    path: n for path, n in residual.items() if path[:depth] != prefix
                }
    return heavy_hitters


def frequent_itemsets(events: list[Event]) -> set[tuple]:
    baskets_by_url = defaultdict(set)
    for e in filter_valid_events(events, "ip", "url"):
        baskets_by_url[e.url].add((e.ip, e.time // HOUR_US))
    all_baskets = set().union(*baskets_by_url.values())
    itemsets = set()

    def extend_itemset(prefix, baskets, candidates):
        shared_baskets = {url: baskets & baskets_by_url[url] for url in candidates}
        frequent_urls = [
            u
            for u, s in shared_baskets.items()
            if len(s) >= 5 and 100 * len(s) >= len(all_baskets)
        ]
        for i, url in enumerate(frequent_urls):
            itemset = (*prefix, url)
            count = len(shared_baskets[url])
            if prefix:
                itemsets.add((itemset, len(itemset), count, count / len(all_baskets)))
            extend_itemset(itemset, shared_baskets[url], frequent_urls[i + 1 :])

    extend_itemset((), all_baskets, sorted(baskets_by_url))
    return itemsets
