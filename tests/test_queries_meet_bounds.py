"""Tests that estimates meet their error bounds and models beat a naive baseline on holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from hitparade.plans.estimates import EVALUATION_DAY
from tests.brute_force import (
    DAY_US,
    HOUR_US,
    filter_valid_events,
    log_events,
    requests_and_transitions,
    top_ten,
)
from tests.comparing import to_hashable_rows
from tests.running import parametrize_query

CUTOFF_US = int(EVALUATION_DAY.timestamp()) * 1_000_000


def micros_to_date(time_us: int) -> date:
    return date(1970, 1, 1) + timedelta(days=time_us // DAY_US)


@parametrize_query("approx_sliding_top10", "odd", "small")
def test_approx_top_ten_is_exact_within_sketch_capacity(result, data, data_dirs):
    window_counts = defaultdict(Counter)
    for e in filter_valid_events(log_events(data_dirs[data]), "url"):
        for step in range(1, 13):
            window_counts[(e.time // 300_000_000 + step) * 300_000][e.url] += 1
    assert sorted(to_hashable_rows(result)) == [
        (*r, window_counts[r[0]].total()) for r in top_ten(window_counts)
    ]


@parametrize_query("stream_approx_heavy_urls", "odd", "medium")
def test_streaming_heavy_hitters_meet_error_bounds(result, data, data_dirs):
    counts = Counter(e.url for e in log_events(data_dirs[data]) if e.url is not None)
    total = counts.total()
    assert {u for u, hits in counts.items() if 1000 * hits >= total} <= {
        *result["url"].to_pylist()
    }
    for url, estimate, total_hits in to_hashable_rows(result):
        assert total_hits == total
        assert 2000 * counts[url] >= total >= 2000 * abs(estimate - counts[url])


@parametrize_query("approx_visitors_rollup", "odd", "medium")
def test_approx_distinct_visitors_meet_error_bounds(result, data, data_dirs):
    groups = defaultdict(list)
    for e in filter_valid_events(log_events(data_dirs[data]), "ip", "url"):
        for period in str(micros_to_date(e.time)), "all":
            groups[e.url, period].append(e.ip)
    rows = to_hashable_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(ips)) for k, ips in groups.items()
    )
    for url, period, _, visitors in rows:
        assert visitors == pytest.approx(len(set(groups[url, period])), rel=0.03)


@parametrize_query("approx_delay_percentiles", "odd", "medium")
def test_approx_delay_percentiles_meet_rank_error_bounds(result, data, data_dirs):
    groups = defaultdict(list)
    for e in filter_valid_events(log_events(data_dirs[data]), "host"):
        groups[e.host, micros_to_date(e.received)].append(
            e.received // 1000 - e.time // 1000
        )
    assert result.num_rows == len(groups)
    for host, day, hits, over_5s, max_delay, *quantiles in to_hashable_rows(result):
        delays = sorted(groups[host, day])
        assert (hits, over_5s, max_delay) == (
            len(delays),
            sum(d > 5000 for d in delays),
            delays[-1],
        )
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert min_rank <= max_rank
            assert min_rank - hits / 1000 - 1 <= q * hits <= max_rank + hits / 1000 + 1


@parametrize_query("forecast_url_hits", "odd", "medium")
def test_forecast_covers_urls_requested_daily_and_beats_mean_baseline(
    result, data, data_dirs
):
    history, actual = defaultdict(list), Counter()
    for e in filter_valid_events(log_events(data_dirs[data]), "url"):
        actual[e.url, (e.time // HOUR_US + 1) * 3_600_000] += 1
        if CUTOFF_US - 6 * DAY_US <= e.time < CUTOFF_US:
            history[e.url].append(e.time // DAY_US)
    eligible_urls = [url for url, days in history.items() if len(set(days)) == 6]
    window_ends = [CUTOFF_US // 1000 + hour * 3_600_000 for hour in range(1, 25)]
    rows = to_hashable_rows(result)
    expected = [
        (url, end, actual[url, end]) for url in eligible_urls for end in window_ends
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(predicted >= 0 for *_, predicted in rows)
    squared_error = sum((predicted - hits) ** 2 for _, _, hits, predicted in rows)
    assert squared_error <= 0.9 * sum(
        (len(history[url]) / 144 - hits) ** 2 for url, _, hits, _ in rows
    )


@parametrize_query("cluster_url_rhythms", "odd", "small", "medium")
def test_daily_profile_clusters_converge_and_reduce_variance(result, data, data_dirs):
    hourly_hits = defaultdict(lambda: np.zeros(24))
    for e in filter_valid_events(log_events(data_dirs[data]), "url"):
        hourly_hits[e.url][e.time // HOUR_US % 24] += 1
    rows = to_hashable_rows(result)
    expected = [
        (url, h.sum(), h.argmax()) for url, h in hourly_hits.items() if h.sum() >= 24
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    profiles = np.array([hourly_hits[url] / hits for url, hits, *_ in rows])
    clusters = result["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@parametrize_query("classify_bot_ips", "odd", "medium")
def test_every_client_has_bot_score(result, data, data_dirs):
    hits = Counter(e.ip for e in log_events(data_dirs[data]) if e.ip is not None)
    assert sorted(row[:2] for row in to_hashable_rows(result)) == sorted(hits.items())
    assert all(0 <= score <= 1 for score in result["bot_score"].to_pylist())


@parametrize_query("classify_bot_ips", "medium")
def test_bot_classifier_meets_minimum_auc_on_holdout(result):
    holdout = [
        (is_bot, score)
        for _, _, is_bot, is_holdout, score in to_hashable_rows(result)
        if is_holdout
    ]
    bot_scores, human_scores = (
        np.array([s for b, s in holdout if b == label]) for label in (True, False)
    )
    assert len(holdout) >= 100
    assert np.mean(bot_scores[:, None] > human_scores) >= 0.8


@parametrize_query("human_top10", "odd", "medium")
def test_human_ranking_excludes_only_bot_traffic(result, results, data, data_dirs):
    clients = to_hashable_rows(results.of("classify_bot_ips", data))
    bot_ips = {
        ip
        for ip, _, label, _, score in clients
        if label or (label is None and score > 0.5)
    }
    window_counts = defaultdict(Counter)
    for e in filter_valid_events(log_events(data_dirs[data]), "url"):
        if e.ip not in bot_ips:
            window_counts[(e.time // HOUR_US + 1) * 3_600_000][e.url] += 1
    assert bot_ips
    assert sorted(to_hashable_rows(result)) == top_ten(window_counts)


@parametrize_query("predict_next_url", "odd", "medium")
def test_predicts_known_url_for_every_transition_on_evaluation_day(
    result, data, data_dirs
):
    requests, transitions = requests_and_transitions(log_events(data_dirs[data]))
    rows = to_hashable_rows(result)
    expected = [(*src, dst[2]) for src, dst in transitions if src[1] >= CUTOFF_US]
    assert sorted(row[:4] for row in rows) == expected
    assert {row[4] for row in rows} <= {
        url for _, time_us, url in requests if time_us < CUTOFF_US
    }


@parametrize_query("predict_next_url", "small", "medium")
def test_next_url_predictions_beat_most_frequent_url_baseline(result, data, data_dirs):
    requests, _ = requests_and_transitions(log_events(data_dirs[data]))
    [(most_frequent_url, _)] = Counter(
        url for _, time_us, url in requests if time_us < CUTOFF_US
    ).most_common(1)
    rows = to_hashable_rows(result)
    assert sum(row[3] == row[4] for row in rows) > sum(
        row[3] == most_frequent_url for row in rows
    )


@parametrize_query("learn_route_templates", "odd", "medium")
def test_templates_are_ranked_in_every_hour(result, data, data_dirs):
    hourly_hits = Counter(
        e.time // HOUR_US
        for e in filter_valid_events(log_events(data_dirs[data]), "url")
    )
    rankings_by_hour = defaultdict(list)
    for end, rank, template, hits, url_count, _ in sorted(to_hashable_rows(result)):
        entries = rankings_by_hour[end // 3_600_000 - 1]
        entries.append((hits, template))
        assert rank == len(entries) <= 10 and 1 <= url_count <= hits
    assert rankings_by_hour.keys() == hourly_hits.keys()
    for hour, entries in rankings_by_hour.items():
        assert entries == sorted(entries, reverse=True)
        assert sum(hits for hits, _ in entries) <= hourly_hits[hour]


@parametrize_query("detect_unusual_hours", "odd", "medium")
def test_anomalies_are_unique_and_list_only_urls_served_by_host(
    result, data, data_dirs
):
    host_url_pairs = {(e.host, e.url) for e in log_events(data_dirs[data])}
    rows = to_hashable_rows(result)
    assert len({row[:4] for row in rows}) == len(rows) > 0
    for host, *_, score, top_urls in rows:
        assert abs(score) >= 4
        assert {(host, url) for url in top_urls} <= host_url_pairs
