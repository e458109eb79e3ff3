"""Tests for models and sketches on synthetic logs with known ground truth."""

import hashlib
import random
from collections import defaultdict
from collections import Counter

import pytest

from hitparade.functions.times import TUMBLING_HOUR, DAY, HOUR, MINUTE
from hitparade.models.anomalies import detect_anomalous_hours
from hitparade.models.forecast import forecast_day
from hitparade.models.next_url import predict_next_urls
from hitparade.models.rhythms import cluster_daily_profiles
from hitparade.models.robots import score_clients
from hitparade.models.templates import learn_templates
from hitparade.operators.sketches import approx_top_urls
from hitparade.sources.tables import SCHEMAS
from tests.building import (
    BASE_TIME_MS,
    timestamp_at,
    make_event,
    events,
    make_df,
    collect_sorted,
)


def test_saturated_sketch_returns_top_ten_within_bounds_for_skewed_and_uniform_data(
    spark,
):
    skewed_urls = [f"/hot/{i}" for i in range(12) for _ in range(300 - 20 * i)]
    skewed_urls += [f"/tail/{i}" for i in range(9000)]
    random.Random(3).shuffle(skewed_urls)
    urls_by_hour = [skewed_urls, [f"/flat/{i}" for i in range(9000)]]
    events_df = events(
        spark,
        [
            make_event(h * HOUR, url)
            for h, urls in enumerate(urls_by_hour)
            for url in urls
        ],
    )
    rows = collect_sorted(approx_top_urls(events_df, 10, TUMBLING_HOUR, precision=100))
    for hour, urls in enumerate(urls_by_hour, 1):
        counts = Counter(urls)
        ranked = {
            row[2]: row[3:] for row in rows if row[0] == BASE_TIME_MS + hour * HOUR
        }
        assert len(ranked) == 10 and ranked.keys() <= counts.keys()
        max_unranked_hits = max(
            hits for url, hits in counts.items() if url not in ranked
        )
        for url, (estimate, total) in ranked.items():
            assert total == len(urls)
            assert abs(estimate - counts[url]) <= total / 100
            assert max_unranked_hits - counts[url] <= total / 50


def test_forecast_follows_daily_seasonality_and_ignores_spike_and_future_data(spark):
    baseline = [
        make_event(day * DAY + 9 * HOUR, "/office")
        for day in range(6)
        for _ in range(200)
    ]
    spike = [make_event(2 * DAY + 20 * HOUR, "/office")] * 900
    future = [make_event(6 * DAY + 3 * HOUR, "/office")] * 500
    events_df = events(spark, [*baseline, *spike, *future, make_event(0, "/once")])
    rows = collect_sorted(forecast_day(events_df, BASE_TIME_MS + 6 * DAY))
    assert [actual for _, _, actual, _ in rows] == [
        500 * (hour == 3) for hour in range(24)
    ]
    expected = [200 * (hour == 9) for hour in range(24)]
    assert [predicted for *_, predicted in rows] == pytest.approx(expected, abs=1)


@pytest.mark.parametrize("peaks", [(), (3, 3), (3, 3, 20)])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, peaks):
    event_rows = [
        make_event(hour * HOUR, f"/{i}")
        for i, hour in enumerate(peaks)
        for _ in range(24)
    ]
    rows = collect_sorted(
        cluster_daily_profiles(
            events(spark, [*event_rows, make_event(0, "/rare")]), attempts=1
        )
    )
    assert tuple(peak for _, _, peak, _, _ in rows) == peaks
    assert {cluster for *_, cluster, _ in rows} == set(range(len(set(peaks))))
    assert all(distance == 0 for *_, distance in rows)


def test_holdout_labels_do_not_affect_bot_scores(spark):
    true_labels = {f"10.0.0.{i}": i % 3 == 0 for i in range(60)}
    event_rows = [
        make_event(
            step * (200 if is_bot else MINUTE),
            f"/{step}",
            ip,
            "404" if is_bot else "200",
        )
        for ip, is_bot in true_labels.items()
        for step in range(5)
    ]
    holdout_ips = {
        ip for ip in true_labels if hashlib.sha256(ip.encode()).hexdigest()[0] in "0123"
    }

    def compute_scores(labels):
        labels_df = make_df(spark, SCHEMAS["ip_labels"], labels.items())
        rows = collect_sorted(score_clients(events(spark, event_rows), labels_df))
        assert {ip for ip, _, _, is_holdout, _ in rows if is_holdout} == holdout_ips
        return {row[0]: row[-1] for row in rows}

    baseline_scores = compute_scores(true_labels)
    assert all(
        (baseline_scores[ip] > 0.5) == is_bot for ip, is_bot in true_labels.items()
    )
    flipped_labels = {
        ip: is_bot != (ip in holdout_ips) for ip, is_bot in true_labels.items()
    }
    assert compute_scores(flipped_labels) == pytest.approx(baseline_scores, abs=1e-9)


def test_next_url_falls_back_from_url_to_route_to_most_frequent_url(spark):
    def make_session_events(day, paths):
        return [
            make_event(day * DAY + step, url, f"client{client}")
            for client, path in enumerate(paths)
            for step, url in enumerate(path.split())
        ]

    train_events = make_session_events(
        0, ["/item/1 /offer"] * 3 + ["/item/2 /cart"] * 4 + ["/"] * 9
    )
    test_events = make_session_events(
        1, ["/item/1 /new", "/item/77 /new", "/unseen /new"] * 5
    )
    rows = collect_sorted(
        predict_next_urls(events(spark, train_events + test_events), timestamp_at(DAY))
    )
    predictions = {(url, predicted_url) for _, _, url, _, predicted_url in rows}
    assert predictions == {
        ("/item/1", "/offer"),
        ("/item/77", "/cart"),
        ("/unseen", "/"),
    }


def test_templates_distinguish_variable_from_literal_segments(spark):
    names = [a + b for a in "uvwxyz" for b in "uvwxyz"]
    expected = {
        **{f"/item/{i}": "/item/{id}" for i in range(10)},
        **{
            f"/item/{i}/photo/{i}x.png": "/item/{id}/photo/{token}.png"
            for i in range(10)
        },
        **{f"/find?sid=s{i}&lang=en": "/find?lang=en&sid={token}" for i in range(10)},
        **{f"/user/{name}/{i}": "/user/{name}/{id}" for i, name in enumerate(names)},
        **{
            url: url
            for url in ["/", "/archive/2023", "/archive/2024", "/api/v2", "/user/me"]
        },
        "//Item/3/#top": "/item/{id}",
        "": "/",
    }
    hits = [(url, 20 if url == "/user/me" else 1) for url in expected]
    templates_df = learn_templates(
        make_df(spark, "url STRING, hits BIGINT", hits), min_names=30
    )
    assert dict(collect_sorted(templates_df)) == expected


@pytest.mark.parametrize("junk", [10, 1000, 100_000])
def test_noise_does_not_change_templates_of_high_traffic_urls(spark, junk):
    static_hits = {
        "/about": 3000,
        "/help/faq": 3000,
        "/api/v1/users": 50_000,
        "/api/v2/users": 30_000,
    }
    item_hits = {f"/catalog/item/{rank}": 5000 // rank for rank in range(1, 300)}
    noise_df = spark.range(junk).selectExpr(
        """elt(int(id % 3) + 1, '/' || translate(id, '0123456789', 'klmnopqrst'),
               '/api/x' || id || '/users', '/catalog/item/9000' || id)""",
        "1L",
    )
    popular_df = make_df(
        spark, "url STRING, hits BIGINT", (static_hits | item_hits).items()
    )
    templates = dict(
        collect_sorted(
            learn_templates(popular_df.union(noise_df)).join(
                popular_df, "url", "left_semi"
            )
        )
    )
    assert templates == {url: url for url in static_hits} | dict.fromkeys(
        item_hits, "/catalog/item/{id}"
    )


def generate_baseline_week(host: str) -> list[tuple[int, str]]:
    """Return a week of (hour, URL) requests, with traffic doubled from noon to midnight."""
    rng = random.Random(host)
    return [
        (hour, rng.choice(["/", "/", "/", "/pay", "/pay", "/help"]))
        for hour in range(7 * 24)
        for _ in range(rng.randint(55, 65) * (2 if hour % 24 >= 12 else 1))
    ]


@pytest.fixture(scope="module")
def findings(spark):
    """Inject different incidents per host and return each anomaly's direction and top URL by host."""
    event_rows = []
    for hour, url in generate_baseline_week("web"):
        status = "503" if hour == 50 and url == "/pay" else "200"
        event_rows += [make_event(hour * HOUR, url, status=status)] * (hour != 100)
    event_rows += [make_event(30 * HOUR, "/offer")] * 150
    event_rows += [
        make_event(-BASE_TIME_MS, "/wrong-clock"),
        make_event(1000 * DAY, "/wrong-clock", received=0),
    ]
    for i, (hour, url) in enumerate(generate_baseline_week("collapsing")):
        if hour < 144 or i % 14 == 0:
            status = "200" if hour < 144 else "503"
            event_rows.append(
                make_event(hour * HOUR, url, status=status, host="collapsing")
            )
    event_rows += [
        make_event(hour * HOUR, url, host="dead")
        for hour, url in generate_baseline_week("dead")
        if hour < 48
    ]
    event_rows += [
        make_event(hour * HOUR, url, host="flooded")
        for hour, url in generate_baseline_week("flooded")
    ]
    event_rows += [
        make_event(80 * HOUR, url, host="flooded") for url in ("/x", "/y")
    ] * 110_000
    for hour, url in generate_baseline_week("changed"):
        event_rows += [make_event(hour * HOUR, url, host="changed")] * (
            hour < 156 or url != "/pay"
        )
    anomalies = defaultdict(dict)
    for host, end, signal, value, _, _, score, urls in collect_sorted(
        detect_anomalous_hours(events(spark, event_rows))
    ):
        anomalies[host][(end - BASE_TIME_MS) // HOUR - 1, signal, value] = (
            score > 0,
            urls[0],
        )
    return anomalies


def test_flags_exactly_the_injected_incidents(findings):
    assert findings["web"] == {
        (30, "volume", "all"): (True, "/offer"),
        (30, "url_mix", "/offer"): (True, "/offer"),
        (50, "server_errors", "5xx"): (True, "/pay"),
        (100, "volume", "all"): (False, "/"),
    }


def test_flags_traffic_drop_on_last_day(findings):
    volume_anomalies = {
        key: anomaly
        for key, anomaly in findings["collapsing"].items()
        if key[1] == "volume"
    }
    assert volume_anomalies == {
        (hour, "volume", "all"): (False, "/") for hour in range(144, 168)
    }
    assert min(findings["collapsing"])[0] == 144


def test_flags_permanent_host_outage_until_end_of_log(findings):
    assert findings["dead"] == {
        (hour, "volume", "all"): (False, "/") for hour in range(48, 168)
    }


def test_extreme_spike_does_not_mask_volume_or_route_anomalies(findings):
    expected = {(80, "volume", "all"), (80, "url_mix", "/x"), (80, "url_mix", "/y")}
    assert findings["flooded"].keys() == expected


def test_flags_high_traffic_route_that_disappears(findings):
    route_anomalies = {
        key: anomaly
        for key, anomaly in findings["changed"].items()
        if key[1] == "url_mix"
    }
    assert route_anomalies == {
        (hour, "url_mix", "/pay"): (False, "/pay") for hour in range(156, 168)
    }
