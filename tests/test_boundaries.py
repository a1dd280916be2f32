"""Boundary value tests for plans, with hand-computed expected results. All rows are synthetic."""

from datetime import timedelta

import pytest

from netsluice.plans import anomalies, metrics, networks, requests, traces, traffic
from tests.support import assert_same_rows, at, flow, write_dataset

START = at("10:00")
TALKERS = "/api/v1/top-talkers"
BANDWIDTH = "/api/v1/bandwidth-per-minute"


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(spark, write_dataset(tmp_path, tables, files=1))


def after(**offset):
    return START + timedelta(**offset)


def make_request_row(
    request_id, path, argument, timestamp=START, key_ok=True, latency=250.0
):
    return (request_id, timestamp, "api", path, argument, key_ok, 500, latency)


def span(
    span_id,
    parent_id=None,
    start=0,
    length=10,
    kind="work",
    trace="t",
    fault=None,
    links=None,
):
    attributes = {"row_count": None, "fault": fault}
    return (
        span_id,
        trace,
        parent_id,
        "svc",
        kind,
        after(microseconds=start),
        length,
        attributes,
        links,
    )


def test_request_stats_argument_bounds_are_inclusive(run):
    arguments = ["1", "0500", None, "0", "501", "", " 5", "٥"]
    rows = [
        make_request_row(request_id, TALKERS, argument)
        for request_id, argument in enumerate(arguments)
    ]
    rows += [
        make_request_row(10, BANDWIDTH, "1440", latency=None),
        make_request_row(11, BANDWIDTH, "1441"),
    ]
    rows += [
        make_request_row(12, TALKERS, "1", key_ok=None),
        make_request_row(13, TALKERS.upper(), "1"),
    ]
    assert_same_rows(
        run(requests.request_stats, api_requests=rows),
        [(TALKERS, 3, 0.75), (BANDWIDTH, 1, 0.0)],
    )


def test_bandwidth_request_includes_oldest_bucket_only_in_first_second_of_minute(run):
    minutes = [
        (at("09:58"), 7, 1),
        (at("09:59"), 3, 1),
        (at("09:59"), 3, 1),
        (at("10:00"), 1, 1),
        (at("10:01"), 99, 1),
    ]
    request_rows = [
        make_request_row(n, BANDWIDTH, "02", at(ts))
        for n, ts in enumerate(["10:00:00.999", "10:00:01", "11:00"])
    ]
    assert_same_rows(
        run(
            requests.answer_bandwidth_requests,
            api_requests=request_rows,
            minute_partials=minutes,
        ),
        [(0, 2, 3, 14, 4, 7), (1, 2, 2, 7, 3, 6), (2, 2, 0, 0, 0, None)],
    )


def test_latency_on_boundary_falls_in_higher_band(run):
    flows = [
        flow(after(milliseconds=-delay), stored="10:00")
        for delay in (-1, 0, 99, 100, 3_599_999, 3_600_000)
    ]
    assert_same_rows(
        run(traffic.ingest_latency_heatmap, stored_flows=flows),
        [
            (START, 0, 1, -1),
            (START, 1, 2, 99),
            (START, 2, 1, 100),
            (START, 6, 1, 3_599_999),
            (START, 7, 1, 3_600_000),
        ],
    )


def test_self_time_merges_overlapping_children_and_clips_to_parent_span(run):
    children = [
        span("b", "a", -5, 15),
        span("c", "a", 5, 25, fault="late"),
        span("d", "a", 90, 50),
    ]
    assert_same_rows(
        run(
            traces.trace_hop_latency,
            trace_spans=[span("a", length=100, kind="root"), *children, children[0]],
        ),
        [
            ("svc", "root", 1, 0, 100, 100, 100, 60),
            ("svc", "work", 3, 1, 25, 50, 90, 90),
        ],
    )


def test_trace_without_insert_span_is_reported_lost(run):
    published = [
        span("a", kind="publish", fault="timeout"),
        span("b", start=5, kind="publish"),
    ] * 2
    inserted = [
        span("a", kind="publish", trace="u"),
        span("i", kind="insert", trace="v", fault="slow", links=[None, "u"]),
    ]
    lost_df = run(
        traces.trace_lost_messages,
        trace_spans=[*published, *inserted, span("x", trace="w", links=["t"])],
    )
    assert_same_rows(lost_df, [("t", START, 2, 1)])


def test_critical_path_breaks_end_time_ties_by_lowest_span_id(run):
    spans = [
        span("a"),
        span("c", "a", 0, 9),
        span("b", "a", 8, 1),
        span("d", "b"),
        span("e", "c"),
        span("f", "gone"),
    ]
    assert_same_rows(
        run(traces.trace_critical_paths, trace_spans=spans),
        [
            ("t", "a", "a", 0, "work", 10),
            ("t", "b", "a", 1, "work", 1),
            ("t", "d", "a", 2, "work", 10),
        ],
    )


def test_scan_detection_requires_twenty_probed_targets_in_one_hour(run):
    probes = [
        flow(after(seconds=port), src, port=port, packets=3)
        for src in ("10.0.0.7", "10.0.0.8")
        for port in range(19)
    ]
    near_misses = [
        flow(src="10.0.0.8", packets=4),
        flow(src="10.0.0.8", protocol="tcp"),
        flow("11:00", "10.0.0.8"),
    ]
    flows = [
        *probes,
        *probes,
        *near_misses,
        flow("10:59:59.999", "10.0.0.7", "10.0.0.3", port=0),
    ]
    scans_df = run(anomalies.detect_scanning_sources, stored_flows=flows)
    assert_same_rows(
        scans_df, [("10.0.0.7", START, 20, 2, 19, START, at("10:59:59.999"))]
    )


def test_periodic_contacts_allow_up_to_ten_percent_jitter(run):
    offsets_by_port = {
        1: [10 * n + n % 2 for n in range(11)],
        2: [10 * n + 1.001 * (n % 2) for n in range(11)],
        3: [10 * n for n in range(9)],
        4: [9.999 * n for n in range(11)],
    }
    flows = [
        flow(after(seconds=offset), port=port)
        for port, offsets in offsets_by_port.items()
        for offset in offsets
    ]
    periodic_df = run(anomalies.detect_periodic_contacts, stored_flows=flows * 2)
    assert_same_rows(periodic_df, [("10.0.0.1", "10.0.0.2", 1, 11, 10.0, 11.0)])


def test_seasonal_anomaly_requires_more_than_five_deviations(run):
    history = [
        flow(after(days=-lag), size=10 * lag, protocol=protocol)
        for protocol in "AB"
        for lag in (1, 2, 3, 4, 5, 6, 8)
    ]
    flows = [*history, flow(size=130, protocol="A"), flow(size=131, protocol="B")]
    hourly_df = run(anomalies.seasonal_traffic_anomalies, stored_flows=flows)
    assert_same_rows(
        hourly_df.filter("total_bytes > 99"),
        [("A", START, 130, 30, 20, False), ("B", START, 131, 30, 20, True)],
    )


def test_heavy_prefix_requires_residual_bytes_of_at_least_one_percent(run):
    sizes = {
        "10.0.0.1": 961,
        "10.0.0.2": 10,
        "10.0.0.3": 9,
        "10.0.1.1": 1,
        "11.0.0.1": 9,
        "12.0.0.1": 9,
        "13.0.0.1": 1,
    }
    assert_same_rows(
        run(
            networks.heavy_source_prefixes,
            stored_flows=[flow(src=src, size=size) for src, size in sizes.items()],
        ),
        [
            (32, "10.0.0.1", 961, 961),
            (32, "10.0.0.2", 10, 10),
            (16, "10.0.0.0", 981, 10),
            (0, "0.0.0.0", 1_000, 19),
        ],
    )


SAMPLES = [
    (START, "sink_queue_size", sink, "", size)
    for sink, size in [("a", 50_001.0)] * 2 + [("b", 50_000.0)]
]


def test_queue_alert_joins_error_logs_in_inclusive_five_minute_window(run):
    lines = [
        ("09:54:59.999", "error"),
        ("09:55", "ERROR"),
        ("10:00", "z error"),
        ("10:00", "Terror"),
        ("10:00:00.001", "error"),
    ]
    entries = [(at(ts), "/a", None, line) for ts, line in lines] + [
        (START, "a", None, "error")
    ]
    alerts_df = run(
        metrics.queue_alerts_with_logs, metric_samples=SAMPLES, container_logs=entries
    )
    assert_same_rows(alerts_df, [("a", START, 50_001.0, 3, START, "Terror")])


def test_threshold_alerts_deduplicate_samples(run):
    assert_same_rows(run(metrics.threshold_alerts, metric_samples=SAMPLES), SAMPLES[:1])
