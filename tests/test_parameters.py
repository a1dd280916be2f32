"""Test operators with non-default arguments that the plans do not exercise. All test data is synthetic."""

from datetime import timedelta

import pytest
from netsluice.operators import anomalies, metrics, subnets, traffic
from netsluice.schemas import METRIC_SAMPLE, MINUTE_TOTALS, STORED_FLOW
from tests.support import assert_same_rows, at, flow, collect_rows


def test_bandwidth_rates_with_non_divisible_intervals(spark):
    flows_df = spark.createDataFrame(
        [flow("10:00:10", size=30), flow("10:00:25", size=60)], STORED_FLOW
    )
    expected = [
        (20, at("10:00:00"), 12.0, 0.05),
        (20, at("10:00:20"), 24.0, 0.05),
        (30, at("10:00:00"), 24.0, 2 / 30),
    ]
    assert_same_rows(traffic.bandwidth_rates(flows_df, [20, 30]), expected)
    with pytest.raises(ValueError, match="intervals"):
        traffic.bandwidth_rates(flows_df, [0])


def test_sessionize_flows_with_custom_gap(spark):
    flows_df = spark.createDataFrame(
        [flow("10:00:00"), flow("10:00:05"), flow("10:00:10.001")], STORED_FLOW
    )
    sessions_df = traffic.sessionize_flows(flows_df, timedelta(seconds=5)).select(
        "started_at", "flow_count"
    )
    assert_same_rows(sessions_df, [(at("10:00:00"), 2), (at("10:00:10.001"), 1)])


def test_traffic_spikes_with_multi_day_lookback(spark):
    baseline_rows = [
        (at("12:00") - timedelta(hours=12 * lag), 100, 1) for lag in range(1, 9)
    ]
    rollup_df = spark.createDataFrame(
        baseline_rows + [(at("12:00"), 101, 1)], MINUTE_TOTALS
    )
    assert collect_rows(anomalies.traffic_spikes(rollup_df, lookback=3 * 1440)) == [
        (at("12:00"), 101, 6, 100.0, 0.0)
    ]


def test_growth_trends_with_odd_number_of_days(spark):
    flows_df = spark.createDataFrame(
        [flow("2026-09-28", size=10), flow("2026-09-29", size=20), flow()], STORED_FLOW
    )
    trend_df = subnets.growth_trends(
        flows_df, at("12:00"), days=3, days_ahead=2, prefix_len=8
    )
    assert_same_rows(trend_df, [("10.0.0.0", 30, 10.0, 40.0)])


def test_hourly_counter_rate_handles_resets_and_hour_boundaries(spark):
    values = {"09:59": 100.0, "10:01": 160.0, "10:04": 30.0}
    rows = [(at(ts), "events_total", "sink", "", value) for ts, value in values.items()]
    rates_df = metrics.counter_rate(
        spark.createDataFrame(rows, METRIC_SAMPLE), timedelta(hours=1)
    )
    assert_same_rows(
        rates_df, [("events_total", "sink", "", at("10:00"), 90.0, 1, 0.3)]
    )
