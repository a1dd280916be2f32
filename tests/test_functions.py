from datetime import datetime, timedelta
from ipaddress import IPv4Address
from random import Random

import pytest
from pyspark.sql import functions as F

from netsluice.functions import network, times
from tests import awkward, brute_force
from tests.support import at, collect_rows


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


def test_timestamps_are_converted_to_utc_and_truncated_to_milliseconds(spark):
    expected = {
        "2026-04-10T10:00:00Z": at("2026-04-10 10:00"),
        "2026-04-10T10:00:00": at("2026-04-10 10:00"),
        "2026-04-10T17:00+07:00": at("2026-04-10 10:00"),
        "20260410T100000Z": at("2026-04-10 10:00"),
        "2026-04-10T10:00:00.123956789Z": at("2026-04-10 10:00:00.123"),
        "1969-12-31 23:59:59.9999": at("1969-12-31 23:59:59.999"),
        "2026-04-10": at("2026-04-10"),
    }
    assert evaluate_expression(spark, expected, "string", times.parse_flow_ts) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    assert set(
        evaluate_expression(spark, awkward.BAD_TIMES, "string", times.parse_flow_ts)
    ) == {None}


def test_fuzzed_timestamp_parsing_matches_standard_library(spark):
    rng, texts = Random(3), list(awkward.GOOD_TIMES)
    for text in awkward.GOOD_TIMES * 400:
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", *"0123456789:-+.TZ "])
            + text[pos + rng.choice([0, 1, 1, 3, 40]) :]
        )
    parsed = evaluate_expression(spark, texts, "string", times.parse_flow_ts)
    assert dict(zip(texts, parsed)) == {
        text: brute_force.parse_time(text) for text in texts
    }


def test_timestamp_bucketing_and_formatting_use_utc(spark):
    timestamps = [
        at("2026-03-08 05:30:59.120"),
        at("2026-11-01 04:00"),
        at("1969-12-31 23:59:59.000001"),
        at("1899-12-31"),
    ]
    formatted = [f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z" for ts in timestamps]
    assert (
        evaluate_expression(spark, timestamps, "timestamp", times.format_flow_ts)
        == formatted
    )
    assert evaluate_expression(spark, timestamps, "timestamp", times.day_key) == [
        brute_force.day_of(ts) for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        evaluate_expression(spark, timestamps, "timestamp", times.hour_bucket) == hours
    )


def test_cutoff_truncates_to_seconds_and_treats_naive_datetime_as_utc():
    assert times.time_cutoff(
        datetime(2026, 9, 30, 10, 5, 30, 999), timedelta(minutes=5)
    ) == at("10:00:30")


def test_ipv4_long_round_trip_and_validation(spark):
    ip_longs = [0, 2**31, 2**32 - 1, *Random(1).sample(range(2**32), 500)]
    ip_strings = [str(IPv4Address(ip_long)) for ip_long in ip_longs]
    assert (
        evaluate_expression(spark, ip_longs, "long", network.long_to_ipv4) == ip_strings
    )
    assert (
        evaluate_expression(spark, ip_strings, "string", network.ipv4_to_long)
        == ip_longs
    )
    assert all(evaluate_expression(spark, ip_strings, "string", network.is_ipv4))
    assert not any(
        evaluate_expression(spark, awkward.BAD_ADDRESSES, "string", network.is_ipv4)
    )


def test_network_address_requires_octet_aligned_prefix(spark):
    assert evaluate_expression(
        spark, ["10.4.34.2"], "string", lambda ip: network.network_address(ip, 16)
    ) == ["10.4.0.0"]
    with pytest.raises(ValueError, match="prefix_len"):
        network.network_address("ip", 20)
