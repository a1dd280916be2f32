"""Analytics over the query service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.functions.times import MINUTE, bucket_number, utc_date
from netsluice.functions.values import parse_digits
from netsluice.operators.ordered import exact_percentiles
from netsluice.operators.ranges import (
    BLOCK_KEYS,
    explode_range_blocks,
    explode_point_blocks,
)
from netsluice.operators.rollups import (
    DEFAULT_LIMIT,
    DEFAULT_MINUTES,
    MAX_LIMIT,
    MAX_MINUTES,
    merge_minutes,
    sum_columns,
)
from netsluice.operators.skew import lookup

# Endpoints exposed by the query service.
TOP_TALKERS_PATH = "/api/v1/top-talkers"
BANDWIDTH_PATH = "/api/v1/bandwidth-per-minute"
KNOWN_PATHS = (TOP_TALKERS_PATH, BANDWIDTH_PATH, "/health", "/metrics")

# Default and maximum argument values for each query endpoint.
_ARGUMENT_LIMITS = {
    TOP_TALKERS_PATH: (DEFAULT_LIMIT, MAX_LIMIT),
    BANDWIDTH_PATH: (DEFAULT_MINUTES, MAX_MINUTES),
}

LATENCY_TARGET_MS = 500


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Keep query requests with a valid API key and an in-range argument, which is added as `argument`."""
    matches_path = {path: F.col("url_path") == path for path in _ARGUMENT_LIMITS}
    default_value = F.coalesce(
        *(
            F.when(matches_path[path], value)
            for path, (value, _) in _ARGUMENT_LIMITS.items()
        )
    )
    max_value = F.coalesce(
        *(
            F.when(matches_path[path], value)
            for path, (_, value) in _ARGUMENT_LIMITS.items()
        )
    )
    argument = F.when(F.isnull("param_text"), default_value).otherwise(
        parse_digits(F.col("param_text"))
    )
    valid_df = requests_df.filter(
        F.col("key_ok")
        & F.col("url_path").isin(*_ARGUMENT_LIMITS)
        & argument.between(1, max_value)
    )
    return valid_df.withColumn("argument", argument.try_cast("int"))


def request_stats(requests_df: DataFrame) -> DataFrame:
    """Return the count and total latency in seconds of valid requests per path."""
    latency_seconds = F.sum(F.coalesce("latency_ms", F.lit(0.0))) / 1000
    by_path = filter_valid_requests(requests_df).groupBy(
        F.col("url_path").alias("path")
    )
    return by_path.agg(
        F.count("*").alias("requests"), latency_seconds.alias("latency_sum")
    )


def latency_report(
    requests_df: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Report total, denied, failed and slow request counts and exact latency percentiles per day and path."""
    group_keys = ["request_date", "path"]
    path = F.when(F.col("url_path").isin(*KNOWN_PATHS), F.col("url_path")).otherwise(
        "other"
    )
    keyed_df = requests_df.withColumns({"request_date": utc_date("ts"), "path": path})
    counts_df = keyed_df.groupBy(*group_keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") == 403).alias("denied"),
        F.count_if(F.col("http_status") >= 500).alias("failed"),
        F.count_if(F.col("latency_ms") >= target_ms).alias("slow"),
    )
    percentiles_df = exact_percentiles(
        keyed_df, group_keys, "latency_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    )
    return counts_df.join(percentiles_df, group_keys, "left")


def answer_bandwidth_requests(
    requests_df: DataFrame, rollup_df: DataFrame
) -> DataFrame:
    """Aggregate the per-minute rollup over each valid bandwidth request's lookback window, ending at the request time.

    Each distinct minute range is computed once, from at most twenty pre-aggregated blocks
    instead of up to 1,441 individual minutes.
    """
    range_keys = ["first_minute", "last_minute"]
    request_ranges_df = filter_valid_requests(
        requests_df.filter(F.col("url_path") == BANDWIDTH_PATH)
    ).select(
        "request_id",
        F.col("argument").alias("lookback_minutes"),
        (F.ceil(F.unix_seconds("ts") / 60) - F.col("argument")).alias("first_minute"),
        bucket_number("ts", MINUTE).alias("last_minute"),
    )
    max_level = MAX_MINUTES.bit_length() - 1
    minutes_df = merge_minutes(rollup_df).withColumn(
        "number", bucket_number("minute", MINUTE)
    )
    total_aggs = sum_columns("total_bytes", "total_packets")
    blocks_df = (
        explode_point_blocks(minutes_df, "number", max_level)
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.count("*").alias("minute_count"),
            *total_aggs,
            F.max("total_bytes").alias("peak_bytes"),
        )
    )
    range_totals_df = (
        explode_range_blocks(
            request_ranges_df.select(*range_keys).distinct(), *range_keys, max_level
        )
        .join(blocks_df, BLOCK_KEYS)
        .groupBy(*range_keys)
        .agg(
            *sum_columns("minute_count"),
            *total_aggs,
            F.max("peak_bytes").alias("peak_bytes"),
        )
    )
    return (
        lookup(request_ranges_df, range_totals_df, range_keys)
        .drop(*range_keys)
        .fillna(0, ["minute_count", "total_bytes", "total_packets"])
    )
