"""Rates, alerts and availability from sampled metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    minute_bucket,
    shift_time,
)
from netsluice.functions.values import is_finite, sum_if
from netsluice.operators.ordered import (
    aggregate_adjacent_pairs,
    runs,
    with_preceding_aggregates,
)

SERIES_KEYS = ["metric", "instance_name", "url_path"]
QUEUE_METRIC = "sink_queue_size"
QUEUE_LIMIT = 50_000
AVAILABILITY_TARGET = 0.99999


def readings(samples: DataFrame, metric: str) -> DataFrame:
    """Return the finite samples of a metric that has one series per instance."""
    condition = (
        (F.col("metric") == metric)
        & (F.col("url_path") == "")
        & is_finite(F.col("sample_value"))
    )
    return samples.filter(condition).select("instance_name", "ts", "sample_value")


def counter_rate(samples: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute each counter's increase and per-second rate by series and interval. `minute` is the interval start.

    A decrease is treated as a counter reset to 0. Values are not extrapolated.
    """

    def was_reset(prev: Column, curr: Column) -> Column:
        return curr.sample_value < prev.sample_value

    def increase(prev: Column, curr: Column) -> Column:
        return curr.sample_value - F.when(was_reset(prev, curr), 0).otherwise(
            prev.sample_value
        )

    counters = samples.filter(
        F.col("metric").endswith("_total") & is_finite(F.col("sample_value"))
    )
    intervals = aggregate_adjacent_pairs(
        counters.select(*SERIES_KEYS, "ts", "sample_value").distinct(),
        SERIES_KEYS,
        "ts",
        chunk=floor_time("ts", interval),
        sums={
            "increase": increase,
            "resets": lambda prev, curr: was_reset(prev, curr).cast("long"),
            "span_us": lambda prev, curr: micros_between(prev.ts, curr.ts),
        },
    )
    per_second = F.try_divide("increase", F.col("span_us") / 1e6)
    return intervals.filter(F.isnotnull("span_us")).select(
        *SERIES_KEYS,
        F.col("chunk").alias("minute"),
        "increase",
        "resets",
        per_second.alias("per_second"),
    )


def threshold_alerts(
    samples: DataFrame, metric: str = QUEUE_METRIC, threshold: float = QUEUE_LIMIT
) -> DataFrame:
    """Return the finite gauge samples above `threshold`. Supports batch and streaming DataFrames."""
    value = F.col("sample_value")
    return samples.filter(
        (F.col("metric") == metric) & (value > threshold) & is_finite(value)
    )


def queue_alerts_with_errors(
    samples: DataFrame,
    logs: DataFrame,
    threshold: float = QUEUE_LIMIT,
    lookback: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return sink queue readings above `threshold`, with the errors the sink logged in the preceding `lookback`.

    Avoids joining alerts to errors by merging them into one timeline per sink. An error increments a
    running count when logged and decrements it on leaving the lookback window; each alert reads that count.
    """
    alerts = (
        threshold_alerts(samples, QUEUE_METRIC, threshold)
        .groupBy("instance_name", "ts")
        .agg(F.max("sample_value").alias("queue_size"))
    )
    errors = (
        logs.filter(
            F.col("container_name").startswith("/")
            & F.col("log_line").rlike("(?i)error")
        )
        .groupBy(F.substr("container_name", F.lit(2)).alias("instance_name"), "ts")
        .agg(F.count("*").alias("lines"), F.min("log_line").alias("line"))
    )
    log_event = [F.col("ts"), F.col("lines"), F.struct("ts", "line")]
    expiry_event = [
        shift_time("ts", lookback + MICROSECOND),
        -F.col("lines"),
        F.lit(None),
    ]
    deltas = errors.select(
        "instance_name",
        F.stack(F.lit(2), *log_event, *expiry_event).alias("ts", "change", "error"),
    )
    # Error rows have a null queue size and nulls sort first, so an alert includes errors with the same timestamp.
    timeline = with_preceding_aggregates(
        alerts.unionByName(deltas, allowMissingColumns=True),
        ["instance_name"],
        order=["ts", "queue_size"],
        chunk=floor_time("ts", 15 * SECOND),
        sums=["change"],
        maxima=["error"],
    )
    error_lines = F.coalesce("change_before", F.lit(0))
    latest_error = F.when(error_lines > 0, F.col("error_before"))
    return timeline.filter(F.isnotnull("queue_size")).select(
        "instance_name",
        "ts",
        "queue_size",
        error_lines.alias("error_lines"),
        latest_error.ts.alias("last_error_at"),
        latest_error.line.alias("last_error_line"),
    )


def availability(samples: DataFrame, target: float = AVAILABILITY_TARGET) -> DataFrame:
    """Compute each instance's fraction of successful `up` readings and its outages (runs of failed readings)."""
    probes = (
        readings(samples, "up").filter(F.col("sample_value").isin(0.0, 1.0)).distinct()
    )
    state_runs = runs(
        probes,
        ["instance_name"],
        "ts",
        minute_bucket("ts"),
        F.col("sample_value") == 1,
        "sample_value",
    )
    is_up = F.col("state")
    up_ratio = sum_if(is_up, "length") / F.sum("length")
    outage_us = F.when(is_up, 0).otherwise(
        micros_between("first", F.coalesce("following", "last"))
    )
    return state_runs.groupBy("instance_name").agg(
        F.sum("length").alias("readings"),
        up_ratio.alias("availability"),
        (up_ratio >= target).alias("meets_target"),
        F.count_if(~is_up).alias("outages"),
        F.max(outage_us).alias("longest_outage_us"),
    )


def find_overload_episodes(
    queue_readings: DataFrame, threshold: float = QUEUE_LIMIT
) -> DataFrame:
    """Return one row per run of consecutive `readings` above `threshold`. `resolved_at` is null for ongoing runs."""
    is_overloaded = F.col("sample_value") > threshold
    state_runs = runs(
        queue_readings.distinct(),
        ["instance_name"],
        "ts",
        minute_bucket("ts"),
        is_overloaded,
        "sample_value",
    )
    return state_runs.filter("state").select(
        "instance_name",
        F.col("first").alias("fired_at"),
        F.col("following").alias("resolved_at"),
        F.col("length").alias("readings"),
        F.col("peak").alias("peak_size"),
    )
