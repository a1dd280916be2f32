"""Per-source and per-minute rollups, and the queries built on them.

A rollup may hold any number of partial aggregates per key. Totals are merged by sum and latest
timestamps by maximum, so results do not depend on how the traffic was split across batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.network import bytes_to_bits
from netsluice.functions.times import MINUTE, minute_bucket, time_cutoff

DEFAULT_LIMIT, MAX_LIMIT = 10, 500
DEFAULT_MINUTES, MAX_MINUTES = 15, 1440
PANEL_LIMIT = 20


def validate_limit(limit: int) -> None:
    """Raise ValueError if the result limit is outside the supported range."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}")


def validate_minutes(minutes: int) -> None:
    """Raise ValueError if the lookback is outside the supported range."""
    if not 1 <= minutes <= MAX_MINUTES:
        raise ValueError(f"minutes must be from 1 to {MAX_MINUTES}, not {minutes}")


def flow_total_aggs() -> list[Column]:
    """Return the `total_bytes` and `total_packets` aggregate expressions for a group of flows."""
    return [
        F.sum("bytes").alias("total_bytes"),
        F.sum("packets").alias("total_packets"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def talker_rollup(flows_df: DataFrame) -> DataFrame:
    """Aggregate bytes, packets and latest event time per source."""
    return flows_df.groupBy("src_ip").agg(
        *flow_total_aggs(), F.max("ts").alias("last_seen")
    )


def minute_rollup(flows_df: DataFrame) -> DataFrame:
    """Aggregate bytes and packets per minute of event time."""
    return flows_df.groupBy(minute_bucket("ts").alias("minute")).agg(*flow_total_aggs())


def merge_talkers(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates into one row per source, including any `extra_aggs`."""
    last_seen = F.max("last_seen").alias("last_seen")
    return partials_df.groupBy("src_ip").agg(
        *sum_columns("total_bytes", "total_packets"), last_seen, *extra_aggs
    )


def merge_minutes(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates into one row per minute, including any `extra_aggs`."""
    return partials_df.groupBy("minute").agg(
        *sum_columns("total_bytes", "total_packets"), *extra_aggs
    )


def flow_count(flows_df: DataFrame) -> DataFrame:
    """Return the raw row count as a single-row DataFrame with column `n`."""
    return flows_df.select(F.count("*").alias("n"))


def top_talkers(rollup_df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the top sources by total bytes, descending. Ties are broken by address in lexicographic order."""
    validate_limit(limit)
    return (
        merge_talkers(rollup_df).orderBy(F.desc("total_bytes"), "src_ip").limit(limit)
    )


def top_talkers_panel(rollup_df: DataFrame) -> DataFrame:
    """Return the top sources for the dashboard panel."""
    return top_talkers(rollup_df, PANEL_LIMIT)


def filter_lookback(
    rollup_df: DataFrame, minutes: int, now: datetime | None = None
) -> DataFrame:
    """Keep minutes that start at or after the lookback cutoff. A minute that straddles the cutoff is excluded."""
    return rollup_df.filter(F.col("minute") >= time_cutoff(now, minutes * MINUTE))


def bandwidth_per_minute(
    rollup_df: DataFrame, minutes: int = DEFAULT_MINUTES, now: datetime | None = None
) -> DataFrame:
    """Return bytes and packets for each recent minute with traffic, oldest first."""
    validate_minutes(minutes)
    return merge_minutes(filter_lookback(rollup_df, minutes, now)).orderBy("minute")


def bits_per_minute(rollup_df: DataFrame) -> DataFrame:
    """Return bits transferred per minute over the full history, oldest first. These are totals, not per-second rates."""
    total_bits = bytes_to_bits(F.col("total_bytes")).alias("total_bits")
    return merge_minutes(rollup_df).select("minute", total_bits).orderBy("minute")
