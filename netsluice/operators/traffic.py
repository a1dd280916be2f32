"""Reports over raw flows: rates, rankings, lookups and sessions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.network import bits_per_second, ipv4_to_long
from netsluice.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    as_utc,
    floor_time,
    to_micros,
    micros_between,
    minute_bucket,
    utc_date,
)
from netsluice.functions.values import ascii_upper, sum_if
from netsluice.operators.records import drop_self_flows
from netsluice.operators.rollups import (
    DEFAULT_LIMIT,
    flow_total_aggs,
    sum_columns,
    talker_rollup,
    top_talkers,
)
from netsluice.operators.skew import broadcast_daily
from netsluice.schemas import FIVE_TUPLE, STORED_FLOW
from netsluice.sources.scratch import materialize

DAILY_TOP_N = 10
DELAY_BOUNDS_MS = (0, 100, 500, 2_000, 5_000, 60_000, 3_600_000)


def ingest_delay_ms() -> Column:
    """Return the milliseconds from event time to ingestion time. Clock skew can make this negative."""
    return F.unix_millis("ingested_at") - F.unix_millis("ts")


def top_talkers_in_range(
    flows: DataFrame, start: datetime, end: datetime, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top talkers in `[start, end)`. Uses raw flows, as the all-time rollup cannot be filtered by time."""
    in_range = flows.filter(
        (F.col("ts") >= as_utc(start)) & (F.col("ts") < as_utc(end))
    )
    return top_talkers(talker_rollup(in_range), limit)


def bandwidth_rates(
    flows: DataFrame, intervals: Sequence[int] = (1, 300, 3600)
) -> DataFrame:
    """Compute bits and packets per second for each bucket size in `intervals` (seconds), in a single pass."""
    return bucket_traffic(flows, intervals).drop("flow_count", "total_bytes")


def bucket_traffic(flows: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Compute the same rates as `bandwidth_rates`, plus `flow_count` and `total_bytes` per bucket."""
    if not intervals or min(intervals) < 1:
        raise ValueError(
            f"intervals must be positive numbers of seconds, not {intervals}"
        )
    by_base_bucket = flows.groupBy(
        floor_time("ts", math.gcd(*intervals) * SECOND).alias("ts")
    )
    seconds = F.unix_seconds("ts")
    width = F.col("interval_seconds")
    return (
        by_base_bucket.agg(F.count("*").alias("flow_count"), *flow_total_aggs())
        .withColumn("interval_seconds", F.explode(F.lit(sorted(set(intervals)))))
        .groupBy(
            width,
            F.timestamp_seconds(seconds - F.pmod(seconds, width)).alias("bucket_start"),
        )
        .agg(
            *sum_columns("flow_count", "total_bytes"),
            bits_per_second(F.sum("total_bytes"), width).alias("bps"),
            (F.sum("total_packets") / width).alias("pps"),
        )
    )


def raw_flow_lookup(flows: DataFrame, src_ip: str, dst_ip: str) -> DataFrame:
    """Return the raw flows from `src_ip` to `dst_ip`, with the match count in `total_rows`."""
    matches = flows.filter((F.col("src_ip") == src_ip) & (F.col("dst_ip") == dst_ip))
    return matches.select(
        *STORED_FLOW.names, matches.select(F.count("*")).scalar().alias("total_rows")
    )


def ingest_latency_heatmap(
    flows: DataFrame,
    bucket_size: timedelta = HOUR,
    bounds_ms: Sequence[int] = DELAY_BOUNDS_MS,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate flow count, maximum delay and any extra `measures` by ingestion time bucket and latency band.

    `band` is the number of values in `bounds_ms` that the delay meets or exceeds.
    """
    delay = F.col("delay")
    band = sum(((delay >= bound).cast("int") for bound in bounds_ms), F.lit(0))
    return (
        flows.withColumn("delay", ingest_delay_ms())
        .groupBy(
            floor_time("ingested_at", bucket_size).alias("hour_start"),
            band.alias("band"),
        )
        .agg(
            F.count("*").alias("flow_count"),
            F.max(delay).alias("max_delay_ms"),
            *measures,
        )
    )


def host_pair_totals(flows: DataFrame) -> DataFrame:
    """Aggregate bidirectional traffic per host pair, excluding self-flows.

    `bytes_up` is the traffic sent by the numerically lower address.
    """
    # Order each pair lexicographically so addresses are parsed once per pair rather than once per flow.
    is_forward = F.col("src_ip") < F.col("dst_ip")
    pairs = (
        drop_self_flows(flows)
        .groupBy(
            F.least("src_ip", "dst_ip").alias("one"),
            F.greatest("src_ip", "dst_ip").alias("other"),
        )
        .agg(
            sum_if(is_forward, "bytes").alias("sent"),
            sum_if(~is_forward, "bytes").alias("received"),
            F.count("*").alias("flow_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.min(is_forward) != F.max(is_forward)).alias("two_way"),
        )
        .withColumn("in_order", ipv4_to_long("one") < ipv4_to_long("other"))
    )

    def select_by_ip_order(ordered_col: str, swapped_col: str) -> Column:
        return F.when(F.col("in_order"), F.col(ordered_col)).otherwise(
            F.col(swapped_col)
        )

    return pairs.select(
        select_by_ip_order("one", "other").alias("low_ip"),
        select_by_ip_order("other", "one").alias("high_ip"),
        select_by_ip_order("sent", "received").alias("bytes_up"),
        select_by_ip_order("received", "sent").alias("bytes_down"),
        "flow_count",
        "first_ts",
        "last_ts",
        "two_way",
    )


def daily_service_mix(flows: DataFrame) -> DataFrame:
    """Aggregate daily traffic by protocol and service port.

    The lower port is treated as the service port, so requests and replies are grouped together.
    """
    by_service = flows.groupBy(
        utc_date("ts").alias("flow_date"),
        ascii_upper(F.trim("protocol")).alias("protocol_name"),
        F.least("src_port", "dst_port").alias("service_port"),
    )
    service_totals = by_service.agg(
        F.count("*").alias("flow_count"),
        F.count_distinct("src_ip").alias("sources"),
        F.sum("bytes").alias("total_bytes"),
    )
    daily_totals = flows.groupBy(utc_date("ts").alias("flow_date")).agg(
        F.sum("bytes").alias("day_bytes")
    )
    return _with_byte_share(service_totals, daily_totals)


def _with_byte_share(df: DataFrame, daily_totals: DataFrame) -> DataFrame:
    joined = df.join(broadcast_daily(daily_totals), "flow_date")
    return joined.withColumn(
        "byte_share", F.try_divide("total_bytes", "day_bytes")
    ).drop("day_bytes")


def daily_top_talkers(flows: DataFrame) -> DataFrame:
    """Return each day's top ten sources by bytes, with their byte share and overall rank on the previous day.

    Avoids a full sort of each day: Spark keeps only the top ten rows per task for the ranking, and
    the previous rank is computed by counting the sources ranked at or above each top talker.
    """
    by_day = flows.groupBy(utc_date("ts").alias("flow_date"), "src_ip")
    totals = materialize(by_day.agg(F.sum("bytes").alias("total_bytes")))
    rank_window = Window.partitionBy("flow_date").orderBy(
        F.desc("total_bytes"), "src_ip"
    )
    top_sources = totals.withColumn(
        "day_rank", F.row_number().over(rank_window)
    ).filter(F.col("day_rank") <= DAILY_TOP_N)

    join_keys = ["flow_date", "src_ip"]
    previous_totals = totals.withColumn("flow_date", F.date_add("flow_date", 1))
    top_source_previous_totals = previous_totals.join(
        broadcast_daily(top_sources), join_keys, "left_semi"
    )
    ranks_at_or_above = (F.col("rival_bytes") > F.col("total_bytes")) | (
        (F.col("rival_bytes") == F.col("total_bytes"))
        & (F.col("rival_ip") <= F.col("src_ip"))
    )
    previous_ranks = (
        previous_totals.toDF("flow_date", "rival_ip", "rival_bytes")
        .join(broadcast_daily(top_source_previous_totals), "flow_date")
        .filter(ranks_at_or_above)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    daily_totals = totals.groupBy("flow_date").agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    report = _with_byte_share(top_sources, daily_totals).join(
        previous_ranks, join_keys, "left"
    )
    return report.select(
        *join_keys, "day_rank", "total_bytes", "byte_share", "previous_rank"
    )


def explain_peak_minutes(flows: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top sources in each day's peak minute, to distinguish a distributed flood from one host's backup."""
    minutes = flows.groupBy(minute_bucket("ts").alias("minute")).agg(
        F.sum("bytes").alias("minute_bytes")
    )
    sort_key = F.struct(-F.col("minute_bytes"), "minute")
    peaks = (
        minutes.groupBy(utc_date("minute"))
        .agg(F.min(sort_key).minute.alias("minute"))
        .select("minute")
    )
    source_totals = (
        flows.withColumn("minute", minute_bucket("ts"))
        .join(broadcast_daily(peaks), "minute", "left_semi")
        .groupBy("minute", "src_ip", "dst_ip")
        .agg(*sum_columns("bytes"))
        .groupBy("minute", "src_ip")
        .agg(
            F.sum("bytes").alias("source_bytes"),
            F.min(F.struct(-F.col("bytes"), "dst_ip")).dst_ip.alias("main_dst_ip"),
        )
    )
    peak_totals = source_totals.groupBy("minute").agg(
        F.sum("source_bytes").alias("minute_bytes"),
        F.count("*").alias("minute_sources"),
    )
    rank_window = Window.partitionBy("minute").orderBy(F.desc("source_bytes"), "src_ip")
    return (
        source_totals.withColumn("source_rank", F.row_number().over(rank_window))
        .filter(F.col("source_rank") <= top_n)
        .select("minute", "source_rank", "src_ip", "source_bytes", "main_dst_ip")
        .join(broadcast_daily(peak_totals), "minute")
    )


def sessionize_flows(flows: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Group each connection's flows into sessions that end after more than `max_gap` of inactivity.

    Flows in the same `max_gap`-wide time bucket always share a session. They are pre-aggregated, so
    each connection's window partition holds one row per bucket regardless of its flow count.
    """
    buckets = flows.groupBy(*FIVE_TUPLE, floor_time("ts", max_gap)).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("flow_count"),
        *flow_total_aggs(),
    )
    connection_window = Window.partitionBy(*FIVE_TUPLE).orderBy("started_at")
    return (
        buckets.withColumn(
            "silence",
            micros_between(F.lag("ended_at").over(connection_window), "started_at"),
        )
        .withColumn(
            "session",
            F.count_if(F.col("silence") > to_micros(max_gap)).over(connection_window),
        )
        .groupBy(*FIVE_TUPLE, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("flow_count", "total_bytes", "total_packets"),
        )
        .drop("session")
    )
