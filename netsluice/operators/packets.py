"""Aggregate captured packets into flow records and detect capture gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.network import long_to_ipv4, protocol_name
from netsluice.functions.times import SECOND, floor_time, to_micros, micros_between


def five_tuple_rollup(
    packets_df: DataFrame, interval: timedelta = SECOND, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate bytes and packets per five-tuple and interval, with the interval start in `second_start`.

    Each direction is aggregated separately, and null ports default to 0. `by` lists additional
    grouping columns, such as the agent.
    """
    if interval < SECOND or interval % SECOND:
        raise ValueError(
            f"interval must be a whole number of seconds, at least one, not {interval}"
        )
    ports = [
        F.coalesce(port, F.lit(0)).alias(port) for port in ("src_port", "dst_port")
    ]
    interval_start = floor_time("captured_at", interval).alias("second_start")
    totals_df = packets_df.groupBy(
        *by, interval_start, "src_addr", "dst_addr", *ports, "ip_proto"
    ).agg(F.sum("wire_len").alias("bytes"), F.count("*").alias("packets"))
    return totals_df.select(
        *by,
        "second_start",
        long_to_ipv4("src_addr").alias("src_ip"),
        long_to_ipv4("dst_addr").alias("dst_ip"),
        "src_port",
        "dst_port",
        protocol_name(F.col("ip_proto")).alias("protocol"),
        "bytes",
        "packets",
    )


def find_reporting_gaps(
    packets_df: DataFrame, gap_threshold: timedelta = 30 * SECOND
) -> DataFrame:
    """Find periods in which an agent reported no packets. `resumed` is false if a gap lasts until the capture ends."""
    # A gap longer than the threshold cannot fit inside one bucket, so only each bucket's first and last packets matter.
    buckets_df = packets_df.groupBy(
        "agent", floor_time("captured_at", gap_threshold)
    ).agg(
        F.min("captured_at").alias("first_packet"),
        F.max("captured_at").alias("silent_from"),
    )
    capture_end = packets_df.select(F.max("captured_at")).scalar()
    next_packet = F.lead("first_packet").over(
        Window.partitionBy("agent").orderBy("first_packet")
    )
    return (
        buckets_df.withColumn("next_packet", next_packet)
        .withColumn("silent_until", F.coalesce("next_packet", capture_end))
        .select(
            "agent",
            "silent_from",
            "silent_until",
            micros_between("silent_from", "silent_until").alias("silent_us"),
            F.isnotnull("next_packet").alias("resumed"),
        )
        .filter(F.col("silent_us") > to_micros(gap_threshold))
    )
