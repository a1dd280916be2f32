"""Traffic accounting and capacity planning by network."""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.functions.network import bits_per_second, network_address
from netsluice.functions.times import (
    DAY,
    SECOND,
    day_start,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from netsluice.functions.values import sum_if
from netsluice.operators.rollups import sum_columns

ACCOUNTED_PREFIXES = (8, 16, 24)
SLOT_SECONDS = 300
SLOTS_PER_DAY = 288


def subnet_traffic(flows_df: DataFrame) -> DataFrame:
    """Compute outbound, inbound and internal bytes and the host count for each /8, /16 and /24 network."""
    prefix_lengths = sorted(ACCOUNTED_PREFIXES, reverse=True)
    prefix_matches = [
        F.when(
            network_address("src_ip", length) == network_address("dst_ip", length),
            length,
        )
        for length in prefix_lengths
    ]
    zero = F.lit(0).cast("long")
    stacked_endpoints = F.stack(
        F.lit(2), "src_ip", "bytes", zero, "dst_ip", zero, "bytes"
    )
    endpoints_df = flows_df.withColumn(
        "shared_prefix", F.coalesce(*prefix_matches, F.lit(0))
    ).select("shared_prefix", stacked_endpoints.alias("ip", "sent", "received"))

    prefix_aggs = []
    for length in ACCOUNTED_PREFIXES:
        crosses_subnet = F.col("shared_prefix") < length
        prefix_agg = F.struct(
            F.lit(length).alias("prefix_len"),
            network_address("ip", length).alias("network"),
            sum_if(crosses_subnet, "sent").alias("bytes_out"),
            sum_if(crosses_subnet, "received").alias("bytes_in"),
            sum_if(~crosses_subnet, "sent").alias("bytes_within"),
        )
        prefix_aggs.append(prefix_agg)
    hosts_df = (
        endpoints_df.groupBy("ip")
        .agg(F.array(*prefix_aggs).alias("accounts"))
        .select(F.inline("accounts"))
    )
    return hosts_df.groupBy("prefix_len", "network").agg(
        *sum_columns("bytes_out", "bytes_in", "bytes_within"),
        F.count("*").alias("hosts"),
    )


def heavy_source_prefixes(flows_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the most specific source networks that each account for at least `min_share` of all bytes.

    These are hierarchical heavy hitters: a network's `residual_bytes` excludes the more specific
    networks already reported, so a flood from many small senders shows up as their common network.
    """
    total_bytes = flows_df.select(F.sum("bytes")).first()[0] or 0
    is_heavy_hitter = F.col("residual_bytes") >= max(
        1, math.ceil(total_bytes * Fraction(str(min_share)))
    )
    level_df = flows_df.select("src_ip", "bytes", "bytes").toDF(
        "network", "total_bytes", "residual_bytes"
    )
    heavy_hitter_dfs = []
    for length in (32, 24, 16, 8, 0):
        by_network = level_df.groupBy(
            network_address("network", length).alias("network")
        )
        level_df = by_network.agg(*sum_columns("total_bytes", "residual_bytes"))
        heavy_hitter_dfs.append(
            level_df.filter(is_heavy_hitter).select(
                F.lit(length).alias("prefix_len"), "*"
            )
        )
        level_df = level_df.withColumn(
            "residual_bytes",
            F.when(is_heavy_hitter, 0).otherwise(F.col("residual_bytes")),
        )
    return reduce(DataFrame.union, heavy_hitter_dfs)


def capacity_percentiles(flows_df: DataFrame, prefix_len: int = 16) -> DataFrame:
    """Compute each source network's daily mean, 95th-percentile and peak bit rate over five-minute slots.

    Slots without flows count as a rate of 0, as in burstable billing.
    """
    slots_df = flows_df.groupBy(
        network_address("src_ip", prefix_len).alias("network"),
        floor_time("ts", SLOT_SECONDS * SECOND).alias("slot"),
    ).agg(*sum_columns("bytes"))
    # The collected list is bounded: at most one value per slot of the day.
    slot_bytes_desc = F.sort_array(F.collect_list("bytes"), asc=False)
    slots_above_p95 = SLOTS_PER_DAY - math.ceil(0.95 * SLOTS_PER_DAY)
    return slots_df.groupBy("network", utc_date("slot").alias("flow_date")).agg(
        bits_per_second(F.sum("bytes"), SLOT_SECONDS * SLOTS_PER_DAY).alias("mean_bps"),
        bits_per_second(
            F.coalesce(F.get(slot_bytes_desc, slots_above_p95), F.lit(0)), SLOT_SECONDS
        ).alias("p95_bps"),
        bits_per_second(F.max("bytes"), SLOT_SECONDS).alias("peak_bps"),
    )


def growth_trends(
    flows_df: DataFrame,
    now: datetime | None = None,
    days: int = 14,
    days_ahead: int = 30,
    prefix_len: int = 16,
) -> DataFrame:
    """Fit and project a least-squares trend of each source network's daily bytes over the last `days` complete days.

    Days without flows count as 0. They contribute nothing to the two sums used by the regression,
    so missing dates do not need to be filled in.
    """
    if days < 2:
        raise ValueError(f"a line needs at least 2 days, not {days}")
    end = day_start(now)
    start = end - days * DAY
    day_index = F.floor(micros_between(F.lit(start), "ts") / to_micros(DAY))
    daily_df = (
        flows_df.filter((F.col("ts") >= start) & (F.col("ts") < end))
        .groupBy(
            network_address("src_ip", prefix_len).alias("network"),
            day_index.alias("day"),
        )
        .agg(*sum_columns("bytes"))
    )
    # Doubling the offset from the midpoint gives integer weights, which keeps the weighted sum exact.
    weighted_sum = F.sum(
        (2 * F.col("day") - (days - 1)).cast("int")
        * F.col("bytes").cast("decimal(19,0)")
    )
    slope = weighted_sum.cast("double") / (days * (days**2 - 1) / 6)
    projected_bytes = F.sum("bytes") / days + slope * ((days - 1) / 2 + days_ahead)
    return daily_df.groupBy("network").agg(
        F.sum("bytes").alias("total_bytes"),
        slope.alias("daily_growth"),
        F.greatest(projected_bytes, F.lit(0.0)).alias("projected_bytes"),
    )
