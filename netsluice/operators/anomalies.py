"""Rule-based detection of spikes, scans, beacons and surges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    bucket_number,
    hour_bucket,
)
from netsluice.operators.ordered import aggregate_adjacent_pairs
from netsluice.operators.rollups import sum_columns

BASELINE_DAYS = 7


def traffic_spikes(
    rollup: DataFrame, lookback: int = 60, sigmas: float = 3.0, min_baseline: int = 5
) -> DataFrame:
    """Find minutes with bytes more than `sigmas` standard deviations above the mean of the prior `lookback` minutes.

    Missing minutes are skipped, not treated as 0. History is partitioned into chunks of at least a day
    for parallelism, and each chunk overlaps the end of the previous one to cover the lookback.
    """
    chunk_minutes = max(lookback, DAY // MINUTE)
    minute_index = F.col("number")
    own_chunk, last_chunk = (
        F.floor((minute_index + offset) / chunk_minutes) for offset in (0, lookback)
    )
    baseline_window = (
        Window.partitionBy("stretch").orderBy(minute_index).rangeBetween(-lookback, -1)
    )
    return (
        rollup.groupBy("minute")
        .agg(*sum_columns("total_bytes"))
        .withColumn("number", bucket_number("minute", MINUTE))
        .withColumn("stretch", F.explode(F.sequence(own_chunk, last_chunk)))
        .withColumns(
            {
                "baseline_minutes": F.count("*").over(baseline_window).cast("int"),
                "baseline_mean": F.avg("total_bytes").over(baseline_window),
                "baseline_stddev": F.stddev_samp("total_bytes").over(baseline_window),
            }
        )
        .filter(
            (F.col("stretch") == own_chunk)
            & (F.col("baseline_minutes") >= min_baseline)
        )
        .filter(
            F.col("total_bytes")
            > F.col("baseline_mean") + sigmas * F.col("baseline_stddev")
        )
        .drop("number", "stretch")
    )


def detect_seasonal_anomalies(flows: DataFrame, tolerance: int = 5) -> DataFrame:
    """Compare each protocol's hourly bytes with the same hour of day over the previous seven days.

    Uses the median and median absolute deviation, which are robust to earlier incidents.
    """
    hourly = flows.groupBy("protocol", hour_bucket("ts").alias("hour_start")).agg(
        F.sum("bytes").alias("total_bytes")
    )
    same_hour = Window.partitionBy(
        "protocol", F.pmod(bucket_number("hour_start", HOUR), F.lit(24))
    )
    past_week = same_hour.orderBy(bucket_number("hour_start", DAY)).rangeBetween(
        -BASELINE_DAYS, -1
    )
    zero_padding = F.array_repeat(F.lit(0).cast("long"), BASELINE_DAYS)
    baseline = F.slice(
        F.concat(F.collect_list("total_bytes").over(past_week), zero_padding),
        1,
        BASELINE_DAYS,
    )

    def median(values: Column | str) -> Column:
        return F.sort_array(values)[BASELINE_DAYS // 2]

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - F.col("median_bytes"))

    deviation = F.col("deviation_bytes").cast("decimal(19,0)")
    return (
        hourly.withColumn("baseline", baseline)
        .withColumn("median_bytes", median("baseline"))
        .withColumn("deviation_bytes", median(F.transform("baseline", abs_deviation)))
        .withColumn(
            "unusual",
            (deviation > 0)
            & (abs_deviation(F.col("total_bytes")) > tolerance * deviation),
        )
        .drop("baseline")
    )


def detect_port_scans(
    flows: DataFrame, min_targets: int = 20, max_packets: int = 3
) -> DataFrame:
    """Find sources whose short TCP flows reach at least `min_targets` distinct (host, port) pairs in one hour."""
    probes = flows.filter(
        (F.col("protocol") == "TCP") & (F.col("packets") <= max_packets)
    )
    targets = probes.groupBy(
        "src_ip", hour_bucket("ts").alias("hour_start"), "dst_ip", "dst_port"
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    sources = targets.groupBy("src_ip", "hour_start").agg(
        F.count("*").alias("targets"),
        F.count_distinct("dst_ip").alias("hosts"),
        F.count_distinct("dst_port").alias("ports"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return sources.filter(F.col("targets") >= min_targets)


def detect_beaconing(
    flows: DataFrame,
    min_contacts: int = 10,
    min_mean_gap: timedelta = 10 * SECOND,
    max_jitter_percent: int = 10,
) -> DataFrame:
    """Find hosts that contact a service at regular intervals, i.e. whose gaps have a low coefficient of variation."""
    connection_keys = ["src_ip", "dst_ip", "dst_port"]

    def gap_ms(prev: Column, curr: Column) -> Column:
        return (curr.ms - prev.ms).cast("double")

    hourly = aggregate_adjacent_pairs(
        flows.select(*connection_keys, F.unix_millis("ts").alias("ms")).distinct(),
        connection_keys,
        "ms",
        chunk=F.floor(F.col("ms") / (HOUR // MILLISECOND)),
        sums={"squares": lambda prev, curr: gap_ms(prev, curr) * gap_ms(prev, curr)},
        maxima={"longest": gap_ms},
        totals=[F.count("*").alias("contacts")],
    )
    gap_stats = hourly.groupBy(*connection_keys).agg(
        *sum_columns("contacts", "squares"),
        F.max("longest").alias("longest"),
        (F.max("last.ms") - F.min("first.ms")).cast("double").alias("span"),
    )
    num_gaps = F.col("contacts") - 1
    span = F.col("span")
    # The jitter check avoids division and square roots so that rounding cannot decide borderline cases.
    is_periodic = (
        100**2 * num_gaps * F.col("squares")
        <= (100**2 + max_jitter_percent**2) * span * span
    )
    meets_min_gap = span >= num_gaps * (min_mean_gap / MILLISECOND)
    return gap_stats.filter(
        (F.col("contacts") >= max(2, min_contacts)) & meets_min_gap & is_periodic
    ).select(
        *connection_keys,
        "contacts",
        (span / 1000 / num_gaps).alias("mean_gap_s"),
        (F.col("longest") / 1000).alias("max_gap_s"),
    )


def compute_smoothed_baselines(
    flows: DataFrame, alpha: float = 0.25, surge_factor: float = 4.0
) -> DataFrame:
    """Compute each source's exponential moving average of hourly bytes and count the hours that surge above it."""
    hourly = flows.groupBy("src_ip", hour_bucket("ts").alias("hour")).agg(
        *sum_columns("bytes")
    )
    # One entry per active hour, so the list size is bounded by the time range rather than traffic volume.
    sources = hourly.groupBy("src_ip").agg(
        F.sort_array(F.collect_list(F.struct("hour", "bytes"))).alias("hours")
    )

    def build_state(level: Column, surges: Column, last_surge: Column) -> Column:
        return F.struct(
            level.alias("level_bytes"),
            surges.alias("surges"),
            last_surge.alias("last_surge"),
        )

    def update_state(acc: Column, entry: Column) -> Column:
        is_surge = entry.bytes > surge_factor * acc.level_bytes
        return build_state(
            (1 - alpha) * acc.level_bytes + alpha * entry.bytes,
            acc.surges + is_surge.cast("long"),
            F.when(is_surge, entry.hour).otherwise(acc.last_surge),
        )

    initial = build_state(
        F.col("hours")[0].bytes.cast("double"),
        F.lit(0).cast("long"),
        F.lit(None).cast("timestamp_ltz"),
    )
    final = F.aggregate(F.slice("hours", 2, F.size("hours")), initial, update_state)
    baselines = sources.select(
        "src_ip",
        F.size("hours").cast("long").alias("active_hours"),
        final.alias("final"),
    )
    return baselines.select("src_ip", "active_hours", "final.*")
