"""Streaming alerts for floods against a destination and for overloaded sink queues."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsluice.functions.times import EPOCH, MICROSECOND, day_key, minute_bucket
from netsluice.operators.metrics import (
    QUEUE_LIMIT,
    QUEUE_METRIC,
    find_overload_episodes,
    readings,
)
from netsluice.operators.rollups import flow_total_aggs
from netsluice.operators.skew import join_lookup_table, lookup
from netsluice.schemas import BIGINT, DOUBLE, TEXT, TIME, columns
from netsluice.sources.scratch import cached
from netsluice.store.tables import Store, Table, rollup_table
from netsluice.store.versions import Receipt
from netsluice.streaming.jobs import FLUSH_INTERVAL, start_job

# Files are sorted by `slot` (the minute, then a hash of the destination) to allow data skipping by target.
CONTACTS = rollup_table(
    "target_contacts",
    columns(slot=BIGINT, minute=TIME, dst_ip=TEXT, src_ip=TEXT),
    sums=("bytes", "packets"),
    day_of="minute",
)
_SLOTS_PER_MINUTE = 2**16
_TARGET_KEYS = ["minute", "dst_ip"]

# Maximum number of slot ranges pushed down to the scan. Ranges are widened as needed to cover every slot in a batch.
_SCAN_RANGES = 128

# One row per alert. Its metrics never decrease, so taking their maximum yields the latest version.
FLOOD_ALERTS = rollup_table(
    "flood_alerts",
    columns(minute=TIME, dst_ip=TEXT),
    maxima=columns(sources=BIGINT, total_packets=BIGINT, total_bytes=BIGINT),
    day_of="minute",
)

QUEUE_READINGS = Table(
    "queue_readings",
    columns(instance_name=TEXT, ts=TIME, sample_value=DOUBLE),
    day_of="ts",
    order_by=("ts",),
)
QUEUE_EPISODES = Table(
    "queue_episodes",
    columns(
        instance_name=TEXT,
        fired_at=TIME,
        resolved_at=TIME,
        readings=BIGINT,
        peak_size=DOUBLE,
    ),
)


def stream_flood_alerts(
    flows: DataFrame,
    store: Store,
    min_sources: int = 20,
    min_packets: int = 50_000,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Upsert an alert into `FLOOD_ALERTS` for each minute in which many sources flood one destination.

    Arbitrarily late flows can raise or update an alert, so the source-destination pairs of each minute
    must be retained. They are stored in `CONTACTS`, partitioned by day, rather than in streaming state,
    which would grow with the traffic. Each batch reads only the affected targets and rewrites only the
    parts that contain a changed alert. Day partitions that can no longer receive flows can be expired.
    """
    is_flood = (F.col("sources") >= min_sources) & (
        F.col("total_packets") >= min_packets
    )

    def write_batch(batch: DataFrame, receipt: Receipt) -> None:
        with cached(CONTACTS.merge(batch)) as new_contacts, cached(
            _read_affected_targets(store, new_contacts).filter(is_flood)
        ) as floods:
            days, _, flood_count = _get_scan_bounds(floods)
            alert_parts = store.snapshot().parts(FLOOD_ALERTS, days)
            stale_parts = store.parts_matching(
                FLOOD_ALERTS, alert_parts, floods.select(*_TARGET_KEYS)
            )
            alerts = [floods] if flood_count else []
            if stale_parts:
                alerts.append(
                    store.read_parts(FLOOD_ALERTS, stale_parts).join(
                        floods, _TARGET_KEYS, "left_anti"
                    )
                )
            store.commit(
                {CONTACTS: new_contacts, FLOOD_ALERTS: alerts},
                retire=stale_parts,
                receipt=receipt,
            )

    slot = F.unix_seconds("minute") * _SLOTS_PER_MINUTE + F.pmod(
        F.hash("dst_ip"), F.lit(_SLOTS_PER_MINUTE)
    )
    contacts = (
        flows.withColumn("minute", minute_bucket("ts"))
        .withColumn("slot", slot)
        .select(*CONTACTS.schema.names)
    )
    return start_job(
        FLOOD_ALERTS.name,
        contacts,
        store,
        [CONTACTS, FLOOD_ALERTS],
        write_batch,
        flush_interval,
    )


def _read_affected_targets(store: Store, new_contacts: DataFrame) -> DataFrame:
    """Return the cumulative source count and traffic totals for each minute and destination in `new_contacts`."""
    days, slot_filter, row_count = _get_scan_bounds(new_contacts)
    existing = (
        store.read_parts(CONTACTS, store.snapshot().parts(CONTACTS, days))
        .filter(slot_filter)
        .drop("day")
    )
    existing = join_lookup_table(
        existing,
        new_contacts.select(*_TARGET_KEYS).distinct(),
        _TARGET_KEYS,
        "left_semi",
        row_count,
    )
    by_target = new_contacts.unionByName(existing).groupBy("slot", *_TARGET_KEYS)
    return by_target.agg(
        F.count_distinct("src_ip").alias("sources"), *flow_total_aggs()
    )


def _get_scan_bounds(df: DataFrame) -> tuple[set[int], Column, int]:
    """Return the day keys, a `slot` filter covering all rows, and the row count. Requires `minute` and `slot`."""
    days = F.any_value(day_key("minute"))
    min_slots = F.min("slot")
    max_slots = F.max("slot")
    counts = F.count("*")
    minute_stats = (
        df.groupBy("minute")
        .agg(days, min_slots, max_slots, counts)
        .toArrow()
        .sort_by("minute")
    )
    if not len(minute_stats):
        return set(), F.lit(False), 0
    days, min_slots, max_slots, counts = (
        column.to_numpy() for column in minute_stats.columns[1:]
    )
    widest_gaps = np.sort(
        np.argsort(min_slots[1:] - max_slots[:-1])[1 - _SCAN_RANGES :]
    )
    lower_bounds = min_slots[[0, *widest_gaps + 1]]
    upper_bounds = max_slots[[*widest_gaps, -1]]
    predicates = [
        f"slot >= {low} AND slot <= {high}"
        for low, high in zip(lower_bounds, upper_bounds)
    ]
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return set(days.tolist()), F.expr(predicates[0]), int(counts.sum())


def stream_queue_episodes(
    samples: DataFrame,
    store: Store,
    threshold: float = QUEUE_LIMIT,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Maintain one row in `QUEUE_EPISODES` per sink queue overload, from firing to resolution.

    A late reading may extend or split an episode, so the readings are stored too. Each batch
    recomputes only the episodes that were unresolved as of each sink's earliest new reading. Ongoing
    episodes are extended incrementally, without rereading their history.
    """

    def write_batch(batch: DataFrame, receipt: Receipt) -> None:
        all_high = (F.min("sample_value") > threshold).alias("all_high")
        sink_stats = batch.groupBy("instance_name").agg(
            F.min("ts").alias("since"), all_high
        )
        with cached(batch), cached(sink_stats):
            _update_episodes(store, batch, sink_stats, threshold, receipt)

    tables = [QUEUE_READINGS, QUEUE_EPISODES]
    return start_job(
        QUEUE_EPISODES.name,
        readings(samples, QUEUE_METRIC),
        store,
        tables,
        write_batch,
        flush_interval,
    )


def _update_episodes(
    store: Store,
    new_readings: DataFrame,
    sink_stats: DataFrame,
    threshold: float,
    receipt: Receipt,
) -> None:
    earliest_ts = _earliest_since(sink_stats)
    if earliest_ts is None:
        return
    sink_keys = ["instance_name"]
    resolved_at = F.col("resolved_at")
    parts = store.snapshot().parts(QUEUE_EPISODES)
    parts = store.parts_holding(
        QUEUE_EPISODES, parts, resolved_at.isNull() | (resolved_at >= earliest_ts)
    )
    episodes = lookup(store.read_parts(QUEUE_EPISODES, parts), sink_stats, sink_keys)
    is_affected = F.isnotnull("since") & (
        resolved_at.isNull() | (resolved_at >= F.col("since"))
    )
    is_ongoing = (
        resolved_at.isNull() & (F.col("fired_at") <= F.col("since")) & F.col("all_high")
    )

    starts = sink_stats.drop("all_high").union(
        episodes.filter(is_affected & ~is_ongoing).select(*sink_keys, "fired_at")
    )
    with cached(
        starts.groupBy(*sink_keys).agg(F.min("since").alias("since"))
    ) as cutoffs:
        recent = store.scan(
            QUEUE_READINGS, start=_earliest_since(cutoffs) if parts else earliest_ts
        )
        replayed = lookup(
            recent.drop("day"),
            cutoffs,
            sink_keys,
            "left_semi",
            condition=F.col("ts") >= F.col("since"),
        )
        recomputed = find_overload_episodes(
            replayed.unionByName(new_readings), threshold
        )
        output_dfs = [recomputed]
        if parts:
            # Write past episodes to a separate part so that the next batch does not need to rewrite them.
            unaffected = episodes.filter(~is_affected).select(*recomputed.columns)
            is_past = F.coalesce(resolved_at < earliest_ts, F.lit(False))
            recomputed = _merge_ongoing_episodes(
                recomputed, episodes.filter(is_ongoing), replayed
            )
            output_dfs = [
                unaffected.filter(is_past),
                unaffected.filter(~is_past).union(recomputed),
            ]
        store.commit(
            {QUEUE_READINGS: new_readings, QUEUE_EPISODES: output_dfs},
            retire=parts,
            receipt=receipt,
        )


def _merge_ongoing_episodes(
    recomputed: DataFrame, ongoing: DataFrame, replayed_readings: DataFrame
) -> DataFrame:
    """Merge each stored ongoing episode into its sink's recomputed episode without double-counting readings."""
    overlap = replayed_readings.distinct().groupBy("instance_name").count()
    previous = ongoing.join(overlap, "instance_name", "left").select(
        "instance_name", F.struct("*").alias("old")
    )
    return recomputed.join(previous, "instance_name", "left").selectExpr(
        "instance_name",
        "coalesce(old.fired_at, fired_at) AS fired_at",
        "resolved_at",
        "readings + coalesce(old.readings, 0) - coalesce(old.count, 0) AS readings",
        "greatest(old.peak_size, peak_size) AS peak_size",
    )


def _earliest_since(df: DataFrame) -> datetime | None:
    since_us = df.select(F.unix_micros(F.min("since"))).first()[0]
    return None if since_us is None else EPOCH + since_us * MICROSECOND
