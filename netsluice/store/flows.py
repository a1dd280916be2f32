"""The flow store: the raw table, its two rollups, the quarantine table and their ingestion jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from netsluice.functions.times import day_key
from netsluice.operators.messages import (
    TOPIC_FORMATS,
    filter_bitmaps_by_offset_range,
    validate_messages,
    lane,
    mark_seen,
    merge_bitmaps,
    build_offset_bitmaps,
)
from netsluice.operators.records import accepted, get_rejected_records, add_ingest_time
from netsluice.operators.rollups import (
    merge_minutes,
    merge_talkers,
    minute_rollup,
    talker_rollup,
)
from netsluice.operators.sketches import daily_host_sketches, merge_host_sketches
from netsluice.schemas import (
    BIGINT,
    BINARY,
    DATE,
    INT,
    MINUTE_TOTALS,
    MESSAGE_POSITION,
    STORED_FLOW,
    TALKER_TOTALS,
    TEXT,
    TIME,
    columns,
)
from netsluice.sources.scratch import cached
from netsluice.store.layout import repartition_by_day, task_load_aggs
from netsluice.store.tables import Store, Table
from netsluice.store.versions import Receipt

# Sources may share topic names and offsets, so the nullable consumer name distinguishes them.
MESSAGE_ORIGIN = columns(MESSAGE_POSITION, consumer=TEXT)

# Raw rows record their source message. The origin columns are null for rows not ingested from messages.
FLOWS = Table(
    "flows",
    columns(STORED_FLOW, MESSAGE_ORIGIN),
    day_of="ts",
    order_by=("ts", "src_ip", "dst_ip", "dst_port", "protocol"),
)
TALKER_ROLLUP = Table(
    "talker_rollup", TALKER_TOTALS, order_by=("src_ip",), merge=merge_talkers
)
MINUTE_ROLLUP = Table(
    "minute_rollup",
    MINUTE_TOTALS,
    order_by=("minute",),
    merge=merge_minutes,
    open_days_of="minute",
)
QUARANTINE = Table(
    "quarantine",
    columns(
        MESSAGE_ORIGIN,
        broker_ts=TIME,
        msg_value=BINARY,
        bad_field=TEXT,
        reject_reason=TEXT,
    ),
    day_of="broker_ts",
)

# Bitmaps of all consumed offsets. They outlive the raw rows, so a replay cannot double-count expired flows.
CONSUMED_OFFSETS = Table(
    "consumed_positions",
    columns(
        consumer=TEXT,
        topic=TEXT,
        msg_partition=INT,
        arrival_day=TIME,
        word=BIGINT,
        bits=BIGINT,
    ),
    day_of="arrival_day",
    order_by=("word",),
    merge=lambda bitmaps: merge_bitmaps(bitmaps, "consumer"),
)

FLOW_TABLES = (FLOWS, TALKER_ROLLUP, MINUTE_ROLLUP, QUARANTINE, CONSUMED_OFFSETS)

# Optional daily sketches that support distinct-host queries after the raw rows have expired.
HOST_SKETCHES = Table(
    "host_sketches",
    columns(
        flow_date=DATE,
        flow_count=BIGINT,
        source_sketch=BINARY,
        destination_sketch=BINARY,
    ),
    merge=merge_host_sketches,
)


def create_tables(spark: SparkSession, root: str) -> Store:
    """Open the flow store at `root`, creating any missing tables."""
    return Store(spark, root).create(*FLOW_TABLES)


def build_flow_appends(flows: DataFrame) -> dict[Table, DataFrame]:
    """Build the DataFrames to append to the raw table and each rollup from valid flows."""
    if "ingested_at" not in flows.columns:
        flows = add_ingest_time(flows)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in MESSAGE_ORIGIN
        if field.name not in flows.columns
    }
    return {
        FLOWS: flows.withColumns(missing_columns),
        TALKER_ROLLUP: talker_rollup(flows),
        MINUTE_ROLLUP: minute_rollup(flows),
    }


def append_flows(
    store: Store, flows: DataFrame, receipt: Receipt | None = None
) -> bool:
    """Append valid flows to the raw table and both rollups. Returns whether anything changed."""
    return not flows.isEmpty() and store.commit(
        build_flow_appends(flows), receipt=receipt
    )


def append_host_sketches(
    store: Store, flows: DataFrame, receipt: Receipt | None = None
) -> bool:
    """Append the daily sketches of `flows` to `HOST_SKETCHES`."""
    return store.commit({HOST_SKETCHES: daily_host_sketches(flows)}, receipt=receipt)


def store_messages(
    store: Store,
    validated: DataFrame,
    receipt: Receipt | None = None,
    consumer: str | None = None,
    now: datetime | None = None,
) -> int:
    """Store valid records from `validate_messages`, quarantine the rest, and return the number of new messages.

    Messages are deduplicated by topic, partition and offset across all jobs that share a `consumer` name.
    The lookup is skipped in the usual case where all offsets are above the store's high-water marks.
    Only one job at a time may consume a topic under a given consumer name.
    """
    prefix = "" if consumer is None else f"{consumer}@"
    consumer_column = {"consumer": F.lit(consumer).cast(TEXT)}
    with ExitStack() as stack:
        offset_ranges, task_loads = _collect_batch_stats(
            stack.enter_context(cached(validated))
        )
        new_marks = {prefix + row.lane: row.last for row in offset_ranges}
        committed_marks = store.snapshot().marks
        if any(
            row.first <= committed_marks.get(prefix + row.lane, row.first - 1)
            for row in offset_ranges
        ):
            validated = stack.enter_context(
                cached(_filter_unconsumed(store, validated, offset_ranges, consumer))
            )
            _, task_loads = _collect_batch_stats(validated)
        if task_loads:
            appends = {
                CONSUMED_OFFSETS: build_offset_bitmaps(validated).withColumns(
                    consumer_column
                )
            }
            if valid_loads := [load for load in task_loads if load.valid]:
                appends |= build_flow_appends(
                    add_ingest_time(accepted(validated), now).withColumns(
                        consumer_column
                    )
                )
                appends[FLOWS] = repartition_by_day(
                    appends[FLOWS], FLOWS.day_of, valid_loads
                )
            if invalid_loads := [load for load in task_loads if not load.valid]:
                appends[QUARANTINE] = repartition_by_day(
                    get_rejected_records(validated).withColumns(consumer_column),
                    QUARANTINE.day_of,
                    invalid_loads,
                )
            store.commit(appends, receipt=receipt, marks=new_marks, arranged=appends)
    return sum(load.rows for load in task_loads)


def ingest_backlog(
    store: Store,
    messages: DataFrame,
    formats: Mapping[str, str] = TOPIC_FORMATS,
    consumer: str | None = None,
) -> int:
    """Ingest a backlog in one batch, dropping consumed messages before decoding. Returns the new message count."""
    if store.snapshot().parts(CONSUMED_OFFSETS):
        offset_ranges = (
            messages.groupBy(lane().alias("lane")).agg(*_offset_range_aggs()).collect()
        )
        messages = (
            _filter_unconsumed(store, messages, offset_ranges, consumer)
            if offset_ranges
            else messages
        )
    return store_messages(
        store, validate_messages(messages, formats), consumer=consumer
    )


def reconcile(store: Store) -> DataFrame:
    """Compare the daily totals of the raw table and the per-minute rollup.

    `raw_bytes` equals `rollup_bytes` unless raw rows of that day have been expired or truncated.
    """
    snapshot = store.snapshot()
    raw_flows, minute_totals = (
        store.read_parts(table, snapshot.parts(table))
        for table in (FLOWS, MINUTE_ROLLUP)
    )
    rollup_bytes = minute_totals.select(day_key("minute").alias("day"), "total_bytes")
    grouped_by_day = raw_flows.unionByName(
        rollup_bytes, allowMissingColumns=True
    ).groupBy("day")
    return grouped_by_day.agg(
        F.count("ts").alias("flow_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("bytes").alias("raw_bytes"),
        F.sum("total_bytes").alias("rollup_bytes"),
    ).fillna(0)


def consumer_progress(store: Store) -> DataFrame:
    """Return stored and quarantined row counts, total bytes and next offset per consumer, topic and partition."""
    snapshot = store.snapshot()
    raw_flows, quarantined = (
        store.read_parts(table, snapshot.parts(table)) for table in (FLOWS, QUARANTINE)
    )
    messages = raw_flows.unionByName(quarantined, allowMissingColumns=True).filter(
        F.isnotnull("msg_offset")
    )
    return messages.groupBy("consumer", "topic", "msg_partition").agg(
        F.count("ts").alias("stored_rows"),
        F.count("reject_reason").alias("quarantined_rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


def _offset_range_aggs() -> list[Column]:
    days = F.collect_set(day_key("broker_ts")).alias("days")
    return [F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"), days]


def _collect_batch_stats(validated: DataFrame) -> tuple[list[Row], list[Row]]:
    """In one pass, collect each topic partition's offset range and days, and each task's valid and invalid load."""
    tagged = validated.withColumns(
        {
            "lane": lane(),
            "task": F.spark_partition_id(),
            "valid": F.isnull("reject_reason"),
        }
    )
    partition_ts = F.when(F.isnull("reject_reason"), F.col("parsed_ts")).otherwise(
        F.col("broker_ts")
    )
    grouped = tagged.groupingSets(
        [["lane"], ["task", "valid"]], "lane", "task", "valid"
    )
    stats = grouped.agg(*_offset_range_aggs(), *task_load_aggs(partition_ts)).collect()
    return [row for row in stats if row.task is None], [
        row for row in stats if row.task is not None
    ]


def _filter_unconsumed(
    store: Store,
    messages: DataFrame,
    offset_ranges: Sequence[Row],
    consumer: str | None,
) -> DataFrame:
    parts = store.snapshot().parts(
        CONSUMED_OFFSETS, {day for row in offset_ranges for day in row.days}
    )
    bitmaps = store.read_parts(CONSUMED_OFFSETS, parts).filter(
        F.col("consumer").eqNullSafe(consumer)
    )
    bitmaps = filter_bitmaps_by_offset_range(
        bitmaps, {row.lane: (row.first, row.last) for row in offset_ranges}
    )
    return mark_seen(messages, bitmaps).filter(~F.col("seen")).drop("seen")
