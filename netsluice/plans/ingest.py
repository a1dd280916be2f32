"""Ingestion from end to end, and rehearsals of the ways to recover it."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.operators.geo import geo_traffic
from netsluice.operators.messages import AVRO_TOPIC, TOPIC_FORMATS, mark_seen
from netsluice.operators.rollups import flow_total_aggs, top_talkers_panel
from netsluice.operators.traffic import bucket_traffic, ingest_latency_heatmap
from netsluice.plans.common import (
    AS_OF,
    open_dataset_broker,
    create_scratch_store,
    read_flows,
)
from netsluice.plans.records import VALIDATED_RECORDS
from netsluice.publishing import publish_flows
from netsluice.schemas import STORED_FLOW
from netsluice.sources.brokers import FolderBroker
from netsluice.sources.datasets import read_table, replay_in_order
from netsluice.sources.scratch import new_output_path
from netsluice.store.flows import (
    CONSUMED_OFFSETS,
    FLOW_TABLES,
    FLOWS,
    MINUTE_ROLLUP,
    QUARANTINE,
    TALKER_ROLLUP,
    append_flows,
    ingest_backlog,
)
from netsluice.store.tables import Store
from netsluice.streaming.ingest import stream_ingest
from netsluice.streaming.jobs import UNTIL_DRAINED


def ingest_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the Avro topic into a new store, and return its raw table."""
    store = create_scratch_store(spark)
    stream_ingest(
        open_dataset_broker(spark, data_dir), store, flush_interval=UNTIL_DRAINED
    ).awaitTermination()
    return store.scan(FLOWS).select(*STORED_FLOW.names, "day")


class RehearsedCrash(Exception):
    """Stops ingestion on purpose at its worst moment."""


def ingest_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse a crash between storing a batch and recording it, restart, and total every table."""
    store = create_scratch_store(spark)
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    arrivals = replay_in_order(
        open_dataset_broker(spark, data_dir).read([AVRO_TOPIC]),
        "broker_ts",
        broker.path,
        2,
    )
    next(arrivals)

    def crash_with_messages_unread(_: int) -> None:
        list(arrivals)
        raise RehearsedCrash

    first_run = stream_ingest(
        broker,
        store,
        flush_interval=UNTIL_DRAINED,
        on_stored=crash_with_messages_unread,
    )
    try:
        first_run.awaitTermination()
    except StreamingQueryException as failure:
        if RehearsedCrash.__name__ not in str(failure):
            raise
    # The first restart meets the stored batch again and finishes the topic; the second finds nothing to do.
    for _ in range(2):
        stream_ingest(
            broker, Store(spark, store.root), flush_interval=UNTIL_DRAINED
        ).awaitTermination()
    return _table_totals(store)


def _table_totals(store: Store) -> DataFrame:
    counters = ("total_bytes", "total_packets")
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counters]
    tables = {
        "raw": (store.scan(FLOWS).select("bytes", "packets").toDF(*counters), totals),
        "talker_rollup": (store.merged(TALKER_ROLLUP), totals),
        "minute_rollup": (store.merged(MINUTE_ROLLUP), totals),
        "quarantine": (
            store.scan(QUARANTINE),
            [F.lit(None).alias(name) for name in counters],
        ),
    }
    summaries = [
        rows.select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *measures
        )
        for name, (rows, measures) in tables.items()
    ]
    return reduce(DataFrame.union, summaries)


def ingest_backlog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both topics to a store that holds the flow history, do so once more, and total each day."""
    store = create_scratch_store(spark).create(*FLOW_TABLES)
    append_flows(store, read_flows(spark, data_dir))
    backlog = open_dataset_broker(spark, data_dir).read(list(TOPIC_FORMATS))
    ingest_backlog(store, backlog)
    ingest_backlog(store, backlog)
    from_message = F.isnotnull("msg_offset")
    days = store.scan(FLOWS).groupBy("day")
    return days.agg(
        F.count_if(~from_message).alias("rows_before"),
        F.count_if(from_message).alias("rows_added"),
        *flow_total_aggs(),
    )


def replay_after_offset_reset(
    spark: SparkSession,
    data_dir: str,
    lost_at: datetime = datetime(2026, 9, 30, 11, 30, tzinfo=UTC),
    rewind_to: datetime = datetime(2026, 9, 30, 11, 0, tzinfo=UTC),
) -> DataFrame:
    """Ingest up to `lost_at`, take over from `rewind_to` without that run's position, and report per partition."""
    store = create_scratch_store(spark).create(*FLOW_TABLES)
    broker = open_dataset_broker(spark, data_dir)
    ingest_backlog(
        store,
        broker.read([AVRO_TOPIC]).filter(F.col("broker_ts") < lost_at),
        {AVRO_TOPIC: "avro"},
    )
    read_twice = mark_seen(
        broker.read([AVRO_TOPIC], since=rewind_to), store.scan(CONSUMED_OFFSETS)
    ).filter("seen")
    stream_ingest(
        broker, store, flush_interval=UNTIL_DRAINED, rewind_to=rewind_to
    ).awaitTermination()

    no_bytes = F.lit(0).cast("long").alias("bytes")
    messages = (
        store.scan(FLOWS)
        .select("msg_partition", "msg_offset", "bytes", F.lit("stored").alias("fate"))
        .union(
            store.scan(QUARANTINE).select(
                "msg_partition", "msg_offset", no_bytes, F.lit("quarantined")
            )
        )
        .union(
            read_twice.select(
                "msg_partition", "msg_offset", no_bytes, F.lit("replayed")
            )
        )
    )
    return messages.groupBy("msg_partition").agg(
        F.count_if(F.col("fate") == "stored").alias("stored_rows"),
        F.count_if(F.col("fate") == "quarantined").alias("quarantined_rows"),
        F.sum("bytes").alias("total_bytes"),
        F.count_if(F.col("fate") == "replayed").alias("replayed"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


def resume_after_backlog(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2026, 9, 30, 10, 30, tzinfo=UTC),
    batch_start: datetime = datetime(2026, 9, 30, 11, 0, tzinfo=UTC),
    batch_end: datetime = datetime(2026, 9, 30, 11, 30, tzinfo=UTC),
) -> DataFrame:
    """Stop the stream, catch up on part of its backlog in a batch, resume it, and total every table after each run."""
    store = create_scratch_store(spark)
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    topic = open_dataset_broker(spark, data_dir).read([AVRO_TOPIC])
    arrival = F.col("broker_ts")
    topic.filter(arrival < stopped_at).write.parquet(broker.path)
    stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    totals = [_table_totals(store)]

    topic.filter(arrival >= stopped_at).write.mode("append").parquet(broker.path)
    urgent = broker.read([AVRO_TOPIC], since=batch_start).filter(arrival < batch_end)
    ingest_backlog(store, urgent, {AVRO_TOPIC: "avro"})
    totals.append(_table_totals(store))

    stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    totals.append(_table_totals(store))
    numbered = (
        rows.select(F.lit(run).alias("run_number"), "*")
        for run, rows in enumerate(totals, 1)
    )
    return reduce(DataFrame.union, numbered)


def live_store_reports(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream the Avro topic into a store of the flow history, and report rates, delays and places from that store."""
    store = create_scratch_store(spark, now).create(*FLOW_TABLES)
    append_flows(store, read_flows(spark, data_dir))
    stream_ingest(
        open_dataset_broker(spark, data_dir),
        store,
        flush_interval=UNTIL_DRAINED,
        now=now,
    ).awaitTermination()
    flows = store.scan(FLOWS)
    total_bytes = F.sum("bytes").alias("total_bytes")
    reports = {
        "rates": bucket_traffic(flows, [60]),
        "delay": ingest_latency_heatmap(
            flows, measures=[total_bytes]
        ).withColumnRenamed("hour_start", "bucket_start"),
        "geo": geo_traffic(flows, read_table(spark, data_dir, "geo_ranges")),
    }
    named = (rows.withColumn("report", F.lit(name)) for name, rows in reports.items())
    return reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), named
    ).select(
        "report",
        "bucket_start",
        "band",
        "lat_cell",
        "lon_cell",
        "flow_count",
        "total_bytes",
        "bps",
        "pps",
    )


def end_to_end_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collected records, ingest the messages, and answer the dashboard's table from the stored rollup."""
    store = create_scratch_store(spark)
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    publish_flows(read_table(spark, data_dir, "agent_records"), broker, aside=store)
    stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    return top_talkers_panel(store.scan(TALKER_ROLLUP))


END_TO_END_TOP_TALKERS_SQL = f"""
SELECT src_ip, sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets, max(parsed_ts) AS last_seen
FROM ({VALIDATED_RECORDS}) WHERE bad_field IS NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
