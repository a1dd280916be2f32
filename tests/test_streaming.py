"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order or restarts."""

import time
from datetime import timedelta
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from netsluice.operators.metrics import threshold_alerts
from netsluice.operators.rollups import minute_rollup
from netsluice.sources.datasets import (
    SCHEMAS,
    read_table,
    replay_in_order,
    stream_files,
)
from netsluice.store.tables import Store
from netsluice.streaming import alerts, deliveries, jobs
from netsluice.streaming.jobs import UNTIL_DRAINED
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    flow,
    collect_rows,
    read_table_rows,
)


class CrashingStore(Store):
    """A store that raises right after committing a batch, forcing Spark to replay it."""

    def commit(self, *args, **kwargs):
        super().commit(*args, **kwargs)
        raise RuntimeError("power cut")


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends input rows and runs a job until they are consumed. Each call restarts the job."""

    def run(job, table, rows, store_type=Store):
        append_parquet_file(tmp_path / "inbox", rows, SCHEMAS[table])
        stream = stream_files(spark, str(tmp_path / "inbox"), SCHEMAS[table])
        job(
            stream, store=store_type(spark, store.root), flush_interval=UNTIL_DRAINED
        ).awaitTermination()

    return run


def feed_out_of_order(feed, job, table, data_dir):
    rows = read_table_rows(data_dir, table)
    Random(2).shuffle(rows)
    feed(job, table, rows[0::3])
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(job, table, rows[1::3], CrashingStore)
    feed(job, table, rows[2::3])


def merged(table):
    return lambda store: store.merged(table)


def stored(table):
    return lambda store: store.scan(table).drop("day")


def test_flood_alert_fires_when_both_thresholds_are_met_and_updates_with_new_flows(
    feed, store, as_if_large
):
    def make_flows(host_ids, packets):
        return [
            flow(src=f"198.51.100.{host_id}", size=1, packets=packets)
            for host_id in host_ids
        ]

    feed(alerts.stream_flood_alerts, "stored_flows", make_flows(range(19), 5_000))
    assert stored(alerts.FLOOD_ALERTS)(store).isEmpty()
    feed(alerts.stream_flood_alerts, "stored_flows", make_flows([18, 19], 1))
    assert collect_rows(stored(alerts.FLOOD_ALERTS)(store)) == [
        (at("10:00"), "10.0.0.2", 20, 95_002, 21)
    ]
    feed(
        alerts.stream_flood_alerts,
        "stored_flows",
        make_flows([20], 1) + [flow("2026-12-01")],
    )
    assert collect_rows(stored(alerts.FLOOD_ALERTS)(store)) == [
        (at("10:00"), "10.0.0.2", 21, 95_003, 22)
    ]


def test_late_readings_resolve_split_and_extend_episodes(feed, store, as_if_large):
    def process_samples(queue_sizes, sink="sink"):
        samples = [
            (at(ts), "sink_queue_size", sink, "", float(size))
            for ts, size in queue_sizes.items()
        ]
        feed(alerts.stream_queue_episodes, "metric_samples", samples)
        return sorted(
            row[1:4] for row in collect_rows(store.scan(alerts.QUEUE_EPISODES))
        )

    yesterday = "2026-09-29 23:59"
    assert process_samples({yesterday: 60_000, "00:02": 60_000}) == [
        (at(yesterday), None, 2)
    ]
    assert process_samples({"00:03": 0}, sink="another") == [(at(yesterday), None, 2)]
    assert process_samples({"00:02": 60_000}) == [(at(yesterday), None, 2)]
    assert process_samples({"00:05": 0}) == [(at(yesterday), at("00:05"), 2)]
    assert process_samples({"00:00": 50_000}) == [
        (at(yesterday), at("00:00"), 1),
        (at("00:02"), at("00:05"), 1),
    ]
    assert process_samples({"00:01": 70_000}) == [
        (at(yesterday), at("00:00"), 1),
        (at("00:01"), at("00:05"), 2),
    ]


@pytest.mark.parametrize(
    ("remember", "copies"), [(timedelta(hours=1), 1), (timedelta(milliseconds=1), 2)]
)
def test_deduplication_state_expires_after_ttl_and_late_messages_are_kept(
    feed, store, remember, copies
):
    def job(messages, **kwargs):
        return deliveries.deduplicate_messages(messages, remember=remember, **kwargs)

    def process_messages(*messages):
        feed(
            job,
            "flow_messages",
            [("flows", 0, 0, at(ts), None, value) for ts, value in messages],
        )
        return sorted(
            value for *_, value in collect_rows(store.scan(deliveries.UNIQUE_MESSAGES))
        )

    assert process_messages(("10:00", b"a"), ("10:01", b"a")) == [b"a"]
    assert process_messages(("11:00", b"b")) == [b"a", b"b"]
    assert process_messages(("11:01", b"a"), ("2020-01-01", b"late")) == [
        b"a"
    ] * copies + [b"b", b"late"]


def run_batches(spark, tmp_path, job, table, batches):
    """Run a job over the batches in order and return the number of rows written per commit and the final store."""
    rows_written = []

    class CountingStore(Store):
        def commit(self, *args, **kwargs):
            before = set(tmp_path.glob("store/**/*.parquet"))
            super().commit(*args, **kwargs)
            rows_written.append(
                sum(
                    pq.read_metadata(file).num_rows
                    for file in set(tmp_path.glob("store/**/*.parquet")) - before
                )
            )

    (tmp_path / "inbox").mkdir()
    store = CountingStore(spark, str(tmp_path / "store"))
    query = job(
        stream_files(spark, str(tmp_path / "inbox"), SCHEMAS[table]),
        store=store,
        flush_interval=timedelta(0),
    )
    for rows in batches:
        append_parquet_file(tmp_path / "inbox", rows, SCHEMAS[table])
        query.processAllAvailable()
    query.stop()
    return rows_written, store


def test_flood_alert_writes_stay_bounded_as_day_partition_grows(spark, tmp_path):
    def make_flood_flows(minute, host_id):
        return [
            flow(
                at("00:00") + timedelta(minutes=minute),
                f"198.51.100.{host_id}",
                packets=50_000,
            )
        ]

    batches = [
        make_flood_flows(minute, 1) + make_flood_flows(minute // 2, 2 + minute % 2)
        for minute in range(30)
    ]
    rows_written, store = run_batches(
        spark,
        tmp_path,
        partial(alerts.stream_flood_alerts, min_sources=1),
        "stored_flows",
        batches,
    )
    assert max(rows_written[15:]) <= max(rows_written[:15]) <= 6
    assert (
        sorted(row.sources for row in store.scan(alerts.FLOOD_ALERTS).collect())
        == [1] * 15 + [3] * 15
    )


def test_flood_alerts_push_down_filter_on_affected_targets(spark, store, capsys):
    contacts = spark.range(1_000).selectExpr(
        "id AS slot", "timestamp_seconds(id * 60) AS minute"
    )
    store.commit(
        {
            alerts.CONTACTS: contacts.selectExpr(
                "*", "'a' dst_ip", "'b' src_ip", "1L bytes", "1L packets"
            )
        }
    )
    _, range_filter, _ = alerts._get_scan_bounds(
        contacts.filter("slot % 10 = 0 OR slot >= 900")
    )
    affected_df = store.scan(alerts.CONTACTS).filter(range_filter)
    affected_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(slot,10),LessThanOrEqual(slot,10))"
        in capsys.readouterr().out
    )
    assert affected_df.count() == 190


def test_open_episode_does_not_rescan_or_rewrite_history(spark, tmp_path, monkeypatch):
    scan_starts, scan = [], Store.scan
    monkeypatch.setattr(
        Store,
        "scan",
        lambda *args, start=None: scan_starts.append(start) or scan(*args, start),
    )

    def make_sample(seconds, sink, size):
        return (
            at("00:10") + timedelta(seconds=seconds),
            "sink_queue_size",
            sink,
            "",
            float(size),
        )

    batches = [
        [
            make_sample(offset, "stuck", 60_000),
            make_sample(offset, "busy", 60_000),
            make_sample(offset + 10, "busy", 0),
            make_sample(offset - 70, "busy", 0),
        ]
        for offset in range(0, 600, 60)
    ]
    rows_written, store = run_batches(
        spark, tmp_path, alerts.stream_queue_episodes, "metric_samples", batches
    )
    assert max(rows_written[5:]) <= max(rows_written[:5])
    assert scan_starts[-1] == min(row[0] for row in batches[-1])
    episodes = store.scan(alerts.QUEUE_EPISODES).select("instance_name", "readings")
    assert_same_rows(episodes, [("stuck", 10)] + [("busy", 1)] * 10)


def test_drain_and_stop_raises_on_timeout(spark, store, tmp_path):
    append_parquet_file(tmp_path / "inbox", [flow()], SCHEMAS["stored_flows"])
    flows = stream_files(spark, str(tmp_path / "inbox"), SCHEMAS["stored_flows"])
    query = jobs.start_job(
        "slow", flows, store, [], lambda batch, receipt: time.sleep(3)
    )
    with pytest.raises(TimeoutError, match="input left"):
        jobs.drain_and_stop(query, patience=timedelta(seconds=1))
    assert not query.isActive


def test_threshold_alerts_support_streaming_input(feed, store):
    def job(samples, **kwargs):
        return jobs.stream_into(
            threshold_alerts(samples), table=alerts.QUEUE_READINGS, **kwargs
        )

    sizes = [50_000.0, 50_001.0, float("nan"), float("inf"), None]
    feed(
        job,
        "metric_samples",
        [
            (at("10:00"), "sink_queue_size", f"sink-{n}", "", size)
            for n, size in enumerate(sizes)
        ],
    )
    assert collect_rows(stored(alerts.QUEUE_READINGS)(store)) == [
        ("sink-1", at("10:00"), 50_001.0)
    ]


def test_replay_delivers_every_row_exactly_once_in_order(spark, awkward_dir, tmp_path):
    flows = read_table(spark, awkward_dir, "stored_flows")
    input_dir = str(tmp_path / "inbox")
    expected = sorted(collect_rows(flows.select("ingested_at")))
    row_counts = []
    for _ in replay_in_order(flows, "ingested_at", input_dir, deliveries=3):
        delivered = sorted(
            collect_rows(spark.read.parquet(input_dir).select("ingested_at"))
        )
        assert delivered == expected[: len(delivered)]
        row_counts.append(len(delivered))
    assert 0 < row_counts[0] < row_counts[-1] == len(expected)
