from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from netsluice.plans import ingest as plans
from netsluice.schemas import FLOW_FIELDS, MESSAGE, MESSAGE_POSITION
from netsluice.sources.brokers import FolderBroker
from netsluice.store import upkeep
from netsluice.store.flows import (
    CONSUMED_OFFSETS,
    FLOW_TABLES,
    FLOWS,
    MINUTE_ROLLUP,
    QUARANTINE,
    TALKER_ROLLUP,
    consumer_progress,
    ingest_backlog,
)
from netsluice.store.tables import Store
from netsluice.streaming.ingest import stream_ingest
from netsluice.streaming.jobs import UNTIL_DRAINED, drain_and_stop
from tests import brute_force
from tests.brute_force import day_of, group_by, traffic_totals
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    collect_rows,
    read_table_rows,
)


def read_avro_messages(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "flow_messages")
        if row[0] == "flows-avro"
    ]


def decode_flows(messages):
    return [
        decoded
        for row in messages
        if (decoded := brute_force.decode_flow_message(row[0], row[-1]))
    ]


def assert_store_matches_messages(store, messages):
    valid_rows = [
        (*decoded, *row[:3]) for row in messages for decoded in decode_flows([row])
    ]
    assert_same_rows(
        store.scan(FLOWS).select(*FLOW_FIELDS, *MESSAGE_POSITION.names), valid_rows
    )
    assert_same_rows(store.merged(TALKER_ROLLUP), brute_force.talker_totals(valid_rows))
    assert_same_rows(store.merged(MINUTE_ROLLUP), brute_force.minute_totals(valid_rows))
    quarantined_df = (
        store.scan(QUARANTINE)
        .filter("reject_reason != ''")
        .select(*MESSAGE_POSITION.names, "msg_value")
    )
    assert_same_rows(
        quarantined_df,
        [(*row[:3], row[-1]) for row in messages if not decode_flows([row])],
    )


@pytest.fixture
def broker(spark, tmp_path):
    (tmp_path / "broker").mkdir()
    return FolderBroker(spark, str(tmp_path / "broker"))


def test_stream_stores_every_valid_record(spark, data_dir):
    stored = collect_rows(plans.ingest_flow_stream(spark, data_dir))
    expected = [
        (*row, day_of(row[0])) for row in decode_flows(read_avro_messages(data_dir))
    ]
    assert_same_rows([(*row[:8], row[9]) for row in stored], expected)
    assert all(row[8].microsecond % 1000 == 0 for row in stored)


def expected_table_totals(messages):
    flows = decode_flows(messages)
    return [
        ("raw", len(flows), *traffic_totals(flows)),
        (
            "talker_rollup",
            len(brute_force.talker_totals(flows)),
            *traffic_totals(flows),
        ),
        (
            "minute_rollup",
            len(brute_force.minute_totals(flows)),
            *traffic_totals(flows),
        ),
        ("quarantine", len(messages) - len(flows), None, None),
    ]


def test_restart_after_simulated_crash_ingests_exactly_once(spark, data_dir):
    assert_same_rows(
        plans.ingest_restart_resume(spark, data_dir),
        expected_table_totals(read_avro_messages(data_dir)),
    )


def test_table_totals_after_stream_catch_up_and_resume(spark, awkward_dir):
    messages = read_avro_messages(awkward_dir)
    streamed = [row for row in messages if row[3] < at("10:30")]
    runs = [
        streamed,
        streamed + [row for row in messages if at("11:00") <= row[3] < at("11:30")],
        messages,
    ]
    expected = [
        (run_number, *totals)
        for run_number, stored in enumerate(runs, 1)
        for totals in expected_table_totals(stored)
    ]
    assert_same_rows(plans.resume_after_backlog(spark, awkward_dir), expected)


def test_live_reports_include_all_stored_flows(spark, awkward_dir):
    flows = read_table_rows(awkward_dir, "stored_flows") + [
        (*row, at("12:00:30")) for row in decode_flows(read_avro_messages(awkward_dir))
    ]
    reports = group_by(
        collect_rows(plans.live_store_reports(spark, awkward_dir)), lambda row: row[0]
    )

    def latency_heatmap_key(row):
        band = sum(
            timedelta(milliseconds=ms) <= row[8] - row[0]
            for ms in (0, 100, 500, 2_000, 5_000, 60_000, 3_600_000)
        )
        return row[8].replace(minute=0, second=0, microsecond=0), band

    totals_by_minute = {
        key: (len(rows), *traffic_totals(rows))
        for key, rows in group_by(
            flows, lambda row: row[0].replace(second=0, microsecond=0)
        ).items()
    }
    expected_rates = [
        ("rates", key, None, None, None, n, size, size * 8 / 60, packets / 60)
        for key, (n, size, packets) in totals_by_minute.items()
    ]
    expected_delays = [
        ("delay", *key, None, None, len(rows), traffic_totals(rows)[0], None, None)
        for key, rows in group_by(flows, latency_heatmap_key).items()
    ]
    assert_same_rows(reports["rates"], expected_rates)
    assert_same_rows(reports["delay"], expected_delays)
    assert [sum(row[column] for row in reports["geo"]) for column in (5, 6)] == [
        len(flows),
        traffic_totals(flows)[0],
    ]


def test_named_consumers_track_offsets_independently(data_root, broker, store):
    messages = read_avro_messages(data_root / "sf0.001")
    append_parquet_file(broker.path, messages[:100], MESSAGE)
    stream_ingest(
        broker, store, flush_interval=UNTIL_DRAINED, consumer="east"
    ).awaitTermination()
    append_parquet_file(broker.path, messages[100:], MESSAGE)
    queries = [
        stream_ingest(broker, store, flush_interval=UNTIL_DRAINED, consumer=name)
        for name in ("east", "west")
    ]
    for query in queries:
        query.awaitTermination()
    upkeep.compact(store, CONSUMED_OFFSETS)
    assert ingest_backlog(store, broker.read(["flows-avro"]), consumer="west") == 0
    assert_store_matches_messages(store, messages * 2)
    progress = group_by(collect_rows(consumer_progress(store)), lambda row: row[0])
    assert sorted(row[1:] for row in progress["east"]) == sorted(
        row[1:] for row in progress["west"]
    )
    with pytest.raises(ValueError, match="name"):
        stream_ingest(broker, store, consumer="../east")


def test_micro_batch_spark_job_count_is_bounded(spark, awkward_dir, broker, store):
    append_parquet_file(broker.path, read_avro_messages(awkward_dir), MESSAGE)
    query = stream_ingest(broker, store, flush_interval=UNTIL_DRAINED)
    query.awaitTermination()
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 12
    )


def test_backlog_is_appended_to_history_exactly_once(spark, awkward_dir):
    history = read_table_rows(awkward_dir, "stored_flows")
    backlog = decode_flows(
        row
        for row in read_table_rows(awkward_dir, "flow_messages")
        if row[0] != "other"
    )
    before, after = (
        group_by(rows, lambda row: day_of(row[0]))
        for rows in (history, history + backlog)
    )
    expected = [
        (day, len(before[day]), len(rows) - len(before[day]), *traffic_totals(rows))
        for day, rows in after.items()
    ]
    assert_same_rows(plans.ingest_backlog_batch(spark, awkward_dir), expected)


def test_replay_report(spark, data_dir):
    expected = []
    for partition, messages in group_by(
        read_avro_messages(data_dir), lambda row: row[1]
    ).items():
        flows = decode_flows(messages)
        replayed = sum(at("11:00") <= row[3] < at("11:30") for row in messages)
        next_offset = max(row[2] for row in messages) + 1
        expected.append(
            (
                partition,
                len(flows),
                len(messages) - len(flows),
                traffic_totals(flows)[0],
                replayed,
                next_offset,
            )
        )
    assert_same_rows(plans.replay_after_offset_reset(spark, data_dir), expected)


def test_recovers_from_crash_between_table_writes_or_after_commit(
    spark, awkward_dir, broker, store, monkeypatch
):
    def crash(*_):
        raise RuntimeError("power cut")

    messages = read_avro_messages(awkward_dir)
    append_parquet_file(broker.path, messages[:100], MESSAGE)
    original_write = store._write
    monkeypatch.setattr(
        store,
        "_write",
        lambda table, df: (
            crash() if table is MINUTE_ROLLUP else original_write(table, df)
        ),
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    assert_store_matches_messages(store, [])

    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_ingest(
            broker,
            Store(spark, store.root),
            flush_interval=UNTIL_DRAINED,
            on_stored=crash,
        ).awaitTermination()
    append_parquet_file(broker.path, messages[100:], MESSAGE)
    batch_sizes = []
    stream_ingest(
        broker,
        Store(spark, store.root),
        flush_interval=UNTIL_DRAINED,
        on_stored=batch_sizes.append,
    ).awaitTermination()
    assert batch_sizes == [len(messages) - 100]
    assert_store_matches_messages(store, messages)


def test_graceful_shutdown_flushes_pending_messages(awkward_dir, broker, store):
    messages = read_avro_messages(awkward_dir)
    query = stream_ingest(broker, store, flush_interval=timedelta(milliseconds=200))
    append_parquet_file(broker.path, messages, MESSAGE)
    drain_and_stop(query)
    assert not query.isActive
    assert_store_matches_messages(store, messages)


def test_stream_resumed_after_batch_catch_up_writes_no_duplicates(
    awkward_dir, broker, store
):
    messages = read_avro_messages(awkward_dir)
    append_parquet_file(broker.path, messages[:50], MESSAGE)
    stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    append_parquet_file(broker.path, messages[50:200], MESSAGE)
    assert ingest_backlog(store, broker.read(["flows-avro"])) == 150
    append_parquet_file(broker.path, messages[200:], MESSAGE)
    stream_ingest(broker, store, flush_interval=UNTIL_DRAINED).awaitTermination()
    assert_store_matches_messages(store, messages)


def test_replay_fills_offset_gaps_and_offsets_persist_after_truncate(
    awkward_dir, broker, store
):
    messages = read_avro_messages(awkward_dir)
    append_parquet_file(broker.path, messages[::2], MESSAGE)
    ingest_backlog(store.create(*FLOW_TABLES), broker.read(["flows-avro"]))
    append_parquet_file(broker.path, messages[1::2], MESSAGE)
    stream_ingest(
        broker, store, flush_interval=UNTIL_DRAINED, rewind_to=at("2026-01-01")
    ).awaitTermination()
    assert_store_matches_messages(store, messages)

    upkeep.truncate_flows(store)
    version = store.snapshot().version
    assert ingest_backlog(store, broker.read(["flows-avro"])) == 0
    assert store.snapshot().version == version
