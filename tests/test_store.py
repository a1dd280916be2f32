import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from netsluice.operators import rollups
from netsluice.plans import upkeep as plans
from netsluice.schemas import FLOW_FIELDS, MINUTE_TOTALS, STORED_FLOW, TEXT
from netsluice.store import upkeep
from netsluice.store.flows import (
    FLOW_TABLES,
    FLOWS,
    MINUTE_ROLLUP,
    TALKER_ROLLUP,
    append_flows,
)
from netsluice.store.tables import Store
from tests import brute_force
from tests.support import assert_same_rows, at, flow, collect_rows, read_table_rows

NOW = at("12:00:30")


def load(store, flows, receipt=None):
    return append_flows(
        store.create(*FLOW_TABLES),
        store.spark.createDataFrame(flows, STORED_FLOW),
        receipt,
    )


def get_local_path(store, part=""):
    return Path(urlparse(store.root).path) / part


def raw_rows(store):
    return store.scan(FLOWS).select(*STORED_FLOW.names)


def assert_rollups_match_flows(store, flows):
    assert_same_rows(store.merged(TALKER_ROLLUP), brute_force.talker_totals(flows))
    assert_same_rows(store.merged(MINUTE_ROLLUP), brute_force.minute_totals(flows))


def inject_concurrent_job(store, monkeypatch, concurrent_job):
    """Patch the store to run `concurrent_job` after a change is planned but before it is committed."""
    original_write = store._write
    monkeypatch.setattr(
        store,
        "_write",
        lambda table, rows: (concurrent_job(), original_write(table, rows))[1],
    )


def test_scanning_unknown_table_raises(store):
    with pytest.raises(LookupError, match="flows"):
        store.scan(FLOWS)


def test_time_range_scan_prunes_day_partitions(store):
    load(
        store,
        [
            flow(f"2026-09-{day} {time_of_day}")
            for day in (10, 11, 12)
            for time_of_day in ("00:00", "18:00")
        ],
    )
    result_df = store.scan(FLOWS, at("2026-09-11 06:00"), at("2026-09-12"))
    assert collect_rows(result_df.select("ts")) == [(at("2026-09-11 18:00"),)]
    assert all("day=20260911" in file for file in result_df.inputFiles())


def test_retention_uses_second_precision_and_preserves_newer_days_and_rollups(store):
    cutoff = NOW - timedelta(180)
    flows = [
        flow(cutoff + timedelta(seconds=offset))
        for offset in (-86_400, 0, 0.999, 1, 86_400)
    ]
    load(store, flows)
    before = store.snapshot()
    assert upkeep.expire_flows(store, NOW)
    assert_same_rows(raw_rows(store), flows[3:])
    assert before.parts(FLOWS)[-1] in store.snapshot().parts(FLOWS)
    assert all(
        store.snapshot().parts(rollup) == before.parts(rollup)
        for rollup in (TALKER_ROLLUP, MINUTE_ROLLUP)
    )
    assert not upkeep.expire_flows(store, NOW)


def test_interrupted_retention_does_not_lose_data(store, monkeypatch):
    flows = [flow(NOW - timedelta(180, seconds=offset)) for offset in (-60, 60)]
    load(store, flows)
    inject_concurrent_job(store, monkeypatch, lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        upkeep.expire_flows(store, NOW)
    assert_same_rows(raw_rows(store), flows)


def test_truncated_table_supports_reads_and_appends(store):
    load(store, [flow(size=1)])
    original_dtypes = store.scan(FLOWS).dtypes
    upkeep.truncate_flows(store)
    assert (store.scan(FLOWS).count(), store.scan(FLOWS).dtypes) == (0, original_dtypes)
    load(store, [flow(size=2)])
    assert_same_rows(raw_rows(store), [flow(size=2)])
    assert_rollups_match_flows(store, [flow(size=1), flow(size=2)])


def test_downsampling_archives_minute_totals_and_is_idempotent(store):
    flows = [flow("2026-09-01 10:00"), flow("10:00:29.999"), flow("10:00:30")]
    load(store, flows)
    assert upkeep.downsample_flows(store, at("10:00:30"))
    assert not upkeep.downsample_flows(store, at("10:00:30"))
    assert_same_rows(store.scan(upkeep.ARCHIVE), brute_force.minute_totals(flows[:2]))
    assert_same_rows(raw_rows(store), flows[2:])


def test_compaction_preserves_concurrent_appends_and_snapshot_isolation(
    spark, store, monkeypatch
):
    for size in (1, 2):
        load(store, [flow(size=size)])
    pre_compaction_df = store.scan(TALKER_ROLLUP).select("total_bytes")
    inject_concurrent_job(
        store, monkeypatch, lambda: load(Store(spark, store.root), [flow(size=4)])
    )
    assert upkeep.compact(store, TALKER_ROLLUP)
    assert_same_rows(store.scan(TALKER_ROLLUP).select("total_bytes"), [(3,), (4,)])
    assert_same_rows(pre_compaction_df, [(1,), (2,)])


def test_concurrent_appends_are_all_committed(spark, store):
    flows = [flow(size=size) for size in range(4)]
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda row: load(Store(spark, store.root), [row]), flows))
    assert_same_rows(raw_rows(store), flows)


def test_raw_compaction_rewrites_only_days_reaching_min_parts(store):
    load(store, [flow("2026-09-01"), flow("2026-09-02")])
    load(store, [flow("2026-09-02")])
    unchanged_part = store.snapshot().parts(FLOWS)[0]
    assert upkeep.compact(store, FLOWS, min_parts=2)
    parts = store.snapshot().parts(FLOWS)
    assert (len(parts), parts[0], store.scan(FLOWS).count()) == (2, unchanged_part, 3)


def test_tiered_compaction_merges_similar_sized_rollup_parts_and_skips_large_raw_parts(
    store, monkeypatch
):
    flows = [flow(size=size) for size in range(5)]
    for row in flows:
        load(store, [row])
    before = store.snapshot()
    sizes_mb = dict(
        zip(before.parts(TALKER_ROLLUP), (1, 40, 100, 5_000, 3))
    ) | dict.fromkeys(before.parts(FLOWS), 40)
    monkeypatch.setattr(store, "part_bytes", lambda part: sizes_mb[part] << 20)
    for table in (TALKER_ROLLUP, FLOWS):
        upkeep.compact_in_tiers(store, table)
    assert_same_rows(
        store.scan(TALKER_ROLLUP).select("total_bytes", "total_packets"),
        [(0 + 4, 2), (1 + 2, 2), (3, 1)],
    )
    assert store.snapshot().parts(FLOWS) == before.parts(FLOWS)


def test_minute_rollup_compaction_skips_current_day_and_is_idempotent(spark, store):
    store = Store(spark, store.root, NOW)
    yesterday = at("2026-09-29 23:59")
    today = at("00:00")
    store.commit(
        {
            MINUTE_ROLLUP: spark.createDataFrame(
                [(yesterday, 5, 1), (today, 5, 1)] * 2, MINUTE_TOTALS
            )
        }
    )
    [today_part] = store.parts_holding(
        MINUTE_ROLLUP, store.snapshot().parts(MINUTE_ROLLUP), F.col("minute") == today
    )
    assert upkeep.compact_finished_minutes(store, NOW)
    assert_same_rows(
        store.scan(MINUTE_ROLLUP), [(yesterday, 10, 2)] + [(today, 5, 1)] * 2
    )
    compacted_snapshot = store.snapshot()
    assert today_part in compacted_snapshot.parts(MINUTE_ROLLUP)
    assert (
        not upkeep.compact_finished_minutes(store, NOW)
        and store.snapshot() == compacted_snapshot
    )


def test_merge_files_preserves_rows_and_skips_current_and_already_merged_days(store):
    large_day_flows = [
        flow(at("2026-09-02") + timedelta(seconds=n), size=n**5 % 10**9)
        for n in range(9_000)
    ]
    batches = [[*large_day_flows[n::6], flow("2026-09-01"), flow()] for n in range(6)]
    for flows in batches:
        load(store, flows)
    before = store.snapshot()
    assert upkeep.merge_files(store, NOW, file_bytes=25_000)
    sizes = upkeep.file_sizes_by_day(store, store.snapshot().parts(FLOWS))
    assert len(sizes[20260901]) == 1 and 1 < len(sizes[20260902]) <= math.ceil(
        sum(sizes[20260902]) / 25_000
    )
    assert store.snapshot().parts(FLOWS, {20260930}) == before.parts(FLOWS, {20260930})
    assert store.snapshot().parts(TALKER_ROLLUP) == before.parts(TALKER_ROLLUP)
    assert_same_rows(raw_rows(store), [row for flows in batches for row in flows])
    assert not upkeep.merge_files(store, NOW, file_bytes=25_000)


def test_merge_files_keeps_task_size_bounded_as_history_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "MERGE_TASK_ROWS", 25, raising=False)
    flows = [
        flow(f"2026-09-{day:02}", size=n)
        for day in range(1, 25)
        for n in range(20 if day == 9 else 5)
    ]
    for _ in range(2):
        load(store, flows)
    assert upkeep.merge_files(store, NOW)
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
    task_stats = (
        store.scan(FLOWS)
        .select("day", task_id)
        .groupBy("task")
        .agg(F.count("*"), F.count_distinct("day"))
    )
    assert all(
        row_count <= 25 or day_count == 1
        for _, row_count, day_count in collect_rows(task_stats)
    )
    assert [
        len(sizes)
        for sizes in upkeep.file_sizes_by_day(
            store, store.snapshot().parts(FLOWS)
        ).values()
    ] == [1] * 24
    assert_same_rows(raw_rows(store), flows * 2)


def test_merge_raw_files_reports_daily_totals_and_file_counts(spark, awkward_dir):
    days = brute_force.group_by(
        read_table_rows(awkward_dir, "stored_flows"),
        lambda row: brute_force.day_of(row[0]),
    )
    report = collect_rows(plans.merge_raw_files(spark, awkward_dir))
    assert_same_rows(
        [row[:4] for row in report],
        [
            (day, len(rows), *brute_force.traffic_totals(rows))
            for day, rows in days.items()
        ],
    )
    assert all(
        after == (1 if day < 20260930 else before) and size > 0
        for day, *_, before, after, size in report
    )


def test_added_column_is_backfilled_incrementally_and_preserved_by_other_jobs(
    spark, store, monkeypatch
):
    def add_tag(flows, tag="late"):
        return flows.withColumn("tag", F.lit(tag))

    def read_tags():
        return sorted(
            collect_rows(Store(spark, store.root).scan(FLOWS).select("bytes", "tag"))
        )

    load(store, [flow("2026-09-01", size=1), flow(size=2), flow(size=2)])
    parts = store.snapshot().parts(FLOWS)
    store.add_column(FLOWS, "tag", TEXT)
    assert store.snapshot().parts(FLOWS) == parts
    with pytest.raises(ValueError, match="bytes"):
        store.add_column(FLOWS, "bytes", TEXT)
    append_flows(
        store, add_tag(spark.createDataFrame([flow(size=3)], STORED_FLOW), "early")
    )
    assert read_tags() == [(1, None), (2, None), (2, None), (3, "early")]

    monkeypatch.setattr(upkeep, "GROUP_BYTES_PER_CORE", 1)
    transforms = iter([add_tag, lambda flows: 1 / 0])
    with pytest.raises(ZeroDivisionError):
        upkeep.backfill(store, "tag", lambda flows: next(transforms)(flows))
    assert [
        upkeep.backfill(Store(spark, store.root), "tag", add_tag) for _ in range(2)
    ] == [1, 0]
    upkeep.deduplicate_stored_flows(Store(spark, store.root))
    assert read_tags() == [(1, "late"), (2, "late"), (3, "early")]


def test_upsert_is_idempotent_and_atomic(spark, store):
    load(store, [flow(size=1)])
    totals = rollups.talker_rollup(
        spark.createDataFrame([flow("09:00", size=2)], STORED_FLOW)
    )
    with pytest.raises(ArithmeticException):
        upkeep.upsert_rollup(
            store,
            TALKER_ROLLUP,
            totals.withColumn("total_bytes", F.lit(2**63 - 1)),
            "monday",
        )
    assert_rollups_match_flows(store, [flow(size=1)])
    assert upkeep.upsert_rollup(store, TALKER_ROLLUP, totals, "monday")
    assert not upkeep.upsert_rollup(store, TALKER_ROLLUP, totals, "monday")
    assert collect_rows(store.scan(upkeep.with_outcome_column(TALKER_ROLLUP))) == [
        ("10.0.0.1", 3, 2, at("10:00"), "updated")
    ]


def test_deduplication_keeps_earliest_records_and_rollup_totals_of_expired_flows(store):
    expired = [flow("2025-01-01")] * 2
    unique_flows = [flow(stored="10:00:01"), flow(protocol="tcp"), flow("2026-09-01")]
    load(
        store, expired + unique_flows + [flow(stored="10:00:01"), flow(stored="11:00")]
    )
    upkeep.expire_flows(store, NOW)
    unchanged_part = store.snapshot().parts(FLOWS)[0]
    assert collect_rows(upkeep.deduplicate_stored_flows(store)) == [
        (*flow()[: len(FLOW_FIELDS)], at("10:00:01"), 2)
    ]
    assert_same_rows(raw_rows(store), unique_flows)
    assert_rollups_match_flows(store, expired + unique_flows)
    assert unchanged_part in store.snapshot().parts(FLOWS)
    assert upkeep.deduplicate_stored_flows(store).isEmpty()


def test_stale_writer_finds_latest_version_after_old_versions_are_deleted(spark, store):
    store.create(*FLOW_TABLES)
    for _ in range(2):
        load(Store(spark, store.root), [flow()])
    for path in Store(spark, store.root).reclaimable(grace=timedelta(0)):
        Path(urlparse(path).path).unlink()
    load(store, [flow()])
    assert Store(spark, store.root).scan(FLOWS).count() == 3


def test_store_deletes_only_its_own_obsolete_parts_and_lists_others_as_reclaimable(
    spark, store
):
    load(Store(spark, store.root), [flow("2025-01-01"), flow()])
    load(store, [flow("2025-01-02")])
    other_part, live_part, own_part = store.snapshot().parts(FLOWS)
    upkeep.expire_flows(store, NOW)
    store.discard_own_retired()
    assert [
        get_local_path(store, part).exists()
        for part in (other_part, live_part, own_part)
    ] == [True, True, False]

    assert store.reclaimable() == []
    reclaimable_paths = store.reclaimable(grace=timedelta(0))
    assert f"{store.root}/{other_part}" in reclaimable_paths
    live_paths = [
        f"{store.root}/{part}"
        for parts in store.snapshot().tables.values()
        for part in parts
    ]
    assert not any(
        part.startswith(path) for path in reclaimable_paths for part in live_paths
    )
    assert not any(
        path.endswith(f"{store.snapshot().version}.json") for path in reclaimable_paths
    )
