"""Table maintenance: retention, compaction, upserts, backfills and deduplication.

Each job commits once, or once per batch of whole days. An interrupted run therefore leaves no partial
commits, readers see either the old or the new state, and concurrent appends are preserved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.functions.times import (
    DAY,
    SECOND,
    as_utc,
    day_key,
    day_number,
    day_start,
    time_cutoff,
)
from netsluice.operators.rollups import merge_minutes, minute_rollup, talker_rollup
from netsluice.operators.skew import join_lookup_table, broadcast_daily
from netsluice.schemas import FLOW_FIELDS, MINUTE_TOTALS, TEXT, columns
from netsluice.sources.scratch import ScratchSpace, materialize
from netsluice.store.flows import FLOWS, MINUTE_ROLLUP, TALKER_ROLLUP
from netsluice.store.tables import Store, Table, distinct_days
from netsluice.store.versions import Receipt, part_day

FILE_BYTES = 64 * 2**20

# Row limit for packing several single-file days into one task, which sorts them together.
MERGE_TASK_ROWS = 1_000_000

# Size limit of the lowest compaction tier. Each subsequent tier holds parts four times as large.
SMALL_PART_BYTES = 32 * 2**20

# Jobs that rewrite the raw table commit in batches of about this many stored bytes per core.
GROUP_BYTES_PER_CORE = 256 * 2**20

RETENTION_DAYS = 180

# Per-minute totals that replace the raw rows removed by `downsample_flows`.
ARCHIVE = Table(
    "minute_archive", MINUTE_TOTALS, order_by=("minute",), merge=merge_minutes
)


def expire(
    store: Store, table: Table, retention: timedelta, now: datetime | None = None
) -> bool:
    """Delete rows whose timestamp, truncated to seconds, is at least `retention` before `now`.

    Expired days are dropped without being read, and only the cutoff day is rewritten. Returns whether
    anything was deleted.
    """
    parts, retained = _plan_delete_before(
        store, table, time_cutoff(now, retention) + SECOND
    )
    return bool(parts) and store.commit(retained, retire=parts)


def expire_flows(
    store: Store, now: datetime | None = None, days: int = RETENTION_DAYS
) -> bool:
    """Apply retention to the raw table by event time. The rollups keep the full history."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    return expire(store, FLOWS, days * DAY, now)


def downsample_flows(store: Store, before: datetime) -> bool:
    """Replace raw rows older than `before` with their per-minute totals in `ARCHIVE`."""
    parts, retained = _plan_delete_before(store.create(ARCHIVE), FLOWS, as_utc(before))
    if not parts:
        return False
    expired_flows = store.read_parts(FLOWS, parts).filter(F.col("ts") < as_utc(before))
    return store.commit(
        {ARCHIVE: minute_rollup(expired_flows), **retained}, retire=parts
    )


def _plan_delete_before(
    store: Store, table: Table, cutoff: datetime
) -> tuple[list[str], dict[Table, DataFrame]]:
    """Return the parts containing rows before `cutoff`, and the rows in those parts that must be retained."""
    parts = store.snapshot().parts(table)
    cutoff_day = day_number(cutoff)
    is_expired = F.col(table.day_of) < cutoff
    boundary_parts = store.parts_holding(
        table, [part for part in parts if part_day(part) == cutoff_day], is_expired
    )
    retained = (
        {table: store.read_parts(table, boundary_parts).filter(~is_expired)}
        if boundary_parts
        else {}
    )
    return [
        part for part in parts if part_day(part) < cutoff_day
    ] + boundary_parts, retained


def truncate_flows(store: Store) -> None:
    """Truncate the raw table. It still supports reads and appends, and the rollups keep their totals."""
    store.commit({}, retire=store.snapshot().parts(FLOWS))


def compact(store: Store, table: Table, min_parts: int = 1) -> bool:
    """Compact each day partition (or unpartitioned table) with at least `min_parts` parts into a single part.

    This replaces the small files from streaming writes, and merges a rollup into one row per key.
    """
    return _compact_parts(
        store,
        table,
        [
            part
            for parts in _group_parts_by_day(store, table)
            if len(parts) >= min_parts
            for part in parts
        ],
    )


def compact_in_tiers(store: Store, table: Table) -> None:
    """Run size-tiered compaction: merge small parts and, for rollups, larger parts of similar size.

    A row is rewritten once per tier, so frequent runs stay cheap while a rollup of any size keeps few parts.
    """
    parts_by_tier = defaultdict(list)
    for parts in _group_parts_by_day(store, table):
        if len(parts) > 1:
            for tier, tier_parts in _group_parts(
                parts, lambda part: _size_tier(store.part_bytes(part))
            ).items():
                if len(tier_parts) > 1 and (tier == 0 or table.merge):
                    parts_by_tier[tier] += tier_parts
    for parts in parts_by_tier.values():
        _compact_parts(store, table, parts)


def _size_tier(size: int) -> int:
    return ((size // SMALL_PART_BYTES).bit_length() + 1) // 2


def _group_parts(parts: Iterable[str], key: Callable[[str], Hashable]) -> dict:
    groups = defaultdict(list)
    for part in parts:
        groups[key(part)].append(part)
    return groups


def _group_parts_by_day(store: Store, table: Table) -> Iterable[list[str]]:
    parts = store.snapshot().parts(table)
    return (
        _group_parts(parts, part_day).values()
        if table.day_of or table.open_days_of
        else [parts]
    )


def _compact_parts(store: Store, table: Table, parts: list[str]) -> bool:
    df = store.read_parts(table, parts)
    return bool(parts) and store.commit(
        {table: table.merge(df) if table.merge else df}, retire=parts
    )


def compact_finished_minutes(store: Store, now: datetime | None = None) -> bool:
    """Compact the completed days of the per-minute rollup, unless they are already compacted.

    The current and later days are written to separate parts, which are left untouched. A part can mix completed
    and open days only if `now` is earlier than its write time; its open-day rows are then copied unchanged.
    """
    is_complete = F.col("minute") < day_start(now)
    parts = store.parts_holding(
        MINUTE_ROLLUP, store.snapshot().parts(MINUTE_ROLLUP), is_complete
    )
    df = store.read_parts(MINUTE_ROLLUP, parts)
    if (
        len(parts) < 2
        and df.filter(is_complete)
        .groupBy("minute")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return False
    return store.commit(
        {
            MINUTE_ROLLUP: merge_minutes(df.filter(is_complete)).union(
                df.filter(~is_complete)
            )
        },
        parts,
    )


def file_sizes_by_day(store: Store, parts: Iterable[str]) -> dict[int, list[int]]:
    """Return the size of each data file in `parts`, grouped by day."""
    parts_by_day = _group_parts(parts, part_day)
    return {
        day: [size for part in day_parts for size in store.file_sizes(part)]
        for day, day_parts in parts_by_day.items()
    }


def merge_files(store: Store, before: datetime, file_bytes: int = FILE_BYTES) -> bool:
    """Compact raw day partitions that have more files than needed at a target size of `file_bytes`.

    Only days earlier than the day of `before` are rewritten, and no rows change. Merged files compress
    better, so a high-volume day may need even fewer files afterwards and is then compacted again.
    """
    if file_bytes < 1:
        raise ValueError(f"the file size must be positive, not {file_bytes}")
    changed = False
    while True:
        parts = [
            part
            for part in store.snapshot().parts(FLOWS)
            if part_day(part) < day_number(before)
        ]
        sizes_by_day, parts_by_day = file_sizes_by_day(store, parts), _group_parts(
            parts, part_day
        )
        target_file_counts = {
            day: math.ceil(sum(sizes) / file_bytes)
            for day, sizes in sizes_by_day.items()
        }
        days_to_compact = {
            day: num_files
            for day, num_files in target_file_counts.items()
            if num_files < len(sizes_by_day[day])
        }
        if not days_to_compact:
            return changed
        small_day_parts = [
            part
            for day, num_files in days_to_compact.items()
            if num_files == 1
            for part in parts_by_day[day]
        ]
        output_dfs = (
            [_repartition_whole_days(store.read_parts(FLOWS, small_day_parts))]
            if small_day_parts
            else []
        )
        for day, num_files in days_to_compact.items():
            if num_files > 1:
                df = store.read_parts(FLOWS, parts_by_day[day]).withColumn(
                    "_origin", F.spark_partition_id()
                )
                output_dfs.append(
                    df.repartitionByRange(num_files, *FLOWS.order_by, "_origin")
                )
        changed = store.commit(
            {FLOWS: output_dfs},
            [part for day in days_to_compact for part in parts_by_day[day]],
            arranged=[FLOWS],
        )


def _repartition_whole_days(flows: DataFrame) -> DataFrame:
    """Bin-pack whole days into tasks by row count, since size on disk is a poor estimate of sort memory."""
    row_counts = dict(sorted(flows.groupBy("day").count().collect()))
    target_rows = min(
        MERGE_TASK_ROWS,
        sum(row_counts.values()) / flows.sparkSession.sparkContext.defaultParallelism,
    )
    task_ids, task_id, task_rows = [], 0, 0
    for row_count in row_counts.values():
        if task_rows and task_rows + row_count > target_rows:
            task_id, task_rows = task_id + 1, 0
        task_ids.append(task_id)
        task_rows += row_count
    assignments = flows.sparkSession.createDataFrame(
        pa.table({"day": list(row_counts), "_task": task_ids}), "day int, _task int"
    )
    return (
        flows.join(broadcast_daily(assignments), "day")
        .repartitionById(task_id + 1, "_task")
        .drop("_task")
    )


def backfill(
    store: Store, column: str, fill_column: Callable[[DataFrame], DataFrame]
) -> int:
    """Backfill nulls in a column added to the raw table, and return the number of parts rewritten.

    `fill_column` receives flows without the column and must add it with non-null values. Each batch of days
    is committed separately and only parts with nulls are processed, so an interrupted run can resume.
    """
    parts = store.parts_holding(FLOWS, store.snapshot().parts(FLOWS), F.isnull(column))
    for batch in _batch_parts_by_day(store, parts):
        df = fill_column(
            store.read_parts(FLOWS, batch).withColumnRenamed(column, "_stored")
        )
        store.commit(
            {FLOWS: df.withColumn(column, F.coalesce("_stored", column))}, retire=batch
        )
    return len(parts)


def _batch_parts_by_day(store: Store, parts: Iterable[str]) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for _, day_parts in sorted(_group_parts(parts, part_day).items()):
        batch = batch + day_parts
        batch_bytes = batch_bytes + sum(map(store.part_bytes, day_parts))
        if (
            batch_bytes
            >= GROUP_BYTES_PER_CORE * store.spark.sparkContext.defaultParallelism
        ):
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def with_outcome_column(rollup: Table) -> Table:
    """Return the rollup's table definition extended with the `outcome` column written by `upsert_rollup`."""
    return replace(rollup, schema=columns(rollup.schema, outcome=TEXT))


def upsert_rollup(store: Store, rollup: Table, totals: DataFrame, load_id: str) -> bool:
    """Upsert a load's totals into `TALKER_ROLLUP` or `MINUTE_ROLLUP`, leaving one row per key.

    Each row is marked inserted, updated or unchanged. Each `load_id` is applied at most once.
    """
    parts = store.snapshot().parts(rollup)
    existing = store.read_parts(rollup, parts).withColumn("loaded", F.lit(False))
    outcome = (
        F.when(F.bool_and("loaded"), "inserted")
        .when(F.bool_or("loaded"), "updated")
        .otherwise("unchanged")
    )
    merged = rollup.merge(
        existing.unionByName(totals.withColumn("loaded", F.lit(True))),
        outcome.alias("outcome"),
    )
    return store.commit(
        {with_outcome_column(rollup): merged},
        retire=parts,
        receipt=Receipt(f"{rollup.name}:{load_id}"),
    )


def deduplicate_stored_flows(
    store: Store, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Deduplicate the raw table, keeping the first stored copy, and subtract the duplicates from the rollups.

    `start` and `end` select a range of whole days, inclusive at both ends. Returns the records that
    had duplicates, with `kept_ingested_at` and `removed_rows`. Only days with duplicates are
    rewritten. The rollups are corrected with negative partial aggregates, which preserves the history
    of flows no longer in the raw table.
    """
    parts = [
        part
        for part in store.snapshot().parts(FLOWS)
        if (start is None or part_day(part) >= day_number(start))
        and (end is None or part_day(part) <= day_number(end))
    ]
    return reduce(
        DataFrame.union,
        [
            _deduplicate_parts(store, batch)
            for batch in list(_batch_parts_by_day(store, parts)) or [[]]
        ],
    )


def _deduplicate_parts(store: Store, parts: list[str]) -> DataFrame:
    """Deduplicate `parts` by shuffling only record hashes, then fully comparing the few rows that share a hash."""
    flows = store.read_parts(FLOWS, parts)
    first_copy = F.min(F.struct(*flows.drop(*FLOW_FIELDS, "day").columns)).alias("kept")
    flows = flows.withColumn("_hash", F.xxhash64(*FLOW_FIELDS))
    with ScratchSpace(store.spark) as scratch:
        duplicate_hashes = scratch.table(
            flows.groupBy("_hash").count().filter("count > 1").drop("count")
        )
        grouped = join_lookup_table(
            flows, duplicate_hashes, ["_hash"], "left_semi"
        ).groupBy(*FLOW_FIELDS)
        candidates = grouped.agg(first_copy, (F.count("*") - 1).alias("removed_rows"))
        candidates = materialize(
            candidates.select(*FLOW_FIELDS, "kept.*", "removed_rows")
        )
        duplicates = candidates.filter("removed_rows > 0")
        if affected_days := distinct_days(duplicates, "ts"):
            unique_flows = join_lookup_table(
                flows.filter(F.col("day").isin(affected_days)),
                duplicate_hashes,
                ["_hash"],
                "left_anti",
            )
            deduplicated = unique_flows.unionByName(
                candidates.filter(day_key("ts").isin(affected_days)),
                allowMissingColumns=True,
            )
            corrections = duplicates.withColumns(
                {
                    name: -F.col(name) * F.col("removed_rows")
                    for name in ("bytes", "packets")
                }
            )
            store.commit(
                {
                    FLOWS: deduplicated,
                    TALKER_ROLLUP: talker_rollup(corrections),
                    MINUTE_ROLLUP: minute_rollup(corrections),
                },
                retire=[part for part in parts if part_day(part) in affected_days],
            )
    return duplicates.select(
        *FLOW_FIELDS, F.col("ingested_at").alias("kept_ingested_at"), "removed_rows"
    )
