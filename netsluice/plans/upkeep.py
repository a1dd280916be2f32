"""Store loading and maintenance plans. Each plan reads its result back from the store."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.functions.times import DAY, day_key, hour_bucket
from netsluice.operators.geo import build_country_index, with_source_country
from netsluice.operators.rollups import (
    flow_total_aggs,
    merge_minutes,
    minute_rollup,
    sum_columns,
    talker_rollup,
)
from netsluice.plans.common import (
    AS_OF,
    address_number_sql,
    create_scratch_store,
    read_flows,
    read_minute_partials,
)
from netsluice.plans.service import MERGED_TALKERS
from netsluice.schemas import TEXT
from netsluice.sources.datasets import split_by_arrival_time, read_table
from netsluice.sources.scratch import new_output_path
from netsluice.store import upkeep
from netsluice.store.flows import (
    FLOWS,
    MINUTE_ROLLUP,
    TALKER_ROLLUP,
    append_flows,
    create_tables,
    reconcile,
)
from netsluice.store.tables import Store, Table


def _build_flow_store(flows: DataFrame) -> Store:
    store = create_tables(
        flows.sparkSession, new_output_path(flows.sparkSession, "store")
    )
    append_flows(store, flows)
    return store


def _build_rollup_store(
    rollup: Table, partials: DataFrame, now: datetime = AS_OF
) -> Store:
    store = create_scratch_store(partials.sparkSession, now)
    store.commit({rollup: partials})
    return store


def create_flow_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the flow history and return daily counts. Empty loads and repeated setup are no-ops."""
    flows = read_flows(spark, data_dir)
    store = _build_flow_store(flows)
    append_flows(store, flows.limit(0))
    return reconcile(create_tables(spark, store.root))


CREATE_FLOW_STORE_SQL = """
SELECT strftime(ts, '%Y%m%d')::INT AS day, count(*) AS flow_count, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(bytes)::BIGINT AS raw_bytes, sum(bytes)::BIGINT AS rollup_bytes
FROM stored_flows GROUP BY 1
"""


def upsert_talker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw flows and upsert them into the existing per-source rollup in a single load."""
    store = _build_rollup_store(
        TALKER_ROLLUP, read_table(spark, data_dir, "talker_partials")
    )
    upkeep.upsert_rollup(
        store,
        TALKER_ROLLUP,
        talker_rollup(read_flows(spark, data_dir)),
        load_id="history",
    )
    return store.scan(upkeep.with_outcome_column(TALKER_ROLLUP))


_OUTCOME = "CASE WHEN max(side) = 'new' THEN 'inserted' WHEN min(side) = 'old' THEN 'unchanged' ELSE 'updated' END"

UPSERT_TALKER_ROLLUP_SQL = f"""
SELECT src_ip, sum(total_bytes)::BIGINT AS total_bytes, sum(total_packets)::BIGINT AS total_packets,
       max(last_seen) AS last_seen, {_OUTCOME} AS outcome
FROM (SELECT src_ip, total_bytes, total_packets, last_seen, 'old' AS side FROM talker_partials
      UNION ALL SELECT src_ip, bytes, packets, ts, 'new' FROM stored_flows)
GROUP BY 1
"""


def upsert_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw flows and upsert them into the existing per-minute rollup in a single load."""
    store = _build_rollup_store(MINUTE_ROLLUP, read_minute_partials(spark, data_dir))
    upkeep.upsert_rollup(
        store,
        MINUTE_ROLLUP,
        minute_rollup(read_flows(spark, data_dir)),
        load_id="history",
    )
    return store.scan(upkeep.with_outcome_column(MINUTE_ROLLUP))


UPSERT_MINUTE_ROLLUP_SQL = f"""
SELECT minute_start AS minute, sum(total_bytes)::BIGINT AS total_bytes, sum(total_packets)::BIGINT AS total_packets,
       {_OUTCOME} AS outcome
FROM (SELECT minute_start, total_bytes, total_packets, 'old' AS side FROM minute_partials
      UNION ALL SELECT date_trunc('minute', ts), bytes, packets, 'new' FROM stored_flows)
GROUP BY 1
"""


def compact_talker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-source rollup's partial aggregates and return the resulting rows."""
    store = _build_rollup_store(
        TALKER_ROLLUP, read_table(spark, data_dir, "talker_partials")
    )
    upkeep.compact(store, TALKER_ROLLUP)
    return store.scan(TALKER_ROLLUP)


COMPACT_TALKER_ROLLUP_SQL = MERGED_TALKERS


def compact_minute_rollup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compact completed days in the per-minute rollup and return each minute's totals and stored row count."""
    store = _build_rollup_store(
        MINUTE_ROLLUP, read_minute_partials(spark, data_dir), now
    )
    upkeep.compact_finished_minutes(store, now)
    return merge_minutes(store.scan(MINUTE_ROLLUP), F.count("*").alias("stored_rows"))


COMPACT_MINUTE_ROLLUP_SQL = """
SELECT minute_start AS minute, sum(total_bytes)::BIGINT AS total_bytes, sum(total_packets)::BIGINT AS total_packets,
       CASE WHEN minute_start < TIMESTAMPTZ '2026-09-30 00:00:00+00' THEN 1 ELSE count(*) END AS stored_rows
FROM minute_partials GROUP BY minute_start
"""


def expire_raw_flows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    retention_days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to the raw flows and report rows kept and removed per day, alongside the rollup totals."""
    flows = read_flows(spark, data_dir)
    store = _build_flow_store(flows)
    upkeep.expire_flows(store, now, retention_days)
    store.discard_own_retired()
    loaded_counts = flows.groupBy(day_key("ts").alias("day")).agg(
        F.count("*").alias("rows_loaded")
    )
    return loaded_counts.join(reconcile(store), "day", "left").select(
        "day",
        F.col("flow_count").alias("rows_kept"),
        (F.col("rows_loaded") - F.col("flow_count")).alias("rows_removed"),
        F.col("raw_bytes").alias("bytes_kept"),
        "rollup_bytes",
    )


EXPIRE_RAW_FLOWS_SQL = f"""
SELECT strftime(ts, '%Y%m%d')::INT AS day, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_removed,
       coalesce(sum(bytes) FILTER (kept), 0)::BIGINT AS bytes_kept, sum(bytes)::BIGINT AS rollup_bytes
FROM (SELECT *, date_trunc('second', ts) + INTERVAL 180 DAY > TIMESTAMPTZ '{AS_OF}' AS kept FROM stored_flows)
GROUP BY 1
"""


def truncate_raw_flows(
    spark: SparkSession,
    data_dir: str,
    truncate_at: datetime = datetime(2026, 9, 23, tzinfo=UTC),
) -> DataFrame:
    """Truncate the raw table at `truncate_at`, load the remaining flows and compare raw rows with the rollup."""
    flows = read_flows(spark, data_dir)
    store = _build_flow_store(flows.filter(F.col("ingested_at") < truncate_at))
    upkeep.truncate_flows(store)
    store.discard_own_retired()
    append_flows(store, flows.filter(F.col("ingested_at") >= truncate_at))
    raw_counts = store.scan(FLOWS).groupBy("src_ip").agg(F.count("*").alias("raw_rows"))
    report = (
        store.merged(TALKER_ROLLUP)
        .join(raw_counts, "src_ip", "left")
        .fillna(0, ["raw_rows"])
    )
    return report.select(
        "src_ip", "raw_rows", "total_bytes", "total_packets", "last_seen"
    )


TRUNCATE_RAW_FLOWS_SQL = """
SELECT src_ip, count(*) FILTER (ingested_at >= TIMESTAMPTZ '2026-09-23 00:00:00+00') AS raw_rows,
       sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets, max(ts) AS last_seen
FROM stored_flows GROUP BY 1
"""


def downsample_old_flows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, raw_days: int = 7
) -> DataFrame:
    """Downsample flows older than `raw_days` to minute totals and report hourly traffic over raw and archived data."""
    store = _build_flow_store(read_flows(spark, data_dir))
    upkeep.downsample_flows(store, before=now - raw_days * DAY)
    store.discard_own_retired()
    col_names = ("ts", "archived_bytes", "raw_bytes", "total_packets")
    archived = (
        store.scan(upkeep.ARCHIVE)
        .select("minute", "total_bytes", F.lit(0), "total_packets")
        .toDF(*col_names)
    )
    raw = store.scan(FLOWS).select("ts", F.lit(0), "bytes", "packets")
    return (
        archived.union(raw)
        .groupBy(hour_bucket("ts").alias("hour_start"))
        .agg(*sum_columns(*col_names[1:]))
    )


DOWNSAMPLE_OLD_FLOWS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, coalesce(sum(bytes) FILTER (aged), 0)::BIGINT AS archived_bytes,
       coalesce(sum(bytes) FILTER (NOT aged), 0)::BIGINT AS raw_bytes, sum(packets)::BIGINT AS total_packets
FROM (SELECT *, ts < TIMESTAMPTZ '{AS_OF}' - INTERVAL 7 DAY AS aged FROM stored_flows) GROUP BY 1
"""


def remove_redelivered_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored flows and return the records that had duplicates."""
    store = _build_flow_store(read_flows(spark, data_dir))
    duplicates = upkeep.deduplicate_stored_flows(store)
    store.discard_own_retired()
    return duplicates


REMOVE_REDELIVERED_FLOWS_SQL = """
SELECT ts, src_ip, dst_ip, src_port, dst_port, protocol, bytes, packets,
       min(ingested_at) AS kept_ingested_at, count(*) - 1 AS removed_rows
FROM stored_flows GROUP BY ALL HAVING count(*) > 1
"""


def merge_raw_files(
    spark: SparkSession, data_dir: str, before: datetime = AS_OF, num_batches: int = 3
) -> DataFrame:
    """Load flows in batches, compact the files of completed days and report daily totals and disk usage."""
    store = create_tables(spark, new_output_path(spark, "store"))
    for flows in split_by_arrival_time(
        read_flows(spark, data_dir), "ingested_at", num_batches
    ):
        append_flows(store, flows)
    sizes_before = upkeep.file_sizes_by_day(store, store.snapshot().parts(FLOWS))
    upkeep.merge_files(store, before)
    sizes_after = upkeep.file_sizes_by_day(store, store.snapshot().parts(FLOWS))
    file_stats = spark.createDataFrame(
        [
            (day, len(sizes_before[day]), len(sizes), sum(sizes))
            for day, sizes in sizes_after.items()
        ],
        "day int, files_before long, files_after long, disk_bytes long",
    )
    daily_totals = (
        store.scan(FLOWS)
        .groupBy("day")
        .agg(F.count("*").alias("flow_count"), *flow_total_aggs())
    )
    return daily_totals.join(file_stats, "day")


def backfill_flow_column(
    spark: SparkSession,
    data_dir: str,
    added_at: datetime = datetime(2026, 9, 23, tzinfo=UTC),
) -> DataFrame:
    """Add `src_country` to the raw table between loads, backfill older rows and return daily totals by country."""
    flows = read_flows(spark, data_dir)
    is_historical = F.col("ingested_at") < added_at
    add_country = partial(
        with_source_country,
        countries=build_country_index(read_table(spark, data_dir, "geo_ranges")),
    )
    store = _build_flow_store(flows.filter(is_historical))
    store.add_column(FLOWS, "src_country", TEXT)
    append_flows(store, add_country(flows.filter(~is_historical)))
    upkeep.backfill(store, "src_country", add_country)
    store.discard_own_retired()
    grouped = store.scan(FLOWS).groupBy("day", "src_country")
    return grouped.agg(
        F.count("*").alias("flow_count"),
        F.sum("bytes").alias("total_bytes"),
        F.count_if(is_historical).alias("backfilled_rows"),
    )


BACKFILL_FLOW_COLUMN_SQL = f"""
SELECT strftime(ts, '%Y%m%d')::INT AS day, coalesce(country, 'unknown') AS src_country, count(*) AS flow_count,
       sum(bytes)::BIGINT AS total_bytes,
       count(*) FILTER (ingested_at < TIMESTAMPTZ '2026-09-23 00:00:00+00') AS backfilled_rows
FROM stored_flows LEFT JOIN (
    SELECT src_ip, country FROM (SELECT DISTINCT src_ip FROM stored_flows)
    JOIN geo_ranges ON {address_number_sql("src_ip")} BETWEEN first_addr AND last_addr
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY last_addr - first_addr, range_id) = 1
) USING (src_ip) GROUP BY 1, 2
"""
