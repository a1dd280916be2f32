"""Reports over the raw flows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import traffic
from netsluice.operators.rollups import DEFAULT_LIMIT, validate_limit
from netsluice.plans.common import address_number_sql, read_flows


def top_talkers_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 9, 22, 6, tzinfo=UTC),
    end: datetime = datetime(2026, 9, 29, tzinfo=UTC),
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top source IPs by total bytes within a time range."""
    validate_limit(limit)
    return traffic.top_talkers_in_range(read_flows(spark, data_dir), start, end, limit)


TOP_TALKERS_IN_RANGE_SQL = """
SELECT src_ip, sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets, max(ts) AS last_seen
FROM stored_flows WHERE ts >= TIMESTAMPTZ '2026-09-22 06:00:00+00' AND ts < TIMESTAMPTZ '2026-09-29 00:00:00+00'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def bandwidth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bit and packet rates over one-second, five-minute and one-hour buckets."""
    return traffic.bandwidth_rates(read_flows(spark, data_dir))


BANDWIDTH_RATES_SQL = """
SELECT interval_seconds, to_timestamp(floor(epoch(ts) / interval_seconds) * interval_seconds) AS bucket_start,
       8 * sum(bytes) / interval_seconds AS bps, sum(packets) / interval_seconds AS pps
FROM (SELECT *, unnest([1, 300, 3600]) AS interval_seconds FROM stored_flows) GROUP BY 1, 2
"""


def raw_flow_lookup(
    spark: SparkSession,
    data_dir: str,
    src_ip: str = "10.0.0.10",
    dst_ip: str = "172.31.0.1",
) -> DataFrame:
    """Return all raw flows from `src_ip` to `dst_ip`."""
    return traffic.raw_flow_lookup(read_flows(spark, data_dir), src_ip, dst_ip)


RAW_FLOW_LOOKUP_SQL = """
SELECT *, count(*) OVER () AS total_rows FROM stored_flows WHERE src_ip = '10.0.0.10' AND dst_ip = '172.31.0.1'
"""


def ingest_latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of ingestion latency, measured from collection to storage."""
    return traffic.ingest_latency_heatmap(read_flows(spark, data_dir))


INGEST_LATENCY_HEATMAP_SQL = """
SELECT date_trunc('hour', ingested_at) AS hour_start,
       len([bound FOR bound IN [0, 100, 500, 2000, 5000, 60000, 3600000] IF bound <= delay])::INT AS band,
       count(*) AS flow_count, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(ingested_at) - epoch_ms(ts) AS delay FROM stored_flows) GROUP BY 1, 2
"""


def host_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals in each direction for every host pair."""
    return traffic.host_pair_totals(read_flows(spark, data_dir))


HOST_PAIR_TOTALS_SQL = f"""
SELECT if(upward, src_ip, dst_ip) AS low_ip, if(upward, dst_ip, src_ip) AS high_ip,
       sum(if(upward, bytes, 0))::BIGINT AS bytes_up, sum(if(upward, 0, bytes))::BIGINT AS bytes_down,
       count(*) AS flow_count, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT upward) = 2 AS two_way
FROM (SELECT *, {address_number_sql("src_ip")} < {address_number_sql("dst_ip")} AS upward
      FROM stored_flows WHERE src_ip <> dst_ip)
GROUP BY 1, 2
"""


def daily_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by protocol and service port."""
    return traffic.daily_service_mix(read_flows(spark, data_dir))


DAILY_SERVICE_MIX_SQL = """
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY flow_date), 0) AS byte_share
FROM (SELECT ts::DATE AS flow_date,
             translate(trim(protocol, ' '),
                       'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS protocol_name,
             least(src_port, dst_port) AS service_port,
             count(*) AS flow_count, count(DISTINCT src_ip) AS sources, sum(bytes)::BIGINT AS total_bytes
      FROM stored_flows GROUP BY ALL)
"""


def daily_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 source IPs by bytes, with their byte share and previous-day rank."""
    return traffic.daily_top_talkers(read_flows(spark, data_dir))


DAILY_TOP_TALKERS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flow_date ORDER BY total_bytes DESC, src_ip) AS place,
           total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY flow_date), 0) AS byte_share
    FROM (SELECT ts::DATE AS flow_date, src_ip, sum(bytes)::BIGINT AS total_bytes FROM stored_flows GROUP BY ALL))
SELECT t.flow_date, t.src_ip, t.place::INT AS day_rank, t.total_bytes, t.byte_share, y.place AS previous_rank
FROM ranked t LEFT JOIN ranked y ON y.src_ip = t.src_ip AND y.flow_date = t.flow_date - 1
WHERE t.place <= 10
"""


def explain_peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three source IPs in each day's peak minute."""
    return traffic.explain_peak_minutes(read_flows(spark, data_dir))


EXPLAIN_PEAK_MINUTES_SQL = """
WITH flows AS (SELECT *, date_trunc('minute', ts) AS minute FROM stored_flows),
peaks AS (
    SELECT minute, sum(bytes)::BIGINT AS minute_bytes, count(DISTINCT src_ip) AS minute_sources FROM flows GROUP BY 1
    QUALIFY row_number() OVER (PARTITION BY minute::DATE ORDER BY minute_bytes DESC, minute) = 1),
sources AS (
    SELECT minute, src_ip, sum(sent)::BIGINT AS source_bytes, first(dst_ip ORDER BY sent DESC, dst_ip) AS main_dst_ip
    FROM (SELECT minute, src_ip, dst_ip, sum(bytes) AS sent FROM flows SEMI JOIN peaks USING (minute) GROUP BY ALL)
    GROUP BY ALL)
SELECT minute, (row_number() OVER (PARTITION BY minute ORDER BY source_bytes DESC, src_ip))::INT AS source_rank,
       src_ip, source_bytes, main_dst_ip, minute_bytes, minute_sources
FROM sources JOIN peaks USING (minute) QUALIFY source_rank <= 3
"""


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flows by five-tuple, using a one-minute inactivity gap."""
    return traffic.sessionize_flows(read_flows(spark, data_dir))


FLOW_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER connection) > 60000000, true) AS opens FROM stored_flows
    WINDOW connection AS (PARTITION BY src_ip, dst_ip, src_port, dst_port, protocol ORDER BY ts)),
assigned AS (
    SELECT *, max(ts) FILTER (opens) OVER connection AS started_at FROM marked
    WINDOW connection AS (PARTITION BY src_ip, dst_ip, src_port, dst_port, protocol ORDER BY ts))
SELECT src_ip, dst_ip, src_port, dst_port, protocol, started_at, max(ts) AS ended_at, count(*) AS flow_count,
       sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets
FROM assigned GROUP BY ALL
"""
