"""Queries for the query service and the dashboard, and the rollups that back them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import rollups
from netsluice.plans.common import AS_OF, read_flows, read_minute_partials
from netsluice.sources.datasets import read_table

MERGED_TALKERS = """
SELECT src_ip, sum(total_bytes)::BIGINT AS total_bytes, sum(total_packets)::BIGINT AS total_packets,
       max(last_seen) AS last_seen
FROM talker_partials GROUP BY src_ip
"""


def top_talkers(
    spark: SparkSession, data_dir: str, limit: int = rollups.DEFAULT_LIMIT
) -> DataFrame:
    """Return the top source IPs by all-time total bytes."""
    rollups.validate_limit(limit)
    return rollups.top_talkers(read_table(spark, data_dir, "talker_partials"), limit)


TOP_TALKERS_SQL = f"{MERGED_TALKERS} ORDER BY total_bytes DESC, src_ip LIMIT 10"


def top_talkers_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source IPs for the dashboard table."""
    return rollups.top_talkers_panel(read_table(spark, data_dir, "talker_partials"))


TOP_TALKERS_PANEL_SQL = f"{MERGED_TALKERS} ORDER BY total_bytes DESC, src_ip LIMIT 20"


def bandwidth_per_minute(
    spark: SparkSession,
    data_dir: str,
    minutes: int = rollups.DEFAULT_MINUTES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return byte and packet totals for each minute in the lookback window."""
    rollups.validate_minutes(minutes)
    return rollups.bandwidth_per_minute(
        read_minute_partials(spark, data_dir), minutes, now
    )


BANDWIDTH_PER_MINUTE_SQL = """
SELECT minute_start AS minute, sum(total_bytes)::BIGINT AS total_bytes, sum(total_packets)::BIGINT AS total_packets
FROM minute_partials WHERE minute_start >= TIMESTAMPTZ '2026-09-30 11:45:30+00' GROUP BY 1 ORDER BY 1
"""


def dashboard_bits_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total bits per minute over the full history for the dashboard chart."""
    return rollups.bits_per_minute(read_minute_partials(spark, data_dir))


DASHBOARD_BITS_PER_MINUTE_SQL = """
SELECT minute_start AS minute, (8 * sum(total_bytes))::BIGINT AS total_bits FROM minute_partials GROUP BY 1 ORDER BY 1
"""


def talker_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw flows into per-source totals."""
    return rollups.talker_rollup(read_flows(spark, data_dir))


TALKER_ROLLUP_SQL = """
SELECT src_ip, sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets, max(ts) AS last_seen
FROM stored_flows GROUP BY 1
"""


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw flows into per-minute totals."""
    return rollups.minute_rollup(read_flows(spark, data_dir))


MINUTE_ROLLUP_SQL = """
SELECT date_trunc('minute', ts) AS minute, sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets
FROM stored_flows GROUP BY 1
"""


def flow_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw flows as a smoke test for ingestion."""
    return rollups.flow_count(read_flows(spark, data_dir))


FLOW_COUNT_SQL = "SELECT count(*) AS n FROM stored_flows"
