"""Rule-based traffic anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import anomalies
from netsluice.plans.common import read_flows, read_minute_partials


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes with traffic far above the preceding hour's baseline."""
    return anomalies.traffic_spikes(read_minute_partials(spark, data_dir))


TRAFFIC_SPIKES_SQL = """
WITH minutes AS (SELECT minute_start AS minute, sum(total_bytes)::BIGINT AS bytes FROM minute_partials GROUP BY 1)
SELECT m.minute, m.bytes AS total_bytes, count(*)::INT AS baseline_minutes, avg(b.bytes) AS baseline_mean,
       stddev_samp(b.bytes) AS baseline_stddev
FROM minutes m JOIN minutes b ON b.minute >= m.minute - INTERVAL 60 MINUTE AND b.minute < m.minute
GROUP BY 1, 2 HAVING baseline_minutes >= 5 AND m.bytes > baseline_mean + 3 * baseline_stddev
"""


def seasonal_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each protocol's hourly traffic with the same hour on the previous seven days."""
    return anomalies.detect_seasonal_anomalies(read_flows(spark, data_dir))


SEASONAL_TRAFFIC_ANOMALIES_SQL = """
WITH hours AS (SELECT protocol, date_trunc('hour', ts) AS hour_start, sum(bytes)::BIGINT AS total_bytes
               FROM stored_flows GROUP BY ALL),
baselines AS (
    SELECT h.protocol, h.hour_start, h.total_bytes, list_sort(list(coalesce(p.total_bytes, 0))) AS past
    FROM (SELECT *, unnest(range(1, 8)) AS back FROM hours) h
    LEFT JOIN hours p ON p.protocol = h.protocol AND p.hour_start = h.hour_start - to_hours(24 * h.back)
    GROUP BY ALL)
SELECT protocol, hour_start, total_bytes, past[4] AS median_bytes,
       list_sort([abs(bytes - past[4]) FOR bytes IN past])[4] AS deviation_bytes,
       deviation_bytes > 0 AND abs(total_bytes - median_bytes) > 5 * deviation_bytes::HUGEINT AS unusual
FROM baselines
"""


def detect_scanning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that scan many hosts or ports within an hour."""
    return anomalies.detect_port_scans(read_flows(spark, data_dir))


DETECT_SCANNING_SOURCES_SQL = """
SELECT src_ip, date_trunc('hour', ts) AS hour_start, count(DISTINCT (dst_ip, dst_port)) AS targets,
       count(DISTINCT dst_ip) AS hosts, count(DISTINCT dst_port) AS ports, min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_flows WHERE protocol = 'TCP' AND packets <= 3 GROUP BY 1, 2 HAVING targets >= 20
"""


def detect_periodic_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect beaconing: hosts that contact the same service at regular intervals."""
    return anomalies.detect_beaconing(read_flows(spark, data_dir))


DETECT_PERIODIC_CONTACTS_SQL = """
SELECT src_ip, dst_ip, dst_port, count(*) AS contacts, avg(gap) / 1000 AS mean_gap_s, max(gap) / 1000 AS max_gap_s
FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY ms) AS gap
      FROM (SELECT DISTINCT src_ip, dst_ip, dst_port, epoch_ms(ts) AS ms FROM stored_flows))
GROUP BY ALL HAVING contacts >= 10 AND avg(gap) >= 10000 AND stddev_pop(gap) <= avg(gap) / 10
"""


def smoothed_source_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's exponentially smoothed hourly volume and count its surges."""
    return anomalies.compute_smoothed_baselines(read_flows(spark, data_dir))


SMOOTHED_SOURCE_BASELINES_SQL = """
WITH RECURSIVE hours AS (
    SELECT *, row_number() OVER (PARTITION BY src_ip ORDER BY hour_start) AS step
    FROM (SELECT src_ip, date_trunc('hour', ts) AS hour_start, sum(bytes)::DOUBLE AS bytes FROM stored_flows
          GROUP BY ALL)),
levels AS (
    SELECT src_ip, step AS active_hours, bytes AS level_bytes, 0::BIGINT AS surges, NULL::TIMESTAMPTZ AS last_surge
    FROM hours WHERE step = 1
    UNION ALL
    SELECT h.src_ip, step, 0.75 * level_bytes + 0.25 * bytes, surges + (bytes > 4 * level_bytes)::INT,
           if(bytes > 4 * level_bytes, hour_start, last_surge)
    FROM levels l JOIN hours h ON h.src_ip = l.src_ip AND step = active_hours + 1)
SELECT * FROM levels QUALIFY active_hours = max(active_hours) OVER (PARTITION BY src_ip)
"""
