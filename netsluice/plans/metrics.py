"""Reports and alerts from sampled metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import metrics
from netsluice.plans.common import create_scratch_store
from netsluice.sources.datasets import read_table, stream_table
from netsluice.streaming.alerts import QUEUE_EPISODES, stream_queue_episodes
from netsluice.streaming.jobs import UNTIL_DRAINED


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate by minute, accounting for counter resets."""
    return metrics.counter_rate(read_table(spark, data_dir, "metric_samples"))


COUNTER_RATES_SQL = """
SELECT metric, instance_name, url_path, date_trunc('minute', ts) AS minute,
       sum(if(step < 0, sample_value, step)) AS increase, count(*) FILTER (step < 0) AS resets,
       increase / (sum(span_us) / 1e6) AS per_second
FROM (SELECT *, sample_value - lag(sample_value) OVER series AS step,
             epoch_us(ts) - epoch_us(lag(ts) OVER series) AS span_us
      FROM (SELECT DISTINCT * FROM metric_samples WHERE ends_with(metric, '_total') AND isfinite(sample_value))
      WINDOW series AS (PARTITION BY metric, instance_name, url_path ORDER BY ts))
WHERE span_us IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def threshold_alerts(
    spark: SparkSession, data_dir: str, threshold: float = metrics.QUEUE_LIMIT
) -> DataFrame:
    """Return sink queue samples above `threshold`, deduplicating redelivered samples."""
    return metrics.threshold_alerts(
        read_table(spark, data_dir, "metric_samples"), threshold=threshold
    ).distinct()


THRESHOLD_ALERTS_SQL = """
SELECT DISTINCT * FROM metric_samples
WHERE metric = 'sink_queue_size' AND isfinite(sample_value) AND sample_value > 50000
"""


def queue_alerts_with_logs(
    spark: SparkSession, data_dir: str, threshold: float = metrics.QUEUE_LIMIT
) -> DataFrame:
    """Return sink queue samples above `threshold`, enriched with the errors logged just before each one."""
    samples = read_table(spark, data_dir, "metric_samples")
    logs = read_table(spark, data_dir, "container_logs")
    return metrics.queue_alerts_with_errors(samples, logs, threshold)


QUEUE_ALERTS_WITH_LOGS_SQL = """
SELECT a.instance_name, a.ts, queue_size, count(l.ts) AS error_lines, max(l.ts) AS last_error_at,
       first(log_line ORDER BY l.ts DESC, log_line) AS last_error_line
FROM (SELECT instance_name, ts, max(sample_value) AS queue_size FROM metric_samples
      WHERE metric = 'sink_queue_size' AND isfinite(sample_value) AND sample_value > 50000 GROUP BY ALL) a
LEFT JOIN (SELECT * FROM container_logs WHERE regexp_matches(log_line, '[eE][rR][rR][oO][rR]')) l
       ON container_name = '/' || instance_name AND l.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts
GROUP BY 1, 2, 3
"""


def instance_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's availability against its target, along with its outages."""
    return metrics.availability(read_table(spark, data_dir, "metric_samples"))


INSTANCE_AVAILABILITY_SQL = """
WITH probes AS (
    SELECT *,
           sample_value = 0
           AND coalesce(lag(sample_value) OVER (PARTITION BY instance_name ORDER BY ts), 1) = 1 AS fell,
           coalesce(min(ts) FILTER (sample_value = 1) OVER (PARTITION BY instance_name ORDER BY ts DESC),
                    max(ts) OVER (PARTITION BY instance_name)) AS back_at
    FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'up' AND url_path = '' AND sample_value IN (0, 1)))
SELECT instance_name, count(*) AS readings, avg(sample_value) AS availability, availability >= 0.99999 AS meets_target,
       count(*) FILTER (fell) AS outages, max(if(fell, epoch_us(back_at) - epoch_us(ts), 0)) AS longest_outage_us
FROM probes GROUP BY 1
"""


def stream_queue_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sink queue metrics and return one alert per overload episode."""
    store = create_scratch_store(spark)
    samples = stream_table(spark, data_dir, "metric_samples")
    stream_queue_episodes(
        samples, store, flush_interval=UNTIL_DRAINED
    ).awaitTermination()
    return store.scan(QUEUE_EPISODES)


STREAM_QUEUE_ALERT_EPISODES_SQL = """
SELECT instance_name, min(ts) AS fired_at, resolved_at, count(*) AS readings, max(sample_value) AS peak_size
FROM (SELECT *, min(ts) FILTER (sample_value <= 50000) OVER (PARTITION BY instance_name ORDER BY ts DESC) AS resolved_at
      FROM (SELECT DISTINCT * FROM metric_samples
            WHERE metric = 'sink_queue_size' AND url_path = '' AND isfinite(sample_value)))
WHERE sample_value > 50000 GROUP BY instance_name, resolved_at
"""
