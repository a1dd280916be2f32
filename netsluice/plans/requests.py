"""Reports on the query service's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import requests
from netsluice.plans.common import read_minute_partials
from netsluice.sources.datasets import read_table

_ARGUMENT = "CASE WHEN regexp_full_match(param_text, '[0-9]+') THEN try_cast(param_text AS INT) END"


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total latency of requests that passed validation, per path."""
    return requests.request_stats(read_table(spark, data_dir, "api_requests"))


REQUEST_STATS_SQL = f"""
SELECT url_path AS path, count(*) AS requests, coalesce(sum(latency_ms), 0) / 1000 AS latency_sum
FROM api_requests
JOIN (VALUES ('/api/v1/top-talkers', 500), ('/api/v1/bandwidth-per-minute', 1440)) limits (url_path, highest)
    USING (url_path)
WHERE key_ok AND (param_text IS NULL OR {_ARGUMENT} BETWEEN 1 AND highest) GROUP BY 1
"""


def api_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API latency against its target, with counts of denied and failed requests."""
    return requests.latency_report(read_table(spark, data_dir, "api_requests"))


API_LATENCY_REPORT_SQL = f"""
SELECT * EXCLUDE (sorted), sorted[(len(sorted) * 50 + 99) // 100] AS p50_ms,
       sorted[(len(sorted) * 95 + 99) // 100] AS p95_ms, sorted[(len(sorted) * 99 + 99) // 100] AS p99_ms
FROM (SELECT ts::DATE AS request_date,
             CASE WHEN url_path IN {requests.KNOWN_PATHS} THEN url_path ELSE 'other' END AS path,
             count(*) AS requests, count(*) FILTER (http_status = 403) AS denied,
             count(*) FILTER (http_status >= 500) AS failed, count(*) FILTER (latency_ms >= 500) AS slow,
             list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted
      FROM api_requests GROUP BY 1, 2)
"""


def answer_bandwidth_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged bandwidth request."""
    api_requests = read_table(spark, data_dir, "api_requests")
    return requests.answer_bandwidth_requests(
        api_requests, read_minute_partials(spark, data_dir)
    )


ANSWER_BANDWIDTH_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT request_id, date_trunc('second', ts) AS asked_at, if(param_text IS NULL, 15, {_ARGUMENT}) AS lookback_minutes
    FROM api_requests
    WHERE url_path = '/api/v1/bandwidth-per-minute' AND key_ok AND lookback_minutes BETWEEN 1 AND 1440),
minutes AS (SELECT minute_start, sum(total_bytes) AS bytes, sum(total_packets) AS packets FROM minute_partials
            GROUP BY 1)
SELECT request_id, lookback_minutes, count(minute_start) AS minute_count,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(packets), 0)::BIGINT AS total_packets, max(bytes)::BIGINT AS peak_bytes
FROM asked LEFT JOIN minutes ON minute_start BETWEEN asked_at - to_minutes(lookback_minutes) AND asked_at
GROUP BY 1, 2
"""
