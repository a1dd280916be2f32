"""Traffic reports by subnet and geolocation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import geo, subnets
from netsluice.plans.common import AS_OF, address_number_sql, dotted_sql, read_flows
from netsluice.sources.datasets import read_table

_SOURCE_SUBNET_16 = (
    "concat_ws('.', split_part(src_ip, '.', 1), split_part(src_ip, '.', 2), 0, 0)"
)

GEOLOCATED_HOSTS = f"""
SELECT ip, coalesce(country, 'unknown') AS country, latitude, longitude
FROM (SELECT ip, {address_number_sql("ip")} AS number
      FROM (SELECT src_ip AS ip FROM stored_flows UNION SELECT dst_ip FROM stored_flows))
LEFT JOIN geo_ranges ON number BETWEEN first_addr AND last_addr
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY last_addr - first_addr, range_id) = 1
"""


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound, inbound and internal traffic per subnet."""
    return subnets.subnet_traffic(read_flows(spark, data_dir))


SUBNET_TRAFFIC_SQL = f"""
WITH flows AS (
    SELECT *, src - src % (1::BIGINT << (32 - prefix_len)) AS src_net,
           dst - dst % (1::BIGINT << (32 - prefix_len)) AS dst_net
    FROM (SELECT {address_number_sql("src_ip")} AS src, {address_number_sql("dst_ip")} AS dst, bytes,
                 unnest([8, 16, 24]) AS prefix_len FROM stored_flows)),
ends AS (
    SELECT prefix_len, src_net AS net, src AS host, bytes, if(src_net = dst_net, 'within', 'out') AS way FROM flows
    UNION ALL SELECT prefix_len, dst_net, dst, bytes, if(src_net = dst_net, 'counted', 'in') FROM flows)
SELECT prefix_len, {dotted_sql("net")} AS network, sum(if(way = 'out', bytes, 0))::BIGINT AS bytes_out,
       sum(if(way = 'in', bytes, 0))::BIGINT AS bytes_in, sum(if(way = 'within', bytes, 0))::BIGINT AS bytes_within,
       count(DISTINCT host) AS hosts
FROM ends GROUP BY 1, 2
"""


def heavy_source_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific source prefixes that each account for at least 1% of bytes."""
    return subnets.heavy_source_prefixes(read_flows(spark, data_dir))


HEAVY_SOURCE_PREFIXES_SQL = f"""
WITH RECURSIVE levels AS (
    SELECT 40 AS prefix_len, {address_number_sql("src_ip")} AS address, sum(bytes) AS bytes, NULL::INT AS reported_at
    FROM stored_flows GROUP BY src_ip
    UNION ALL
    SELECT prefix_len - 8, address, bytes, coalesce(reported_at, CASE
        WHEN 100 * sum(bytes) FILTER (reported_at IS NULL) OVER (PARTITION BY address >> (40 - prefix_len))
             >= greatest(1, sum(bytes) OVER ()) THEN prefix_len - 8 END)
    FROM levels WHERE prefix_len > 0)
SELECT prefix_len, {dotted_sql("address >> (32 - prefix_len) << (32 - prefix_len)")} AS network,
       sum(bytes)::BIGINT AS total_bytes, (sum(bytes) FILTER (reported_at = prefix_len))::BIGINT AS residual_bytes
FROM levels WHERE prefix_len <= 32 GROUP BY 1, 2 HAVING residual_bytes > 0
"""


def subnet_capacity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, 95th-percentile and peak bit rate per /16 source subnet."""
    return subnets.capacity_percentiles(read_flows(spark, data_dir))


SUBNET_CAPACITY_PERCENTILES_SQL = f"""
SELECT network, flow_date, list_avg(rates) AS mean_bps, rates[274] AS p95_bps, rates[288] AS peak_bps
FROM (SELECT network, flow_date, list_sort(list_resize(list(rate), 288, 0)) AS rates
      FROM (SELECT {_SOURCE_SUBNET_16} AS network, ts::DATE AS flow_date, floor(epoch(ts) / 300), 8 * sum(bytes) / 300 AS rate
            FROM stored_flows GROUP BY ALL)
      GROUP BY ALL)
"""


def subnet_growth_trends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit each /16 source subnet's traffic trend over the last two weeks and project it a month ahead."""
    return subnets.growth_trends(read_flows(spark, data_dir), now)


SUBNET_GROWTH_TRENDS_SQL = f"""
WITH daily AS (
    SELECT {_SOURCE_SUBNET_16} AS network, ts::DATE - DATE '2026-09-16' AS x, sum(bytes) AS y
    FROM stored_flows WHERE x BETWEEN 0 AND 13 GROUP BY ALL),
filled AS (
    SELECT network, x, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT network, unnest(range(14)) AS x FROM daily) LEFT JOIN daily USING (network, x))
SELECT network, sum(y)::BIGINT AS total_bytes, regr_slope(y, x) AS daily_growth,
       greatest(0, regr_intercept(y, x) + 43 * regr_slope(y, x)) AS projected_bytes
FROM filled GROUP BY 1
"""


def geo_traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source location on a five-degree latitude/longitude grid."""
    return geo.geo_traffic(
        read_flows(spark, data_dir), read_table(spark, data_dir, "geo_ranges")
    )


GEO_TRAFFIC_HEATMAP_SQL = f"""
SELECT if(longitude IS NULL, NULL, 5 * floor(latitude / 5))::INT AS lat_cell,
       if(latitude IS NULL, NULL, 5 * floor(longitude / 5))::INT AS lon_cell,
       count(*) AS flow_count, count(DISTINCT src_ip) AS sources, sum(bytes)::BIGINT AS total_bytes
FROM stored_flows JOIN ({GEOLOCATED_HOSTS}) ON ip = src_ip GROUP BY 1, 2
"""


def country_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source and destination country."""
    return geo.country_matrix(
        read_flows(spark, data_dir),
        geo.build_country_index(read_table(spark, data_dir, "geo_ranges")),
    )


COUNTRY_TRAFFIC_MATRIX_SQL = f"""
WITH placed AS ({GEOLOCATED_HOSTS})
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY src_country), 0) AS byte_share
FROM (SELECT s.country AS src_country, d.country AS dst_country, count(*) AS flow_count,
             sum(bytes)::BIGINT AS total_bytes, sum(packets)::BIGINT AS total_packets
      FROM stored_flows JOIN placed s ON s.ip = src_ip JOIN placed d ON d.ip = dst_ip GROUP BY 1, 2)
"""
