"""Validation and publishing of collector records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice import publishing
from netsluice.operators.packets import find_reporting_gaps
from netsluice.operators.records import normalize_flows
from netsluice.plans.common import AS_OF, address_number_sql, create_scratch_store
from netsluice.schemas import FLOW_FIELDS
from netsluice.sources.brokers import FolderBroker
from netsluice.sources.datasets import read_table
from netsluice.sources.scratch import new_output_path

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HOUR = "([01][0-9]|2[0-3])"
_SIXTY = "([0-5][0-9])"
_ZONE = "(Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

VALIDATED_RECORDS = rf"""
WITH pieces AS (
    SELECT *, regexp_extract(
        regexp_replace(ts, '^(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z?$', '\1-\2-\3T\4:\5:\6'),
        '^((?:19|2[0-2])\d\d-\d\d-\d\d)(?:[T ]{_HOUR}:{_SIXTY}(?::{_SIXTY}(?:\.(\d+))?)?{_ZONE}?)?$',
        ['date', 'h', 'm', 's', 'fraction', 'zone']) AS p
    FROM agent_records),
timed AS (
    SELECT *, timezone('UTC', epoch_ms(
        epoch_ms(try_cast(p.date AS DATE)::TIMESTAMP)
        + concat('0', p.h)::BIGINT * 3600000 + concat('0', p.m)::BIGINT * 60000 + concat('0', p.s)::BIGINT * 1000
        + concat(p.fraction, '000')[1:3]::BIGINT
        - CASE WHEN length(p.zone) = 6
               THEN concat(p.zone[1], '1')::BIGINT * (p.zone[2:3]::BIGINT * 60 + p.zone[5:6]::BIGINT) * 60000
               ELSE 0 END)) AS parsed_ts
    FROM pieces)
SELECT * EXCLUDE (p), CASE
    WHEN parsed_ts IS NULL THEN 'ts'
    WHEN regexp_full_match(src_ip, '{_OCTET}(\.{_OCTET}){{3}}') IS NOT TRUE THEN 'src_ip'
    WHEN regexp_full_match(dst_ip, '{_OCTET}(\.{_OCTET}){{3}}') IS NOT TRUE THEN 'dst_ip'
    WHEN (src_port BETWEEN 0 AND 65535) IS NOT TRUE THEN 'src_port'
    WHEN (dst_port BETWEEN 0 AND 65535) IS NOT TRUE THEN 'dst_port'
    WHEN protocol IS NULL THEN 'protocol'
    WHEN (bytes >= 0) IS NOT TRUE THEN 'bytes'
    WHEN (packets >= 0) IS NOT TRUE THEN 'packets' END AS bad_field
FROM timed
"""


def normalize_flow_records(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Normalize valid agent records into typed flow rows."""
    flows = normalize_flows(read_table(spark, data_dir, "agent_records"), now)
    return flows.select(
        "record_id", *FLOW_FIELDS, "src_addr", "dst_addr", "day", "ingested_at"
    )


NORMALIZE_FLOW_RECORDS_SQL = f"""
SELECT record_id, parsed_ts AS ts, src_ip, dst_ip, src_port, dst_port, protocol, bytes, packets,
       {address_number_sql("src_ip")} AS src_addr, {address_number_sql("dst_ip")} AS dst_addr,
       strftime(parsed_ts, '%Y%m%d')::INT AS day, TIMESTAMPTZ '{AS_OF}' AS ingested_at
FROM ({VALIDATED_RECORDS}) WHERE bad_field IS NULL
"""


def quarantine_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected records separately, and return each rejected record's failure reason."""
    store = create_scratch_store(spark)
    publishing.validate_and_store_records(
        read_table(spark, data_dir, "agent_records"), store
    )
    return store.scan(publishing.REJECTED_RECORDS).select(
        "record_id", "agent", "bad_field", "reject_reason"
    )


def publish_keyed_messages(
    spark: SparkSession, data_dir: str, schema_id: int = publishing.DEFAULT_SCHEMA_ID
) -> DataFrame:
    """Publish the records as keyed Avro messages, excluding self-flows, and read the messages back."""
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    records = read_table(spark, data_dir, "agent_records")
    publishing.publish_flows(
        records,
        broker,
        create_scratch_store(spark),
        schema_id=schema_id,
        self_flows=False,
    )
    return broker.read_columns("record_id long, msg_key binary, msg_value binary")


def publish_protobuf_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid records as Protobuf messages, and read the messages back."""
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    publishing.publish_flows_protobuf(
        read_table(spark, data_dir, "agent_records"),
        broker,
        create_scratch_store(spark),
    )
    return broker.read_columns("record_id long, ts_text string, msg_value binary")


def publish_packet_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish packet summaries per agent, connection and second, and read the messages back."""
    broker = FolderBroker(spark, new_output_path(spark, "broker"))
    publishing.publish_packet_summaries(
        read_table(spark, data_dir, "packet_headers"), broker
    )
    return broker.read_columns(
        "agent string, second_start timestamp_ltz, msg_value binary"
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record with no null flow fields as a text line with a JSON payload."""
    records = read_table(spark, data_dir, "agent_records")
    lines = publishing.write_json_lines(
        records, new_output_path(spark, "lines"), create_scratch_store(spark)
    )
    return lines.select("record_id", "line")


EXPORT_JSON_LINES_SQL = f"""
SELECT record_id, '[edge-agent] topic=flows-avro payload=' || to_json(struct_pack({", ".join(FLOW_FIELDS)})) AS line
FROM agent_records WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FLOW_FIELDS)}
"""


def agent_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 seconds in which an agent reported no packets."""
    return find_reporting_gaps(read_table(spark, data_dir, "packet_headers"))


AGENT_SILENCE_GAPS_SQL = """
SELECT agent, captured_at AS silent_from,
       coalesce(next_at, (SELECT max(captured_at) FROM packet_headers)) AS silent_until,
       epoch_us(coalesce(next_at, (SELECT max(captured_at) FROM packet_headers))) - epoch_us(captured_at) AS silent_us,
       next_at IS NOT NULL AS resumed
FROM (SELECT *, lead(captured_at) OVER (PARTITION BY agent ORDER BY captured_at) AS next_at
      FROM (SELECT DISTINCT agent, captured_at FROM packet_headers))
WHERE silent_us > 30000000
"""
