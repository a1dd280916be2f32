"""Decoding and auditing of broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import messages
from netsluice.plans.common import open_dataset_broker
from netsluice.schemas import FLOW_FIELDS
from netsluice.sources.datasets import read_table


def unframe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each Avro message into its schema ID and body."""
    unframed = messages.unframe_messages(
        open_dataset_broker(spark, data_dir).read([messages.AVRO_TOPIC])
    )
    return unframed.select("msg_partition", "msg_offset", "framed", "schema_id", "body")


UNFRAME_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, coalesce(hex(msg_value) LIKE '00________%', false) AS framed,
       CASE WHEN framed THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id,
       CASE WHEN framed THEN unhex(hex(msg_value)[11:]) ELSE msg_value END AS body
FROM flow_messages WHERE topic = 'flows-avro'
"""


def decode_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topic into flow columns."""
    return _decode_topic(spark, data_dir, messages.AVRO_TOPIC)


def decode_protobuf_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Protobuf topic into flow columns."""
    return _decode_topic(spark, data_dir, messages.PROTOBUF_TOPIC)


def _decode_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    decoded = messages.decode_flows(
        open_dataset_broker(spark, data_dir).read([topic]),
        messages.TOPIC_FORMATS[topic],
    )
    return decoded.select("msg_partition", "msg_offset", "decoded", *FLOW_FIELDS)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly acceptance and rejection rates by topic and reason, to help detect faulty producers."""
    return messages.summarize_message_quality(
        read_table(spark, data_dir, "flow_messages")
    )


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and message volume per topic partition."""
    return messages.audit_offsets(read_table(spark, data_dir, "flow_messages"))


AUDIT_TOPIC_OFFSETS_SQL = """
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (hole > 0) AS gaps, coalesce(sum(hole), 0)::BIGINT AS missing_offsets,
       coalesce(max(hole), 0) AS longest_gap, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS hole
      FROM flow_messages)
GROUP BY ALL
"""
