"""Producer jobs that write flow records to a broker, text files or a table.

Rejected records are never dropped silently. They are quarantined, unmodified, in the
`REJECTED_RECORDS` table of the store passed as `aside`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from netsluice.functions.times import SECOND, format_flow_ts
from netsluice.operators.json_lines import export_flows_json
from netsluice.operators.messages import (
    AVRO_TOPIC,
    PROTOBUF_TOPIC,
    encode_flows,
    encode_flows_protobuf,
)
from netsluice.operators.packets import five_tuple_rollup
from netsluice.operators.records import (
    drop_self_flows,
    split_incomplete,
    split_invalid_flows,
)
from netsluice.schemas import AGENT_RECORD, BIGINT, FLOW, FLOW_FIELDS, TEXT, columns
from netsluice.sources.brokers import Broker
from netsluice.store.tables import Store, Table

DEFAULT_SCHEMA_ID = 1

ACCEPTED_RECORDS = Table(
    "accepted_records", columns(FLOW, record_id=BIGINT, agent=TEXT)
)
REJECTED_RECORDS = Table(
    "refused_records", columns(AGENT_RECORD, bad_field=TEXT, reject_reason=TEXT)
)


def publish_flows(
    records: DataFrame,
    broker: Broker,
    aside: Store,
    topic: str = AVRO_TOPIC,
    schema_id: int = DEFAULT_SCHEMA_ID,
    self_flows: bool = True,
) -> None:
    """Publish complete records as framed Avro messages keyed by address pair. The consumer validates their values.

    If `self_flows` is false, records with the same source and destination are filtered out.
    """
    complete, incomplete = split_incomplete(records)
    to_publish = complete if self_flows else drop_self_flows(complete)
    broker.write(encode_flows(to_publish, schema_id).drop(*FLOW_FIELDS), topic)
    aside.commit({REJECTED_RECORDS: incomplete})


def publish_flows_protobuf(
    records: DataFrame, broker: Broker, aside: Store, topic: str = PROTOBUF_TOPIC
) -> None:
    """Publish valid records as Protobuf messages, with timestamps normalized to one UTC format (`ts_text`)."""
    flows, invalid = split_invalid_flows(records)
    messages = encode_flows_protobuf(flows.withColumn("ts", format_flow_ts("ts")))
    broker.write(messages.withColumnRenamed("ts", "ts_text").drop(*FLOW_FIELDS), topic)
    aside.commit({REJECTED_RECORDS: invalid})


def publish_packet_summaries(
    packets: DataFrame,
    broker: Broker,
    topic: str = AVRO_TOPIC,
    schema_id: int = DEFAULT_SCHEMA_ID,
    interval: timedelta = SECOND,
) -> None:
    """Aggregate packets by agent, five-tuple and interval, and publish the totals as unkeyed Avro messages."""
    summaries = five_tuple_rollup(packets, interval, by=["agent"])
    records = summaries.withColumn("ts", format_flow_ts("second_start", fraction=False))
    broker.write(
        encode_flows(records, schema_id, keyed=False).drop(*FLOW_FIELDS), topic
    )


def write_json_lines(
    records: DataFrame, path: str, aside: Store, topic: str = AVRO_TOPIC
) -> DataFrame:
    """Append complete records to `path` as UTF-8 JSON Lines and return them with their `line` column."""
    complete, incomplete = split_incomplete(records)
    lines = export_flows_json(complete, topic)
    lines.select("line").write.mode("append").text(path)
    aside.commit({REJECTED_RECORDS: incomplete})
    return lines


def validate_and_store_records(records: DataFrame, store: Store) -> None:
    """Write valid records to `ACCEPTED_RECORDS` and invalid ones, with the rejection reason, to `REJECTED_RECORDS`."""
    flows, invalid = split_invalid_flows(records)
    store.commit({ACCEPTED_RECORDS: flows, REJECTED_RECORDS: invalid})
