"""Explicit schemas for all of the library's inputs. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one field per keyword argument."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


CONNECTION = columns(
    src_ip=TEXT, dst_ip=TEXT, src_port=INT, dst_port=INT, protocol=TEXT
)
FIVE_TUPLE = tuple(CONNECTION.names)

# A record is the wire representation of a flow, with its timestamp still an unparsed string.
RECORD = columns(columns(ts=TEXT), CONNECTION, bytes=BIGINT, packets=BIGINT)
FLOW = columns(columns(ts=TIME), CONNECTION, bytes=BIGINT, packets=BIGINT)
FLOW_FIELDS = tuple(FLOW.names)

MESSAGE_POSITION = columns(topic=TEXT, msg_partition=INT, msg_offset=BIGINT)
MESSAGE = columns(MESSAGE_POSITION, broker_ts=TIME, msg_key=BINARY, msg_value=BINARY)

AGENT_RECORD = columns(columns(record_id=BIGINT, agent=TEXT), RECORD)
STORED_FLOW = columns(FLOW, ingested_at=TIME)
TALKER_TOTALS = columns(
    src_ip=TEXT, total_bytes=BIGINT, total_packets=BIGINT, last_seen=TIME
)
MINUTE_TOTALS = columns(minute=TIME, total_bytes=BIGINT, total_packets=BIGINT)
MINUTE_PARTIAL = columns(minute_start=TIME, total_bytes=BIGINT, total_packets=BIGINT)

PACKET_HEADER = columns(
    captured_at=TIME,
    agent=TEXT,
    src_addr=BIGINT,
    dst_addr=BIGINT,
    src_port=INT,
    dst_port=INT,
    ip_proto=INT,
    wire_len=INT,
)

CONTAINER_OUTPUT = columns(ts=TIME, container_name=TEXT, log_stream=TEXT, log_line=TEXT)
LOG_ENTRY = columns(ts=TIME, container=TEXT, stream=TEXT, line=TEXT)

API_REQUEST = columns(
    request_id=BIGINT,
    ts=TIME,
    instance_name=TEXT,
    url_path=TEXT,
    param_text=TEXT,
    key_ok=BOOLEAN,
    http_status=INT,
    latency_ms=DOUBLE,
)

METRIC_SAMPLE = columns(
    ts=TIME, metric=TEXT, instance_name=TEXT, url_path=TEXT, sample_value=DOUBLE
)

TRACE_SPAN = columns(
    span_id=TEXT,
    trace_id=TEXT,
    parent_span_id=TEXT,
    service_name=TEXT,
    span_name=TEXT,
    started_at=TIME,
    duration_us=BIGINT,
    attrs=columns(row_count=INT, fault=TEXT),
    linked_traces=ArrayType(TEXT),
)

SOURCE_LABEL = columns(src_ip=TEXT, hour_start=TIME, verdict=TEXT)

GEO_RANGE = columns(
    range_id=BIGINT,
    first_addr=BIGINT,
    last_addr=BIGINT,
    country=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
