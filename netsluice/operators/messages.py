"""Encode and decode flow records as broker messages, and track message offsets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.avro import (
    decode_avro,
    encode_avro,
    frame_body,
    frame_schema_id,
    is_framed,
)
from netsluice.functions.network import flow_key
from netsluice.functions.protobuf import decode_protobuf, encode_protobuf
from netsluice.functions.times import DAY, floor_time, hour_bucket
from netsluice.operators.ordered import aggregate_adjacent_pairs
from netsluice.operators.records import validate_flow_records
from netsluice.operators.rollups import sum_columns
from netsluice.schemas import MESSAGE_POSITION

AVRO_TOPIC = "flows-avro"
PROTOBUF_TOPIC = "flows-proto"
TOPIC_FORMATS = {AVRO_TOPIC: "avro", PROTOBUF_TOPIC: "protobuf"}

DECODERS = {"avro": decode_avro, "protobuf": decode_protobuf}

# Offsets are tracked in 64-bit words, one bit per offset.
_WORD_BITS = 6
_BITMAP_KEYS = ["topic", "msg_partition", "arrival_day", "word"]
_PARTITIONS_PER_TOPIC = 1024


def unframe_messages(messages: DataFrame) -> DataFrame:
    """Add `framed`, `schema_id` and `body` to Avro messages. The body is not validated."""
    value = F.col("msg_value")
    frame_columns = {
        "framed": is_framed(value),
        "schema_id": frame_schema_id(value),
        "body": frame_body(value),
    }
    return messages.withColumns(frame_columns)


def decode_flows(messages: DataFrame, wire_format: str = "avro") -> DataFrame:
    """Add a `decoded` flag and the eight raw record fields. The fields are null if decoding fails."""
    if wire_format not in DECODERS:
        raise ValueError(
            f"wire_format must be one of {', '.join(DECODERS)}, not {wire_format}"
        )
    decoded = messages.withColumn("_record", DECODERS[wire_format](F.col("msg_value")))
    return decoded.select(
        *messages.columns, F.isnotnull("_record").alias("decoded"), "_record.*"
    )


def validate_messages(
    messages: DataFrame, formats: Mapping[str, str] = TOPIC_FORMATS
) -> DataFrame:
    """Decode each topic in `formats` using its wire format and validate the records. Other topics are dropped.

    To keep rows small for caching, event time is kept only as `parsed_ts`, and `msg_value` is
    kept only for rejected messages, which need it for quarantine.
    """
    messages = messages.select(*MESSAGE_POSITION.names, "broker_ts", "msg_value")
    topic_dfs = [
        decode_flows(messages.filter(F.col("topic") == topic), fmt)
        for topic, fmt in formats.items()
    ]
    reason = F.when(F.col("decoded"), F.col("reject_reason")).otherwise(
        "msg_value cannot be decoded"
    )
    validated = validate_flow_records(
        reduce(DataFrame.unionByName, topic_dfs)
    ).withColumn("reject_reason", reason)
    rejected_payload = F.when(F.isnotnull("reject_reason"), F.col("msg_value"))
    return validated.withColumn("msg_value", rejected_payload).drop("decoded", "ts")


def summarize_message_quality(
    messages: DataFrame, formats: Mapping[str, str] = TOPIC_FORMATS
) -> DataFrame:
    """Count messages by topic, arrival hour and verdict (`accepted` or the reject reason)."""
    verdict = F.coalesce("reject_reason", F.lit("accepted")).alias("verdict")
    grouped = validate_messages(messages, formats).groupBy(
        "topic", hour_bucket("broker_ts").alias("hour_start"), verdict
    )
    hourly_total = F.sum("messages").over(Window.partitionBy("topic", "hour_start"))
    return grouped.agg(F.count("*").alias("messages")).withColumn(
        "share", F.col("messages") / hourly_total
    )


def encode_flows(records: DataFrame, schema_id: int, keyed: bool = True) -> DataFrame:
    """Add `msg_key` and `msg_value`, a framed Avro message, to complete records."""
    return records.withColumns(
        {"msg_key": _message_key(keyed), "msg_value": encode_avro(schema_id)}
    )


def encode_flows_protobuf(records: DataFrame, keyed: bool = True) -> DataFrame:
    """Add `msg_key` and `msg_value`, a Protobuf message, to valid records."""
    return records.withColumns(
        {"msg_key": _message_key(keyed), "msg_value": encode_protobuf()}
    )


def _message_key(keyed: bool) -> Column:
    return (flow_key("src_ip", "dst_ip") if keyed else F.lit(None)).cast("binary")


def lane() -> Column:
    """Return a message's `topic/partition` key. The partition is taken modulo 1,024 to bound cardinality."""
    return F.concat_ws(
        "/", "topic", F.pmod("msg_partition", F.lit(_PARTITIONS_PER_TOPIC))
    )


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            "arrival_day": floor_time("broker_ts", DAY),
            "word": F.shiftright("msg_offset", _WORD_BITS),
            "bit": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )


def build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Encode the exact set of message offsets as bitmaps, 64 offsets per row."""
    return merge_bitmaps(_with_offset_bit(messages).withColumnRenamed("bit", "bits"))


def merge_bitmaps(bitmaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge offset bitmaps with a bitwise OR."""
    return bitmaps.groupBy(*extra_keys, *_BITMAP_KEYS).agg(
        F.bit_or("bits").alias("bits")
    )


def filter_bitmaps_by_offset_range(
    bitmaps: DataFrame, offsets: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Keep bitmaps overlapping the offset range for their `lane()` key. The overall range enables data skipping."""
    word_ranges = {
        name: (first >> _WORD_BITS, last >> _WORD_BITS)
        for name, (first, last) in offsets.items()
    }
    starts, ends = zip(*word_ranges.values())
    lane_bounds = [
        F.map_from_arrays(F.lit(list(word_ranges)), F.lit(list(bounds)))[lane()]
        for bounds in (starts, ends)
    ]
    return bitmaps.filter(
        F.col("word").between(min(starts), max(ends))
        & F.col("word").between(*lane_bounds)
    )


def mark_seen(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add a `seen` flag for offsets present in `bitmaps`. Each join key covers only 64 offsets, which avoids skew."""
    joined = _with_offset_bit(messages).join(
        merge_bitmaps(bitmaps), _BITMAP_KEYS, "left"
    )
    seen = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    return joined.select(*messages.columns, seen.alias("seen"))


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report message volume, offset range and offset gaps for each topic partition."""
    partition_keys = ["topic", "msg_partition"]
    # Between a word's lowest and highest set bit, every run of zeros is a gap.
    gap_lengths = F.transform(
        F.regexp_extract_all(F.bin("bits"), F.lit("(0+)1")),
        lambda gap: F.length(gap).cast("long"),
    )
    word_stats = (
        _with_offset_bit(messages)
        .groupBy(*partition_keys, "word")
        .agg(
            F.bit_or("bit").alias("bits"),
            F.min("msg_offset").alias("low"),
            F.max("msg_offset").alias("high"),
            F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes"),
        )
        .withColumns(
            {
                "messages": F.bit_count("bits"),
                "holes": F.size(gap_lengths),
                "widest": F.array_max(gap_lengths),
            }
        )
    )
    chunk_stats = aggregate_adjacent_pairs(
        word_stats,
        partition_keys,
        "word",
        chunk=F.shiftright("word", 16),
        sums={"breaks": lambda prev, curr: (curr.low - prev.high > 1).cast("long")},
        maxima={"widest_break": lambda prev, curr: curr.low - prev.high - 1},
        totals=[
            *sum_columns("messages", "holes", "value_bytes"),
            F.max("widest").alias("widest"),
        ],
    )
    first = F.min("first.low")
    last = F.max("last.high")
    return chunk_stats.groupBy(*partition_keys).agg(
        F.sum("messages").alias("messages"),
        first.alias("first_offset"),
        last.alias("last_offset"),
        F.sum(F.col("holes") + F.coalesce("breaks", F.lit(0))).alias("gaps"),
        (last - first - F.sum("messages") + 1).alias("missing_offsets"),
        F.greatest(F.max("widest"), F.max("widest_break"), F.lit(0)).alias(
            "longest_gap"
        ),
        F.sum("value_bytes").alias("value_bytes"),
    )
