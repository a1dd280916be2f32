"""Tests comparing the vectorized codecs with a byte-by-byte reference Avro codec and the Protobuf library.

The corrupt messages are synthetic test data.
"""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netsluice.operators.messages import (
    TOPIC_FORMATS,
    decode_flows,
    encode_flows,
    encode_flows_protobuf,
)
from netsluice.plans import messages as plans
from netsluice.schemas import FLOW_FIELDS, RECORD
from tests import brute_force
from tests.awkward import maybe_corrupt
from tests.brute_force import varint
from tests.support import assert_same_rows, collect_rows, read_table_rows

EXAMPLE_RECORD = (
    "2026-04-10T10:00:00Z",
    "10.0.0.1",
    "172.16.0.1",
    1234,
    443,
    "TCP",
    1000,
    10,
)
# EXAMPLE_RECORD with schema ID 1, as serialized by the Apache Avro Java library.
EXAMPLE_MESSAGE = bytes.fromhex(
    "000000000128323032362d30342d31305431303a30303a30305a1031302e302e302e31143137322e31362e302e31a413f60606544350d00f14"
)
DECODERS = {"avro": brute_force.avro_record, "protobuf": brute_force.protobuf_record}


def records(port, counter):
    text = st.text(st.characters(codec="utf-8"), max_size=80)
    return st.lists(
        st.tuples(text, text, text, port, port, text, counter, counter),
        min_size=10,
        max_size=40,
    )


def decode(spark, values, wire_format):
    messages = spark.createDataFrame([(value,) for value in values], "msg_value binary")
    return [
        row[2:] if row[1] else None
        for row in collect_rows(decode_flows(messages, wire_format))
    ]


def test_avro_codec_matches_reference_bytes(spark):
    encoded = encode_flows(spark.createDataFrame([EXAMPLE_RECORD], RECORD), schema_id=1)
    assert collect_rows(encoded.select("msg_key", "msg_value")) == [
        (b"10.0.0.1-172.16.0.1", EXAMPLE_MESSAGE)
    ]
    assert (
        decode(
            spark,
            [EXAMPLE_MESSAGE, EXAMPLE_MESSAGE[5:], EXAMPLE_MESSAGE + b"\xff"],
            "avro",
        )
        == [EXAMPLE_RECORD] * 3
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(records(st.integers(-(2**31), 2**31 - 1), st.integers(-(2**63), 2**63 - 1)))
def test_avro_round_trip(spark, rows):
    rows = rows + [("", "", "", -(2**31), 2**31 - 1, "x" * 9_000, -(2**63), 2**63 - 1)]
    values = [
        row[-1]
        for row in collect_rows(
            encode_flows(spark.createDataFrame(rows, RECORD), 2**32 - 1)
        )
    ]
    assert values == [brute_force.encode_avro_message(row, 2**32 - 1) for row in rows]
    assert decode(spark, values, "avro") == rows


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(records(st.integers(0, 65_535), st.integers(0, 2**63 - 1)))
def test_protobuf_round_trip(spark, rows):
    rows = rows + [("", "", "", 0, 65_535, "x" * 20_000, 0, 2**63 - 1)]
    values = [
        row[-1]
        for row in collect_rows(
            encode_flows_protobuf(spark.createDataFrame(rows, RECORD))
        )
    ]
    assert values == [brute_force.encode_protobuf_message(row) for row in rows]
    assert decode(spark, values, "protobuf") == rows


@pytest.mark.parametrize("wire_format", DECODERS)
def test_corrupt_message_decoding_matches_reference_decoder(spark, wire_format):
    message = (
        EXAMPLE_MESSAGE
        if wire_format == "avro"
        else brute_force.encode_protobuf_message(EXAMPLE_RECORD)
    )
    values = [
        message[:pos] + bytes([byte]) + message[pos + 1 :]
        for pos in range(len(message))
        for byte in range(256)
    ]
    rng = Random(5)
    values += [message[:pos] for pos in range(len(message))] + [
        maybe_corrupt(rng, message) for _ in range(5_000)
    ]
    expected = {value: DECODERS[wire_format](value) for value in values}
    assert dict(zip(values, decode(spark, values, wire_format))) == expected


def test_protobuf_handles_unknown_duplicate_and_malformed_fields(spark):
    suffixes = [
        b"\x49"
        + bytes(8)
        + b"\x55"
        + bytes(4)
        + b"\x5a\x02\xff\xfe"
        + varint(1000 << 3)
        + b"\x07",
        b"\x4b\x38\x05\x53\x54\x4c",
        b"\x4b\x38\x05",
        b"\x4b\x54",
        b"\x38\x05\x32\x03UDP",
        b"\x32\x01\xff\x32\x03UDP",
        b"\x08\x05\x3a\x01x",
        b"\x20" + varint(2**32 - 1) + b"\x28" + varint(2**64 - 1),
        b"\x38" + varint(2**63),
        b"\x00\x00",
    ]
    values = [
        brute_force.encode_protobuf_message(EXAMPLE_RECORD) + suffix
        for suffix in suffixes
    ]
    assert decode(spark, values, "protobuf") == [
        brute_force.protobuf_record(value) for value in values
    ]


@pytest.mark.parametrize("wire_format", DECODERS)
@pytest.mark.parametrize("value", [None, b""])
def test_decodes_batch_with_only_null_or_empty_payloads(spark, wire_format, value):
    assert decode(spark, [value], wire_format) == [DECODERS[wire_format](value)]


def test_invalid_arguments_are_rejected(spark):
    df = spark.createDataFrame([EXAMPLE_RECORD], RECORD)
    with pytest.raises(ValueError, match="schema_id"):
        encode_flows(df, 2**32)
    with pytest.raises(ValueError, match="wire_format"):
        decode_flows(df, "xml")


@pytest.mark.parametrize(
    ("plan", "topic", "wire_format"),
    [
        (plans.decode_avro_messages, "flows-avro", "avro"),
        (plans.decode_protobuf_messages, "flows-proto", "protobuf"),
    ],
)
def test_topic_decoding_matches_reference_decoder(
    spark, data_dir, plan, topic, wire_format
):
    expected = []
    for message_topic, partition, offset, _, _, value in read_table_rows(
        data_dir, "flow_messages"
    ):
        if message_topic == topic:
            record = DECODERS[wire_format](value)
            expected.append(
                (
                    partition,
                    offset,
                    record is not None,
                    *(record or [None] * len(FLOW_FIELDS)),
                )
            )
    assert_same_rows(plan(spark, data_dir), expected)


def test_quality_report_counts_messages_by_validation_status(spark, data_dir):
    expected = Counter()
    for topic, _, _, arrival_ts, _, value in read_table_rows(data_dir, "flow_messages"):
        if topic in TOPIC_FORMATS:
            record = DECODERS[TOPIC_FORMATS[topic]](value)
            expected_status = (
                "msg_value"
                if record is None
                else brute_force.bad_field(record) or "accepted"
            )
            expected[
                topic,
                arrival_ts.replace(minute=0, second=0, microsecond=0),
                expected_status,
            ] += 1
    actual, share_totals = Counter(), Counter()
    for topic, hour, status, count, share in collect_rows(
        plans.message_quality_report(spark, data_dir)
    ):
        actual[topic, hour, status.split()[0]] += count
        share_totals[topic, hour] += share
    assert actual == expected
    assert list(share_totals.values()) == pytest.approx([1] * len(share_totals))
