import json
from datetime import timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from netsluice import publishing
from netsluice.operators.records import split_invalid_flows
from netsluice.plans import records as plans
from netsluice.schemas import FLOW_FIELDS, MESSAGE
from netsluice.sources.brokers import FolderBroker, KafkaBroker, Security, open_broker
from netsluice.sources.datasets import read_table
from tests import brute_force
from tests.support import assert_same_rows, at, collect_rows, read_table_rows


def test_every_record_is_accepted_or_rejected(spark, data_dir, store):
    records = read_table_rows(data_dir, "agent_records")
    publishing.validate_and_store_records(
        read_table(spark, data_dir, "agent_records"), store
    )
    rejected = [
        (*row, field) for row in records if (field := brute_force.bad_field(row[2:]))
    ]
    accepted = [
        (*flow, *row[:2])
        for row in records
        if (flow := brute_force.parse_valid_flow(row[2:]))
    ]
    assert_same_rows(
        store.scan(publishing.REJECTED_RECORDS).drop("reject_reason"), rejected
    )
    assert_same_rows(store.scan(publishing.ACCEPTED_RECORDS), accepted)

    report = collect_rows(plans.quarantine_flow_records(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in report], [(*row[:2], row[-1]) for row in rejected]
    )
    assert all(reason for *_, reason in report)


def test_numeric_strings_are_cast_to_numbers(spark):
    rows = [
        ("2026-09-30", "10.0.0.1", "10.0.0.2", "1234", port, 6, "1000", "10")
        for port in ("443", "https")
    ]
    valid_df, rejected_df = split_invalid_flows(
        spark.createDataFrame(rows, FLOW_FIELDS)
    )
    assert collect_rows(valid_df) == [
        (at("2026-09-30"), "10.0.0.1", "10.0.0.2", 1234, 443, "6", 1000, 10)
    ]
    assert collect_rows(rejected_df.select("dst_port", "bad_field")) == [
        ("https", "dst_port")
    ]


def test_publish_keyed_messages(spark, data_dir):
    expected = [
        (
            record_number,
            f"{record[1]}-{record[2]}".encode(),
            brute_force.encode_avro_message(record),
        )
        for record_number, _, *record in read_table_rows(data_dir, "agent_records")
        if None not in record and record[1] != record[2]
    ]
    assert_same_rows(plans.publish_keyed_messages(spark, data_dir), expected)


def test_publish_protobuf_messages(spark, data_dir):
    expected = []
    for record_number, _, *record in read_table_rows(data_dir, "agent_records"):
        if flow := brute_force.parse_valid_flow(record):
            iso_ts = f"{flow[0]:%Y-%m-%dT%H:%M:%S.%f}Z"
            expected.append(
                (
                    record_number,
                    iso_ts,
                    brute_force.encode_protobuf_message((iso_ts, *flow[1:])),
                )
            )
    assert_same_rows(plans.publish_protobuf_messages(spark, data_dir), expected)


def test_publish_packet_summaries(spark, data_dir):
    def get_connection_key(packet):
        ts, agent, src, dst, src_port, dst_port, protocol_number, _ = packet
        protocol = {1: "ICMP", 6: "TCP", 17: "UDP"}.get(
            protocol_number, str(protocol_number)
        )
        endpoints = (
            str(IPv4Address(src)),
            str(IPv4Address(dst)),
            src_port or 0,
            dst_port or 0,
        )
        return agent, ts.replace(microsecond=0), *endpoints, protocol

    connections = brute_force.group_by(
        read_table_rows(data_dir, "packet_headers"), get_connection_key
    )
    expected = []
    for (agent, second, *five_tuple), packets in connections.items():
        record = (
            f"{second:%Y-%m-%dT%H:%M:%S}Z",
            *five_tuple,
            sum(packet[-1] for packet in packets),
            len(packets),
        )
        expected.append((agent, second, brute_force.encode_avro_message(record)))
    assert_same_rows(plans.publish_packet_summaries(spark, data_dir), expected)


def test_packet_summaries_have_no_key_and_reject_subsecond_intervals(
    spark, awkward_dir, tmp_path
):
    packets = read_table(spark, awkward_dir, "packet_headers")
    broker = FolderBroker(spark, str(tmp_path / "broker"))
    publishing.publish_packet_summaries(
        packets, broker, "packets", interval=timedelta(minutes=1)
    )
    messages = collect_rows(broker.read(["packets"]))
    assert {key for *_, key, _ in messages} == {None}
    assert (
        sum(brute_force.avro_record(value)[-1] for *_, value in messages)
        == packets.count()
    )
    with pytest.raises(ValueError, match="interval"):
        publishing.publish_packet_summaries(
            packets, broker, interval=timedelta(milliseconds=500)
        )


def test_republishing_uses_new_offsets(spark, awkward_dir, store, tmp_path):
    records = read_table(spark, awkward_dir, "agent_records")
    broker = FolderBroker(spark, str(tmp_path / "broker"))
    for _ in range(2):
        publishing.publish_flows(records, broker, store)
    partition_offsets = {row[:3] for row in collect_rows(broker.read(["flows-avro"]))}
    assert (
        len(partition_offsets) + store.scan(publishing.REJECTED_RECORDS).count()
        == 2 * records.count()
    )


def test_json_lines_output_has_one_record_per_line(spark, awkward_dir, store, tmp_path):
    publishing.write_json_lines(
        read_table(spark, awkward_dir, "agent_records"), str(tmp_path / "lines"), store
    )
    lines = [
        line.decode()
        for file in tmp_path.glob("lines/part-*")
        for line in file.read_bytes().splitlines()
    ]
    records = [row[2:] for row in read_table_rows(awkward_dir, "agent_records")]
    parsed = [
        json.loads(line.removeprefix(brute_force.LINE_PREFIX)).values()
        for line in lines
    ]
    assert_same_rows(parsed, [record for record in records if None not in record])
    rejected_df = store.scan(publishing.REJECTED_RECORDS).select(*FLOW_FIELDS)
    assert_same_rows(rejected_df, [record for record in records if None in record])


def test_kafka_connection_options(spark):
    # The host, file paths and credentials are dummy test values.
    security = Security(
        tls=True,
        ca_file="/pki/ca.pem",
        client_key_file="/pki/me.pem",
        username="sink",
        password='a"b\\',
    )
    broker = open_broker(spark, "kafka://broker.example:9093", security)
    assert isinstance(broker, KafkaBroker)
    options = broker.read_options(["a", "b"], since=None)
    assert options["kafka.bootstrap.servers"] == "broker.example:9093"
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "earliest")
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.ssl.truststore.location"] == "/pki/ca.pem"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="sink" password="a\\"b\\\\";'
    )
    assert (
        broker.read_options(["a"], since=at("1970-01-01 00:00:02"))["startingTimestamp"]
        == "2000"
    )
    assert "password" not in repr(security)
    assert Security().options() == {"kafka.security.protocol": "PLAINTEXT"}
    with pytest.raises(ValueError, match="tls"):
        Security(ca_file="/pki/ca.pem").options()


def test_kafka_security_supports_separate_cert_and_key_files_and_scram(tmp_path):
    # The file contents and credentials are dummy test values.
    files = {f"client_{name}_file": tmp_path / name for name in ("cert", "key")}
    for file in files.values():
        file.write_text(f"made-up {file.name}")
    options = Security(
        tls=True, username="sink", password="x", mechanism="SCRAM-SHA-512", **files
    ).options()
    assert options["kafka.ssl.keystore.certificate.chain"] == "made-up cert"
    assert options["kafka.ssl.keystore.key"] == "made-up key"
    assert options["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert "ScramLoginModule" in options["kafka.sasl.jaas.config"]
    for invalid in (
        Security(tls=True, client_cert_file="alone.pem"),
        Security(mechanism="NONE"),
    ):
        with pytest.raises(ValueError):
            invalid.options()


def test_kafka_rows_are_mapped_to_and_from_messages(spark, monkeypatch):
    # Stub the Kafka connector using its documented schema.
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    source_df = spark.createDataFrame(
        [(b"k", b"v", "flows", 3, 77, at("10:00"))], kafka_schema
    )
    writes = []
    monkeypatch.setattr(DataFrameReader, "load", lambda reader, **options: source_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((writer._df, options)),
    )
    broker = open_broker(
        spark, "kafka://broker.example:9092", kafka_options={"kafka.acks": "1"}
    )

    messages = broker.read(["flows"])
    assert (messages.schema, collect_rows(messages)) == (
        MESSAGE,
        [("flows", 3, 77, at("10:00"), b"k", b"v")],
    )
    broker.write(messages, "copies")
    [(written_df, options)] = writes
    assert (written_df.columns, collect_rows(written_df)) == (
        ["key", "value"],
        [(b"k", b"v")],
    )
    assert (options["format"], options["topic"], options["kafka.acks"]) == (
        "kafka",
        "copies",
        "1",
    )
