"""Brute-force reference implementations of the library's computations, without Spark or NumPy."""

import io
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from ipaddress import IPv4Address

from google.protobuf import descriptor_pb2, message_factory
from google.protobuf.message import DecodeError

FIELDS = (
    "ts",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "protocol",
    "bytes",
    "packets",
)
FIELD_TYPES = (str, str, str, 32, 32, str, 64, 64)
LINE_PREFIX = "[edge-agent] topic=flows-avro payload="


def varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + varint(number // 128)
    )


def encode_avro_message(record, schema_id: int | None = 1) -> bytes:
    def encode_zigzag(number):
        return varint(2 * number if number >= 0 else -2 * number - 1)

    body = b"".join(
        (
            encode_zigzag(len(v.encode())) + v.encode()
            if isinstance(v, str)
            else encode_zigzag(v)
        )
        for v in record
    )
    return body if schema_id is None else b"\0" + schema_id.to_bytes(4, "big") + body


def avro_record(message: bytes | None) -> tuple | None:
    if message is None:
        return None
    body = io.BytesIO(message[5:] if len(message) >= 5 and message[0] == 0 else message)

    def read_bytes(count):
        if not 0 <= count <= len(body.getvalue()) - body.tell():
            raise ValueError("bad length")
        return body.read(count)

    def read_zigzag(bits):
        encoded = read_bytes(1)
        while encoded[-1] >= 128:
            encoded += read_bytes(1)
        number = sum(byte % 128 * 128**index for index, byte in enumerate(encoded))
        if len(encoded) > 10 or number >= 2**bits:
            raise ValueError("too wide")
        return -(number + 1) // 2 if number % 2 else number // 2

    try:
        return tuple(
            read_bytes(read_zigzag(64)).decode() if dtype is str else read_zigzag(dtype)
            for dtype in FIELD_TYPES
        )
    except ValueError:
        return None


def _protobuf_class():
    file = descriptor_pb2.FileDescriptorProto(name="flow.proto", syntax="proto3")
    message = file.message_type.add(name="Flow")
    for number, (name, dtype) in enumerate(zip(FIELDS, FIELD_TYPES), 1):
        message.field.add(
            name=name,
            number=number,
            type="TYPE_STRING" if dtype is str else f"TYPE_UINT{dtype}",
        )
    return message_factory.GetMessages([file])["Flow"]


_FLOW_MESSAGE = _protobuf_class()


def encode_protobuf_message(record) -> bytes:
    return _FLOW_MESSAGE(**dict(zip(FIELDS, record))).SerializeToString()


def protobuf_record(message: bytes | None) -> tuple | None:
    if message is None:
        return None
    try:
        parsed = _FLOW_MESSAGE.FromString(message)
    except DecodeError:
        return None
    return (
        tuple(getattr(parsed, name) for name in FIELDS)
        if max(parsed.bytes, parsed.packets) < 2**63
        else None
    )


def parse_time(text: str | None) -> datetime | None:
    format_mask = re.sub("[0-9]", "9", text or "")
    if not re.fullmatch(
        r"99999999T999999Z?|9999-99-99([T ]99:99(:99(\.9+)?)?(Z|[+-]99:99)?)?",
        format_mask,
    ):
        return None
    if re.search(r"[T ]24|:[6-9]", text):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    ts = ts.replace(tzinfo=ts.tzinfo or UTC, microsecond=ts.microsecond // 1000 * 1000)
    is_in_range = 1900 <= ts.year <= 2299 and abs(ts.utcoffset()) <= timedelta(hours=18)
    return ts.astimezone(UTC) if is_in_range else None


def is_address(text: str) -> bool:
    try:
        return str(IPv4Address(text)) == text
    except ValueError:
        return False


def bad_field(record) -> str | None:
    """Return the name of the first field that fails validation, or None if the record is valid."""
    is_port = range(2**16).__contains__
    is_counter = range(2**63).__contains__
    checks = (
        parse_time,
        is_address,
        is_address,
        is_port,
        is_port,
        lambda _: True,
        is_counter,
        is_counter,
    )
    return next(
        (
            name
            for name, check, value in zip(FIELDS, checks, record)
            if value is None or not check(value)
        ),
        None,
    )


def parse_valid_flow(record) -> tuple | None:
    return (
        None
        if record is None or bad_field(record)
        else (parse_time(record[0]), *record[1:])
    )


def decode_flow_message(topic: str, value: bytes | None) -> tuple | None:
    return parse_valid_flow(
        avro_record(value) if topic == "flows-avro" else protobuf_record(value)
    )


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_flow_line(line: str) -> tuple | None:
    payload = parse_json_object(line.removeprefix(LINE_PREFIX)) or {}

    def parse_field(name, dtype):
        value = payload.get(name)
        if (
            dtype is not str
            and isinstance(value, str)
            and re.fullmatch("[0-9]+", value)
        ):
            return int(value)
        return value if type(value) is (str if dtype is str else int) else None

    return parse_valid_flow(tuple(map(parse_field, FIELDS, FIELD_TYPES)))


def day_of(ts: datetime) -> int:
    return ts.year * 10_000 + ts.month * 100 + ts.day


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def traffic_totals(flows) -> tuple[int, int]:
    return sum(flow[6] for flow in flows), sum(flow[7] for flow in flows)


def talker_totals(flows) -> list[tuple]:
    return [
        (ip, *traffic_totals(rows), max(row[0] for row in rows))
        for ip, rows in group_by(flows, lambda f: f[1]).items()
    ]


def minute_totals(flows) -> list[tuple]:
    flows_by_minute = group_by(
        flows, lambda flow: flow[0].replace(second=0, microsecond=0)
    )
    return [(minute, *traffic_totals(rows)) for minute, rows in flows_by_minute.items()]


def connected_components(flows) -> list[tuple]:
    neighbours = defaultdict(set)
    for _, src, dst, *_ in flows:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := {peer for host in frontier for peer in neighbours[host]}
            - members
        ):
            members = members | frontier
        unvisited -= members
        component_id = min(members, key=IPv4Address)
        rows += [(host, component_id, len(members)) for host in members]
    return rows


def page_rank(flows, iterations: int = 15) -> list[tuple]:
    hosts = {host for flow in flows for host in flow[1:3]}
    edge_weights, bytes_sent = Counter(), Counter()
    for _, src, dst, _, _, _, num_bytes, *_ in flows:
        if src != dst and num_bytes:
            edge_weights[src, dst] += num_bytes
            bytes_sent[src] += num_bytes
    ranks = {host: 1 / len(hosts) for host in hosts}
    for _ in range(iterations):
        contributions = dict.fromkeys(
            hosts,
            sum(ranks[host] for host in hosts if not bytes_sent[host]) / len(hosts),
        )
        for (src, dst), num_bytes in edge_weights.items():
            contributions[dst] += ranks[src] * num_bytes / bytes_sent[src]
        ranks = {host: 0.15 / len(hosts) + 0.85 * contributions[host] for host in hosts}
    return list(ranks.items())


def login_reach(flows, origin: str, since: datetime) -> list[tuple]:
    reached = {origin: (since, None)}
    for ts, src, dst in sorted(flow[:3] for flow in flows if flow[4:6] == (22, "TCP")):
        if src in reached and reached[src][0] < ts:
            reached.setdefault(dst, (ts, src))
    return [
        (host, *first_login) for host, first_login in reached.items() if host != origin
    ]
