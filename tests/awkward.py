"""A small edge-case dataset: ties, nulls, duplicates, hot keys, and values at and around every boundary.

All data is synthetic, including the deliberately corrupted messages and log lines.
"""

import json
from datetime import timedelta
from ipaddress import IPv4Address
from random import Random

from tests.brute_force import (
    FIELDS,
    LINE_PREFIX,
    encode_avro_message,
    encode_protobuf_message,
    varint,
)
from tests.support import at, flow

NOW = at("12:00:30")
MS = timedelta(milliseconds=1)

HOSTS = (
    "0.0.0.0 9.255.255.255 10.0.0.9 10.0.0.10 10.0.0.22 10.0.0.100 10.0.1.0 10.0.63.255 10.0.64.0 10.1.0.0 "
    "100.64.0.1 172.31.0.1 172.31.0.10 255.255.255.255"
).split()
BAD_ADDRESSES = ["256.0.0.1", "10.0.0", "10.0.0.1.2", "::1", "010.0.0.1"]
BAD_ADDRESSES += ["10.0.0.1 ", "10.0.0.1\n", "１０.0.0.1", "", None]

GOOD_TIMES = [
    "2026-09-30T10:00:00Z",
    "2026-09-30T10:00:00.123956789Z",
    "2026-09-30T23:59:59.99999999999999999999-18:00",
    "2026-09-30 10:00",
    "2026-09-30T10:00Z",
    "2026-09-30T10:00+07:00",
    "2026-09-30 10:00:00.5-03:30",
    "2026-03-08T02:30:00",
    "20260930T100000Z",
    "20260930T100000",
    "2026-09-30",
    "2024-02-29",
    "1900-01-01T00:00:00.9999+18:00",
    "1969-12-31T23:59:59.9995Z",
    "2299-12-31T23:59:59-00:00",
]
BAD_TIMES = [
    *"now 2026 2026-4-1 10:00:00 20260930 20260930T1000 2026-W40-3 2026-09-30Z 2026-09-30T 2026-09-30T10".split(),
    *"2026-02-30T00:00:00Z 2026-13-01 2026-00-10 1900-02-29 1899-12-31 2300-01-01 20260230T100000".split(),
    *"2026-09-30T24:00:00 2026-09-30T10:60 2026-09-30T10:00:60 2026-09-30T10:00:00. 2026-09-30T10:00.5".split(),
    *"2026-09-30T10:00:00+18:01 2026-09-30T10:00+05:60 2026-09-30T10:00:00+0700 2026-09-30t10:00:00z".split(),
    "20260930T100000+07:00",
    " 2026-09-30",
    "2026-09-30\n",
    "2026-09-30  10:00",
    "２０２６-09-30",
    "",
    None,
]

JSON_LINES = [
    '{"level":"error","status":500,"msg":"broker \\"down\\" \\u00e9\\n"}',
    ' \t{"level":"Warn","status":"502","msg":7,"err":"error"}\r\n',
    '{"level":7,"levelname":"straße","status":400.5,"msg":null,"e":"error"}',
    '{"level":"","levelname":"error","status":4.1e2}',
    '{"level":null,"status":400,"msg":"error"}',
    '{"Level":"error","Status":500}',
    '{"inner":{"level":"error","status":500}}',
    '{"level":["error"],"status":[500]}',
    '{"level":"error","status":true}',
    '{"level":"error","status":"503 "}',
    '{"level":"error","status":"503d"}',
    '{"level":"error","status":"Infinity"}',
    '{"level":"error","status":"450.25"}',
    '{"level":"error","status":123456789012345678901234567890}',
    '{"level":"error","level":"error","status":500,"extra":1,"extra":2}',
    "{}",
]
NOT_JSON_OBJECTS = [
    '{"level":"error","status":500',
    '{"level":"error","status":500} trailing',
    '{"level":"error","status":500}{"level":"info"}',
    '{"level":"error","status":500},1',
    '{"level":"error","status":500},1]',
    '{"level":"error","status":500}]',
    "{'level':'error','status':500}",
    '{level:"error","status":500}',
    '{"level":"error","status":0500}',
    '{"level":"error\n","status":500}',
    '[{"level":"error","status":500}]',
    '"error"',
]
TEXT_LINES = [
    "broker error: follower is behind",
    "ERROR in Broker",
    "eRrOr\n  at line 2",
    "from 10.0.0.10:443 to 10.0.0.10",
    "from 10.0.0.101 or 110.0.0.10 or 10a0b0c10",
    "10.0.0.10\n",
    "trace_id= parent_trace_id=t1-x trace_id=t2",
    "Trace_id=t1 trace_id=é",
    "trace_id=T1",
    "x" * 20_000 + " error broker trace_id=t3",
    "",
    None,
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    flows, records = _flows(rng), _records(rng)
    source_hours = sorted(
        {(row[1], row[0].replace(minute=0, second=0, microsecond=0)) for row in flows}
    )
    return {
        "stored_flows": _with_duplicates(rng, flows),
        "agent_records": [
            (record_id, f"agent-{record_id % 3}", *record)
            for record_id, record in enumerate(records)
        ],
        "flow_messages": _messages(rng, records),
        "packet_headers": _with_duplicates(rng, _packets(rng)),
        "talker_partials": [
            (f"10.0.0.{n % 30}", rng.choice([0, 500, 500]), 1, _jitter_time(rng, NOW))
            for n in range(70)
        ],
        "minute_partials": _with_duplicates(rng, _minute_partials(rng)),
        "container_logs": _with_duplicates(rng, _logs(rng, records)),
        "api_requests": _requests(rng),
        "metric_samples": _with_duplicates(rng, _samples(rng)),
        "trace_spans": _with_duplicates(rng, _spans(rng)),
        "source_labels": [
            (*source_hour, rng.choice(["normal", "scan", None]))
            for source_hour in source_hours[::3]
        ],
        "geo_ranges": _geo_ranges(rng),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def _jitter_time(rng: Random, ts):
    return (
        ts
        + rng.choice([-1, 1])
        * rng.choice([0, 1, 999, 1_000, 30_000, 60_000, 60_001, 120_000, 300_000])
        * MS
    )


def _flows(rng: Random) -> list[tuple]:
    boundaries = [NOW, NOW - timedelta(7), NOW - timedelta(180), at("2026-09-22 06:00")]
    boundaries += [at("1970-01-01"), at("2026-03-08 05:30")]
    boundaries += [at("2026-09-16") + timedelta(day) for day in range(15)]
    rows = []
    for _ in range(700):
        ts = _jitter_time(rng, rng.choice(boundaries))
        addresses = rng.choice(HOSTS + ["10.0.0.10"] * 6), rng.choice(HOSTS)
        ports = rng.choice([0, 65_535]), rng.choice([22, 22, 443])
        protocol = rng.choice(["TCP"] * 8 + ["tcp", " TCP ", "", "é\t"])
        counters = rng.choice([0, 100, 100, 400, 7_000]), rng.choice([0, 3, 4])
        rows.append(
            (
                ts,
                *addresses,
                *ports,
                protocol,
                *counters,
                ts + rng.choice([-1, 0, 99, 100, 120_000, 3_600_000]) * MS,
            )
        )
    for minute, sources, packets in (
        ("09:00", 20, 2_500),
        ("09:01", 19, 9_000),
        ("09:02", 25, 10),
    ):
        rows += [
            flow(minute, f"198.51.{n % 4}.{n}", "172.31.0.1", 900, packets)
            for n in range(sources)
        ]
    for scanner, targets in (("203.0.113.1", 20), ("203.0.113.2", 19)):
        rows += [
            flow("08:59:59.999", scanner, f"203.0.114.{n % 3}", port=n)
            for n in range(targets)
        ]
    for host_id, period, jitter in (
        (1, 10_000, 0),
        (2, 9_999, 0),
        (3, 2_000_000, 90_000),
        (4, 60_000, 9_000),
    ):
        rows += [
            flow(
                at("2026-09-29 23:59") + (n * period + n % 2 * jitter) * MS,
                f"192.0.2.{host_id}",
            )
            for n in range(10)
        ]
    return rows + [flow("2026-01-05", "7.7.7.7", "7.7.7.7", size=0)]


def _records(rng: Random) -> list[tuple]:
    valid = [
        GOOD_TIMES,
        HOSTS,
        HOSTS,
        [0, 63, 64, 65_535],
        [0, 443],
        ["TCP", "", ' "é"\\\n\x01\x7f😀', "p" * 200],
    ]
    valid += [[0, 127, 128, 2**40]] * 2
    invalid = [
        BAD_TIMES,
        BAD_ADDRESSES,
        BAD_ADDRESSES,
        [-1, 65_536, None],
        [-(2**31), 2**31 - 1, None],
        [None],
    ]
    invalid += [[-1, -(2**63), None]] * 2
    records = [[rng.choice(values) for values in valid] for _ in range(150)]
    for field_index, values in enumerate(invalid):
        for value in values:
            records.append(
                [
                    rng.choice(invalid[n] if rng.random() < 0.03 else valid[n])
                    for n in range(8)
                ]
            )
            records[-1][field_index] = value
    return _with_duplicates(rng, [tuple(record) for record in records])


def maybe_corrupt(rng: Random, message: bytes) -> bytes | None:
    """Return the message either unchanged or randomly corrupted in one of several ways."""
    pos = rng.randrange(len(message) + 1)
    noise = rng.choice([rng.randbytes(1), b"\xff" * 11, varint(2**32), varint(2**63)])
    corrupted = [
        None,
        b"",
        message[:pos],
        message[5:],
        message + b"pad",
        message[:pos] + noise + message[pos + 1 :],
    ]
    return rng.choice([message] * 12 + corrupted + [message * 2])


def _messages(rng: Random, records: list[tuple]) -> list[tuple]:
    complete = [record for record in records if None not in record]
    values = [
        ("flows-avro", encode_avro_message(record, rng.choice([1, 3_000_000_000])))
        for record in complete
    ]
    values += [
        ("flows-proto", encode_protobuf_message(r))
        for r in complete
        if min(r[3], r[4], r[6], r[7]) >= 0
    ]
    rows = [("other", 7, 5, NOW, None, values[0][1])]
    offsets = {}
    for topic, value in values:
        partition = topic, rng.choice([0, 0, 0, 1, 2])
        offsets[partition] = offsets.get(partition, -1) + rng.choice(
            [1] * 20 + [2, 3, 63, 64, 65, 2**22, 2**33]
        )
        arrival_ts = _jitter_time(rng, at(rng.choice(["00:00", "11:00", "11:30"])))
        rows.append(
            (
                *partition,
                offsets[partition],
                arrival_ts,
                rng.choice([None, b"", b"k"]),
                maybe_corrupt(rng, value),
            )
        )
    return rows


def _packets(rng: Random) -> list[tuple]:
    rows = []
    for agent in ("a", "b", "c"):
        ts = at("11:50")
        for _ in range(40):
            ts += timedelta(
                microseconds=rng.choice(
                    [0, 1, 1, 400_000, 29_999_999, 30_000_000, 30_000_001]
                )
            )
            endpoints = (
                rng.choice([0, 2**32 - 1]),
                167_772_170,
                rng.choice([None, 0]),
                rng.choice([None, 65_535]),
            )
            rows.append(
                (
                    ts,
                    agent,
                    *endpoints,
                    rng.choice([0, 1, 6, 6, 17, 255]),
                    rng.choice([0, 60, 2**31 - 1]),
                )
            )
    return rows


def _minute_partials(rng: Random) -> list[tuple]:
    timestamps = [
        at(base) + timedelta(minutes=n)
        for base in ("2026-09-29 12:00", "00:00", "12:00")
        for n in range(-70, 70)
    ]
    return [
        (ts, rng.choice([0] + [1_000] * 30 + [90_000]), 2)
        for ts in timestamps
        if rng.random() < 0.7
    ]


def _logs(rng: Random, records: list[tuple]) -> list[tuple]:
    flow_lines = []
    for record in records[:120]:
        payload = {"link": {"bytes": 1}, **dict(zip(FIELDS, record))}
        payload["packets"] = rng.choice(
            [record[7]] * 9 + ["0012", "+1", "1.0", 1.0, True, 2**63, 2**63 // 1000]
        )
        payload["protocol"] = rng.choice([record[5]] * 9 + [6])
        flow_lines.append(
            rng.choice([""] * 9 + [" "])
            + LINE_PREFIX
            + json.dumps(payload)
            + rng.choice([""] * 8 + [" ", "x"])
        )
    containers = (
        ["/flow-agent-1"] * 5
        + ["/flow-sink-1"] * 5
        + ["/flow-agent-10", "/flow-sink-2"]
    )
    containers += [
        "flow-agent-1",
        "/Flow-agent-1",
        "/overflow-1",
        "//flow-1",
        "/",
        "",
        None,
    ]
    boundaries = [
        NOW,
        at("11:00:30"),
        at("11:50"),
        at("11:55"),
        NOW - timedelta(7),
        NOW - timedelta(9),
    ]
    lines = flow_lines + (JSON_LINES + NOT_JSON_OBJECTS + TEXT_LINES) * 8
    rows = [
        (
            _jitter_time(rng, rng.choice(boundaries)),
            rng.choice(containers),
            rng.choice(["stdout", None]),
            line,
        )
        for line in lines
    ]
    return rows + [
        (NOW, "/flow-agent-1", "stderr", line)
        for line in JSON_LINES + NOT_JSON_OBJECTS + TEXT_LINES
    ]


def _requests(rng: Random) -> list[tuple]:
    paths = (
        ["/api/v1/bandwidth-per-minute"] * 5
        + ["/api/v1/top-talkers"] * 2
        + ["/health", "/HEALTH", None]
    )
    param_values = [None, None, "1", "500", "501", "1023", "1440", "0" * 25 + "7"]
    param_values += ["1441", "0", "", "-5", "+5", "5 ", "5\n", "５", "9" * 25]
    rows = [
        (
            request_id,
            _jitter_time(rng, at(rng.choice(["00:00", "06:00", "12:00"]))),
            "flow-api-1",
            rng.choice(paths),
            rng.choice(param_values),
            rng.choice([True] * 6 + [False, None]),
            rng.choice([200, 403, 499, 500, None]),
            rng.choice(
                [
                    None,
                    0.0,
                    499.999,
                    500.0,
                    100 + rng.random() / 1000,
                    rng.random() * 900,
                ]
            ),
        )
        for request_id in range(500)
    ]
    return rows + [(500, NOW, "flow-api-1", "/metrics", None, None, None, None)]


def _samples(rng: Random) -> list[tuple]:
    special_values = [None, float("nan"), float("inf"), float("-inf")]
    values_by_metric = {
        "ingested_events_total": [0.0, 10.0, 10.0, 25.5, 900.0],
        "sink_queue_size": [0.0, 50_000.0, 50_000.5, 70_000.0, 90_000.0],
        "up": [0.0, 0.0, -0.0, 1.0, 1.0, 0.5],
    }
    series = [
        ("flow-sink-1", "", 150),
        ("flow-sink-1", "/x", 20),
        ("flow-sink-2", "", 30),
        ("z", "", 1),
    ]
    rows = []
    for metric, typical_values in values_by_metric.items():
        for instance, path, count in series:
            ts = at("11:50")
            for _ in range(count):
                rows.append(
                    (
                        ts,
                        metric,
                        instance,
                        path,
                        rng.choice(typical_values * 5 + special_values),
                    )
                )
                ts += rng.choice([5_000] * 6 + [1_000, 15_000, 120_000]) * MS
    return rows


def _spans(rng: Random) -> list[tuple]:
    rows = []
    for trace in range(25):
        span_count = 120 if trace == 1 else rng.randrange(1, 8)
        for span in range(span_count):
            parent = rng.choice(
                [None, "s0", "s0", f"s{span - 1}", f"s{rng.randrange(span_count)}"]
            )
            start = NOW + rng.randrange(-4, 12) * 500 * MS
            links = rng.choice(
                [
                    None,
                    [],
                    [None],
                    [f"t{rng.randrange(60)}"] * 2,
                    ["t1", None, f"t{rng.randrange(60)}"],
                ]
            )
            attrs = rng.choice(
                [
                    None,
                    {"row_count": 1, "fault": None},
                    {"row_count": None, "fault": ""},
                ]
            )
            names = rng.choice(["agent", "sink"]), rng.choice(
                ["publish", "insert", "tick", "Publish"]
            )
            rows.append(
                (
                    f"s{span}",
                    f"t{trace}",
                    parent,
                    *names,
                    start,
                    rng.choice([0, 7, 500_000, 4_000_000]),
                    attrs,
                    links,
                )
            )
    chain = [
        (
            f"c{n}",
            "deep",
            f"c{n - 1}" if n else None,
            "api",
            "call",
            NOW,
            100 - n,
            None,
            None,
        )
        for n in range(33)
    ]
    cycle = [
        (f"c{n}", "circle", f"c{(n + 1) % 3}", "api", "call", NOW, 5, None, None)
        for n in range(3)
    ]
    return rows + chain + cycle


def _geo_ranges(rng: Random) -> list[tuple]:
    rows = []
    for range_id in rng.sample(range(1000), 45):
        centre = int(IPv4Address(rng.choice(HOSTS)))
        first, last = (
            centre + sign * rng.choice([-1, 0, 0, 1, 90, 2**14, 2**25])
            for sign in (-1, 1)
        )
        bounds = [min(max(bound, 0), 2**32 - 1) for bound in (first, last)]
        coords = rng.choice([None, -90.0, -0.1, 0.0, 4.999, 90.0]), rng.choice(
            [None, -180.0, -5.0, 5.0, 180.0]
        )
        rows.append(
            (range_id, *bounds, rng.choice(["XA", "XB", "XC", "", None]), None, *coords)
        )
    return rows
