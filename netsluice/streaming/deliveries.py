"""Stateful streaming jobs that track the delivery of individual messages.

A matching row can arrive arbitrarily late, so these jobs set no watermark by default. Their state
is stored in RocksDB, partitioned across the executors, and each batch accesses only its own keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsluice.functions.times import micros_between
from netsluice.operators.traces import extract_delivery_events
from netsluice.schemas import BIGINT, BINARY, TEXT, TIME, columns
from netsluice.store.tables import Store, Table, rollup_table
from netsluice.streaming.jobs import FLUSH_INTERVAL, deduplicate_stream, stream_into

UNIQUE_MESSAGES = Table(
    "unique_messages", columns(topic=TEXT, msg_key=BINARY, msg_value=BINARY)
)

# A trace is re-emitted whenever a span updates it. Its timestamps only decrease and its count only increases.
DELIVERIES = rollup_table(
    "trace_deliveries",
    columns(trace_id=TEXT),
    minima=columns(published_at=TIME, stored_at=TIME),
    maxima=columns(inserts=BIGINT),
)


def deduplicate_messages(
    messages: DataFrame,
    store: Store,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate messages by topic, key and value, and append them to `UNIQUE_MESSAGES`.

    State is retained indefinitely by default. If producers retry for a limited time, set `remember`
    to expire a message's state that long after it was read. A duplicate arriving after expiry is emitted
    again, but a new message is never dropped, however late it is.
    """
    payloads = messages.filter(F.isnotnull("msg_value")).select(
        *UNIQUE_MESSAGES.schema.names
    )
    return stream_into(
        deduplicate_stream(payloads, remember),
        store,
        UNIQUE_MESSAGES,
        flush_interval=flush_interval,
    )


def match_deliveries(
    spans: DataFrame, store: Store, flush_interval: timedelta | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Write a trace to `DELIVERIES` once both its publish span and an insert span linked to it have arrived."""
    traces = (
        deduplicate_stream(extract_delivery_events(spans).drop("faulty"))
        .groupBy("trace_id")
        .agg(
            F.min("published_at").alias("published_at"),
            F.min("stored_at").alias("stored_at"),
            F.count("stored_at").alias("inserts"),
        )
    )
    matched = traces.dropna(subset=["published_at", "stored_at"])
    return stream_into(
        matched, store, DELIVERIES, flush_interval=flush_interval, output_mode="update"
    )


def delivery_delays(store: Store) -> DataFrame:
    """Return the matched traces with their publish-to-store latency in microseconds."""
    delay = micros_between("published_at", "stored_at").alias("delay_us")
    return store.merged(DELIVERIES).select(
        "trace_id", "published_at", "stored_at", delay, "inserts"
    )
