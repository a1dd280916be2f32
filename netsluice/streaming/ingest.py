"""Main ingestion job: consume flow messages, store them, and update both rollups."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netsluice.functions.times import as_utc
from netsluice.operators.messages import AVRO_TOPIC, validate_messages
from netsluice.sources.brokers import Broker
from netsluice.store.flows import FLOW_TABLES, store_messages
from netsluice.store.tables import Store
from netsluice.store.versions import Receipt
from netsluice.streaming.jobs import FLUSH_INTERVAL, start_job


def stream_ingest(
    broker: Broker,
    store: Store,
    topic: str = AVRO_TOPIC,
    wire_format: str = "avro",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    rewind_to: datetime | None = None,
    on_stored: Callable[[int], None] | None = None,
    consumer: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Consume `topic` into the flow store, starting from the earliest offset or the last checkpoint.

    `broker` provides the connection's security options. Missing tables are created. Each batch is
    written to the raw table, both rollups and the quarantine in one atomic commit, so stopping at
    any point causes no data loss or duplicates.

    `rewind_to` abandons a broken checkpoint and starts a new one at that arrival time; pass the
    same time again to resume from it. Messages already in the store are skipped, so it is safe to
    rewind too far. `on_stored` is called with the number of new messages after each commit,
    before Spark marks the batch as complete.

    Several sources can write to one store concurrently, even with the same topic name, if each has
    its own `consumer` name. Progress is tracked per consumer, and stored rows include the name.
    `now` overrides the ingestion timestamp, for replays of a recorded topic.
    """
    if consumer is not None and not re.fullmatch(r"[\w.-]+", consumer):
        raise ValueError(
            f"a consumer's name has only letters, digits and any of ._- unlike {consumer!r}"
        )

    def write_batch(batch: DataFrame, receipt: Receipt) -> None:
        stored_count = store_messages(store, batch, receipt, consumer, now)
        if on_stored:
            on_stored(stored_count)

    name = (
        f"ingest-{topic}"
        if rewind_to is None
        else f"ingest-{topic}-from-{as_utc(rewind_to):%Y%m%dT%H%M%S%f}"
    )
    messages = validate_messages(
        broker.stream([topic], since=rewind_to), {topic: wire_format}
    )
    return start_job(
        f"{consumer}@{name}" if consumer else name,
        messages,
        store,
        FLOW_TABLES,
        write_batch,
        flush_interval,
    )
