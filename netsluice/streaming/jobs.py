"""Shared streaming utilities: exactly-once batch writes to a store and graceful shutdown."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext, suppress
from datetime import timedelta
from threading import Event, Timer

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsluice.functions.times import MILLISECOND
from netsluice.sources.scratch import cached
from netsluice.store.tables import Store, Table
from netsluice.store.upkeep import compact_in_tiers
from netsluice.store.versions import ConflictError, Receipt

FLUSH_INTERVAL = timedelta(seconds=2)

# Pass as the flush interval to process all available data and then stop.
UNTIL_DRAINED = None

BATCHES_PER_COMPACTION = 100

# How long a stream retains the files it has replaced, so that in-flight readers can finish.
READER_GRACE_PERIOD = timedelta(hours=2)

# Spark sets this local property on the thread that runs a batch. The ID is stored in the checkpoint,
# so it survives restarts and changes exactly when batch IDs reset to 0.
_QUERY_ID = "sql.streaming.queryId"


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


def start_job(
    name: str,
    df: DataFrame,
    store: Store,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, Receipt], object],
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `write_batch` on every micro-batch. Restarting with the same `name` resumes from the checkpoint.

    `write_batch` must apply all its changes in one commit that includes the given receipt, so that a
    batch replayed after a crash is detected and not written twice. The job's `tables` are created if
    missing. They are compacted periodically, and files that this run wrote and later replaced are
    deleted to keep the file count bounded.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        if query_id is None:
            raise RuntimeError(
                "without the stream's id a repeated batch cannot be recognized"
            )
        receipt = Receipt(query_id, batch_id)
        if store.snapshot().holds(receipt):
            # Force evaluation: Spark saves operator state only for batches that have been computed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, receipt)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                with suppress(ConflictError):
                    compact_in_tiers(store, table)
            store.discard_own_retired(READER_GRACE_PERIOD)

    store.create(*tables)
    trigger = (
        {"availableNow": True}
        if flush_interval is None
        else {"processingTime": format_interval(flush_interval)}
    )
    return (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def stream_into(
    df: DataFrame,
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append `transform(batch)` to `table` for every micro-batch.

    For a rollup, each batch appends partial aggregates that are merged on read. This needs no streaming
    state or watermark, so arbitrarily late rows are included and batch cost does not grow with history.
    """

    def write_batch(batch: DataFrame, receipt: Receipt) -> None:
        # Cache when partitioning by day, which makes multiple passes over the rows.
        with (cached if table.day_of else nullcontext)(transform(batch)) as output_df:
            store.commit({table: output_df}, receipt=receipt)

    return start_job(
        table.name, df, store, [table], write_batch, flush_interval, output_mode
    )


def deduplicate_stream(df: DataFrame, state_ttl: timedelta | None = None) -> DataFrame:
    """Deduplicate a stream with a flat schema, keeping the first occurrence of each row.

    State is retained indefinitely by default. `state_ttl` bounds it, retaining each row for at least that
    long after it was read. Expiry uses processing time, not event time, so no row is dropped for being late.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    # Streaming deduplication shuffles without a map-side combine, so deduplicate each Arrow batch first.
    batch_deduped = df.mapInArrow(deduplicate_batches, df.schema)
    if state_ttl is None:
        return batch_deduped.dropDuplicates()
    watermarked = batch_deduped.withColumn(
        "_read_at", F.current_timestamp()
    ).withWatermark("_read_at", format_interval(state_ttl))
    return watermarked.dropDuplicatesWithinWatermark(df.columns).drop("_read_at")


def drain_and_stop(query: StreamingQuery, patience: timedelta | None = None) -> None:
    """Process all available input, then stop the query.

    Continuous input can block this call indefinitely. `patience` sets a timeout, after which the query is
    stopped and `TimeoutError` is raised. The next run stores the remaining input, including any in-flight batch.
    """
    timed_out = Event()

    def stop_on_timeout() -> None:
        timed_out.set()
        query.stop()

    timer = Timer(
        None if patience is None else patience.total_seconds(), stop_on_timeout
    )
    timer.start()
    try:
        query.processAllAvailable()
    finally:
        timer.cancel()
        query.stop()
    if timed_out.is_set():
        raise TimeoutError(
            f"stopped after {patience} with input left, which the next start will store"
        )
