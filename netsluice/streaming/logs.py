"""Streaming jobs for container logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from netsluice.operators.logs import label_logs, log_level_counts
from netsluice.schemas import TEXT, TIME, columns
from netsluice.store.logs import LOGS
from netsluice.store.tables import Store, rollup_table
from netsluice.streaming.jobs import FLUSH_INTERVAL, stream_into

LOG_LEVELS = rollup_table(
    "log_levels",
    columns(hour_start=TIME, container=TEXT, log_level=TEXT),
    sums=("entries",),
)


def ship_logs(
    raw_logs: DataFrame, store: Store, flush_interval: timedelta | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Label incoming container logs and append them to `LOGS`."""
    return stream_into(label_logs(raw_logs), store, LOGS, flush_interval=flush_interval)


def stream_log_levels(
    raw_logs: DataFrame, store: Store, flush_interval: timedelta | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Maintain entry counts per hour, container and log level in `LOG_LEVELS`."""
    return stream_into(
        label_logs(raw_logs).drop("stream"),
        store,
        LOG_LEVELS,
        log_level_counts,
        flush_interval,
    )
