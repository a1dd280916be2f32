"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsluice import schemas
from netsluice.session import configure
from netsluice.sources.files import Folder

SCHEMAS = {
    "agent_records": schemas.AGENT_RECORD,
    "api_requests": schemas.API_REQUEST,
    "container_logs": schemas.CONTAINER_OUTPUT,
    "flow_messages": schemas.MESSAGE,
    "geo_ranges": schemas.GEO_RANGE,
    "metric_samples": schemas.METRIC_SAMPLE,
    "minute_partials": schemas.MINUTE_PARTIAL,
    "packet_headers": schemas.PACKET_HEADER,
    "source_labels": schemas.SOURCE_LABEL,
    "stored_flows": schemas.STORED_FLOW,
    "talker_partials": schemas.TALKER_TOTALS,
    "trace_spans": schemas.TRACE_SPAN,
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset in `data_dir`."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the dataset in `data_dir`, starting with its first file."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet file at `path` or, if `path` is a directory, the files that appear in it."""
    location = Folder(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, _, name = location.path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_in_order(
    df: DataFrame, arrival_col: str, path: str, deliveries: int
) -> Iterator[None]:
    """Replay recorded rows into the streaming input directory `path`, ordered by the timestamp in `arrival_col`.

    The directory is created immediately. Each step of the returned iterator then writes the next of
    `deliveries` batches of roughly equal size. Every row belongs to exactly one batch.
    """
    Folder(df.sparkSession, path).create()
    return (
        batch.write.mode("append").parquet(path)
        for batch in split_by_arrival_time(df, arrival_col, deliveries)
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` by the timestamp in `arrival_col` into up to `num_batches` consecutive, roughly equal batches."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.select(
            F.percentile_approx(F.unix_micros(arrival_col), quantiles, 100)
        ).first()[0]
        or []
    )
    after_bound = (
        [F.lit(True)]
        + [F.col(arrival_col) > F.timestamp_micros(F.lit(b)) for b in bounds]
        + [F.lit(False)]
    )
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in zip(after_bound, after_bound[1:])
    ]
