"""Shared plan utilities: the as-of timestamp, input readers and SQL helpers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice.sources.brokers import FolderBroker
from netsluice.sources.datasets import read_table, table_path
from netsluice.sources.scratch import new_output_path
from netsluice.store.tables import Store

AS_OF = datetime(2026, 9, 30, 12, 0, 30, tzinfo=UTC)


def create_scratch_store(spark: SparkSession, now: datetime = AS_OF) -> Store:
    """Create an empty store in the shared scratch directory, using `now` as its write timestamp."""
    return Store(spark, new_output_path(spark, "store"), now)


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw flows."""
    return read_table(spark, data_dir, "stored_flows")


def read_minute_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's per-minute partial aggregates, matching the stored rollup's schema."""
    return read_table(spark, data_dir, "minute_partials").withColumnRenamed(
        "minute_start", "minute"
    )


def open_dataset_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    """Return a broker for reading the dataset's messages."""
    return FolderBroker(spark, table_path(data_dir, "flow_messages"))


def address_number_sql(address: str) -> str:
    """Build a SQL expression that converts a dotted-decimal IPv4 address to an integer."""
    return (
        "("
        + " + ".join(
            f"split_part({address}, '.', {n})::BIGINT * {256 ** (4 - n)}"
            for n in (1, 2, 3, 4)
        )
        + ")"
    )


def dotted_sql(number: str) -> str:
    """Build a SQL expression that converts an integer to a dotted-decimal IPv4 address."""
    return (
        "concat_ws('.', "
        + ", ".join(f"(({number}) >> {shift}) & 255" for shift in (24, 16, 8, 0))
        + ")"
    )
