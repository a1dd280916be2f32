"""Validation and normalization of flow records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.network import ipv4_to_long, is_ipv4
from netsluice.functions.times import (
    MILLISECOND,
    as_utc,
    day_key,
    floor_time,
    parse_flow_ts,
)
from netsluice.functions.values import once
from netsluice.schemas import FLOW_FIELDS, RECORD

MAX_PORT = 65_535
MAX_COUNTER = 2**63 - 1


def _field_validation_rules() -> dict[str, tuple[Column, str]]:
    """Map each field, in validation order, to a predicate for non-null values and an error message."""

    def ipv4_rule(name: str) -> tuple[Column, str]:
        return is_ipv4(F.col(name)), "is not a dotted IPv4 address"

    def integer_rule(name: str, max_value: int) -> tuple[Column, str]:
        value = F.coalesce(F.col(name).try_cast("long"), F.lit(-1))
        return (
            value.between(0, max_value),
            f"is not a whole number from 0 to {max_value}",
        )

    return {
        "ts": (
            F.isnotnull("parsed_ts"),
            "is not an ISO 8601 time in the years 1900 to 2299",
        ),
        "src_ip": ipv4_rule("src_ip"),
        "dst_ip": ipv4_rule("dst_ip"),
        "src_port": integer_rule("src_port", MAX_PORT),
        "dst_port": integer_rule("dst_port", MAX_PORT),
        "protocol": (F.lit(True), ""),
        "bytes": integer_rule("bytes", MAX_COUNTER),
        "packets": integer_rule("packets", MAX_COUNTER),
    }


def validate_flow_records(records_df: DataFrame) -> DataFrame:
    """Add `parsed_ts` and `reject_reason`, which is null for records that are valid for storage.

    The reason starts with the name of the first invalid field. Ports and counters may be
    strings. Timestamps and addresses are neither trimmed nor repaired.
    """
    field_errors = [
        F.when(F.isnull(name), f"{name} is missing").when(
            ~is_valid, f"{name} {message}"
        )
        for name, (is_valid, message) in _field_validation_rules().items()
    ]
    parsed_df = records_df.withColumn("parsed_ts", once(parse_flow_ts(F.col("ts"))))
    return parsed_df.withColumn("reject_reason", F.coalesce(*field_errors))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, cast to the flow schema. Extra columns are preserved."""
    valid_df = validated_df.filter(F.isnull("reject_reason"))
    typed_cols = {
        field.name: F.col(field.name).cast(field.dataType) for field in RECORD
    } | {"ts": F.col("parsed_ts")}
    return valid_df.withColumns(typed_cols).drop("parsed_ts", "reject_reason")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original values, `bad_field` and `reject_reason`."""
    rejected_df = validated_df.filter(F.isnotnull("reject_reason"))
    return rejected_df.withColumn(
        "bad_field", F.substring_index("reject_reason", " ", 1)
    ).drop("parsed_ts")


def split_invalid_flows(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted flows and rejected records. Every record appears in exactly one output."""
    validated_df = validate_flow_records(records_df)
    return accepted(validated_df), get_rejected_records(validated_df)


def split_incomplete(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those with all eight fields non-null, valid or not, and the rest with a reject reason."""
    missing_field = F.coalesce(*(F.when(F.isnull(name), name) for name in FLOW_FIELDS))
    reject_cols = {
        "bad_field": missing_field,
        "reject_reason": F.concat(missing_field, F.lit(" is missing")),
    }
    return records_df.filter(missing_field.isNull()), records_df.filter(
        missing_field.isNotNull()
    ).withColumns(reject_cols)


def normalize_flows(records_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the valid records as typed flows with numeric addresses, `day` and an ingestion timestamp."""
    derived_cols = {
        "src_addr": ipv4_to_long("src_ip"),
        "dst_addr": ipv4_to_long("dst_ip"),
        "day": day_key("ts"),
    }
    return add_ingest_time(
        accepted(validate_flow_records(records_df)).withColumns(derived_cols), now
    )


def add_ingest_time(flows_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set `ingested_at`, truncated to milliseconds. It is a literal, so a retried task writes the same value."""
    return flows_df.withColumn(
        "ingested_at", floor_time(F.lit(as_utc(now)), MILLISECOND)
    )


def drop_self_flows(flows_df: DataFrame) -> DataFrame:
    """Keep only flows whose source and destination addresses differ."""
    return flows_df.filter(F.col("src_ip") != F.col("dst_ip"))
