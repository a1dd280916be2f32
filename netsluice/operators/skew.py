"""Joins that keep tasks balanced when the join keys are skewed.

Spark's adaptive skew join does not apply when the other side is an aggregate on the join key,
which is the usual case here, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampType

SALT = "_salt"

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

# A key with more rows than this is split into salt buckets of about this size. Buckets grow
# when the full input would otherwise need more buckets than any cluster has cores.
ROWS_PER_SHARE = 100_000
_MAX_SHARES = 65_536

# Types whose values are deterministic across task retries, which floating-point sums may not be.
_EXACT_TYPES = (IntegralType, StringType, TimestampType)


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a salted join of `df`, which may have hot keys, to `table`, which has few rows per key.

    The result matches a regular inner, left, semi or anti join on `keys` and the optional
    `condition`. The rows of a hot key are spread over several tasks, each of which gets a copy of
    that key's rows from `table`.
    """
    hot_keys_df = find_hot_keys(df, keys)
    key_aliases = {key: f"_table_{key}" for key in (*keys, SALT)}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    replicated_df = replicate_for_salts(table, hot_keys_df, keys).withColumnsRenamed(
        key_aliases
    )
    return (
        salt_rows(df, hot_keys_df, keys)
        .join(replicated_df, join_conditions, how)
        .drop(SALT, *key_aliases.values())
    )


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_table_rows: int | None = None,
) -> DataFrame:
    """Join to a stored `table`, broadcasting it if it is small and using the salted `lookup` otherwise.

    For a narrow table, pass `max_table_rows`, an upper bound on its row count, to skip measuring its size.
    """
    if (
        is_broadcastable(table)
        if max_table_rows is None
        else fits_broadcast(max_table_rows)
    ):
        return df.join(F.broadcast(table), list(keys), how)
    return lookup(df, table, keys, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need salting, with the number of salt buckets for each.

    The bucket size is at least 1/65,536 of the rows, so there are fewer than 65,536 hot keys and they can be broadcast.
    """
    bucket_size = F.greatest(
        F.lit(ROWS_PER_SHARE), df.select(F.count("*") / _MAX_SHARES).scalar()
    )
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts_df.select(
        *keys, F.ceil(F.col("_rows") / bucket_size).cast("int").alias("_shares")
    ).filter("_shares > 1")


def salt_rows(df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    The salt is derived from the row's values and its input partition ID, which also spreads out
    duplicate rows. Unlike a random salt, it is deterministic across task retries.
    """
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = F.coalesce(
        F.pmod(
            F.hash(*hash_cols).cast("long") + F.spark_partition_id(), "_shares"
        ).cast("int"),
        F.lit(0),
    )
    return df.join(F.broadcast(hot_keys_df), list(keys), "left").select(
        *df.columns, salt.alias(SALT)
    )


def replicate_for_salts(
    table: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_shares") - 1, F.lit(0))))
    return table.join(F.broadcast(hot_keys_df), list(keys), "left").select(
        *table.columns, salts.alias(SALT)
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table can be broadcast, based on its row count and variable-length column sizes."""
    if not fits_broadcast(table.count()):
        return False
    var_length_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType | TimestampType)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in var_length_cols))
    )
    return (
        not var_length_cols
        or (table.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    )


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Broadcast a table that has a fixed, small number of rows per date.

    Valid timestamps span 146,097 days, so the table's size is bounded regardless of traffic volume.
    Shuffling by date instead would put each entire day into one task.
    """
    return F.broadcast(df)
