"""Row key helpers that let an operator process a few narrow columns and join its results back to the input rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.operators.skew import is_broadcastable
from netsluice.sources.scratch import ScratchSpace

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the upper bits.
_PARTITION_OFFSET_BITS = 33


def nest_row(docs: DataFrame, *inputs: Column | str) -> DataFrame:
    """Select `inputs` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *inputs)


def unnest_row(nested_df: DataFrame, **outputs: Column | str) -> DataFrame:
    """Flatten the `row` struct and append `outputs`, dropping any original columns with the same names."""
    input_names = nested_df.schema["row"].dataType.names
    output_struct = F.struct(
        *(
            (F.col(c) if isinstance(c, str) else c).alias(name)
            for name, c in outputs.items()
        )
    )
    # Use positional aliases until the end, so original column names cannot collide with the operator's.
    names = {f"_{i}": name for i, name in enumerate([*input_names, *outputs])}
    replaced = [
        alias for alias, name in zip(names, input_names) if name.lower() in outputs
    ]
    flat_df = (
        nested_df.select("row", output_struct.alias("made"))
        .select("row.*", "made.*")
        .toDF(*names)
        .drop(*replaced)
    )
    return flat_df.toDF(*(names[alias] for alias in flat_df.columns))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each document in `row` and add its `text` (empty if null) and a unique `key` ordered by `doc_id`.

    IDs are used as keys if they are all unique and non-null. Otherwise the corpus is sorted and numbered once.
    """
    keyed_df = nest_row(docs, F.col("doc_id").cast("long").alias("key"))
    if not keyed_df.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
        order_by = [
            F.asc_nulls_last("key"),
            F.xxhash64("row.text"),
            F.xxhash64(F.col("row").cast("string")),
        ]
        keyed_df = with_row_number(
            keyed_df, order_by, ScratchSpace(docs.sparkSession)
        ).select("row", F.col("number").alias("key"))
    return keyed_df.withColumn("text", F.coalesce("row.text", F.lit("")))


def join_results(
    keyed_df: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized results to documents on `key`, broadcasting small results to avoid shuffling the texts."""
    return keyed_df.join(
        F.broadcast(results) if is_broadcastable(results) else results, "key", how
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    """Add `number`, a consecutive zero-based row number in sort order, without a single-partition shuffle."""
    sorted_df = scratch.table(
        sort_across_partitions(df, order_by).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn(
        "part", F.shiftright("place", _PARTITION_OFFSET_BITS)
    )
    row_number = F.col("rows_before") + F.col("place") % 2**_PARTITION_OFFSET_BITS
    return with_partition_offsets(sorted_df, rows_before=F.count("*")).select(
        *df.columns, row_number.alias("number")
    )


def sort_across_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so rows with equal sort keys can span partitions."""
    return (
        df.withColumn("origin", F.spark_partition_id())
        .orderBy(*order_by, "origin")
        .drop("origin")
    )


def with_partition_offsets(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add the exclusive prefix sum of each of the `aggregates`, ordered by the partition ID column `part`."""
    totals = (
        df.groupBy("part")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .toArrow()
        .sort_by("part")
    )
    offsets = {
        name: pa.array([0, *accumulate(totals[name].to_pylist())][:-1], pa.int64())
        for name in aggregates
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"part": totals["part"], **offsets})
    )
    return df.join(F.broadcast(offsets_df), "part")
