"""Split a corpus into contiguous shards of roughly equal byte size using a global prefix sum."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.corpus import (
    nest_row,
    sort_across_partitions,
    unnest_row,
    with_partition_offsets,
)
from netsluice.sources.scratch import materialize

register_pickle_by_value(__name__)

DEFAULT_NUM_SHARDS = 8

# Limits the size of the two broadcast tables that have one row per shard.
MAX_SHARDS = 1_000_000


def stored_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one byte for the trailing separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (a consecutive zero-based index within the shard), balancing shards by `size`.

    Documents are sorted by `group`, then by id. The default group is a hash of the text, which mixes sources
    and co-locates identical texts. Per-partition prefix sums are combined with partition totals to get global
    offsets, which are split at equal intervals. A group that spans a shard boundary is kept intact unless it
    is larger than the largest document, so a shard never deviates from its target by more than the size of
    that document.

    Sizes must be positive. By default a null or empty text has size 1. Duplicate rows get separate slots,
    and some shards stay empty if there are too few documents.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    size = stored_size() if size is None else size
    group = F.xxhash64("text") if group is None else group
    sorted_docs = sort_across_partitions(
        nest_row(docs, size.cast("long").alias("size"), group.alias("group")),
        ["group", "row.doc_id"],
    )
    running_sums_udf = F.arrow_udf(
        _running_sums, "rank long, start long"
    ).asNondeterministic()
    local_offsets = materialize(
        sorted_docs.withColumn("local", running_sums_udf("size")).withColumn(
            "part", F.spark_partition_id()
        )
    )
    total_size, max_doc_size = local_offsets.select(
        F.sum("size"), F.max("size")
    ).first()
    df = with_partition_offsets(
        local_offsets, rows_before=F.count("*"), bytes_before=F.sum("size")
    ).withColumns(
        {
            "rank": F.expr("rows_before + local.rank"),
            "start": F.expr("bytes_before + local.start"),
        }
    )

    def get_midpoint_shard(start: Column, end: Column) -> Column:
        scaled = (start + end).cast("decimal(20)") * shards
        return F.call_function("div", scaled, F.lit(2 * (total_size or 1))).cast("int")

    start = F.col("start")
    end = F.col("start") + F.col("size")
    boundary_groups = df.filter(
        get_midpoint_shard(start, start) != get_midpoint_shard(end, end)
    ).select("group")
    intact_groups = (
        df.join(F.broadcast(boundary_groups), "group", "semi")
        .groupBy("group")
        .agg(
            get_midpoint_shard(F.min(start), F.max(end)).alias("group_shard"),
            F.sum("size").alias("group_size"),
        )
        .filter(F.col("group_size") <= F.lit(max_doc_size))
    )
    df = df.join(F.broadcast(materialize(intact_groups)), "group", "left")
    df = df.withColumn(
        "shard", F.coalesce("group_shard", get_midpoint_shard(start, end))
    )
    shard_start_ranks = df.groupBy("shard").agg(F.min("rank").alias("first"))
    return unnest_row(
        df.join(F.broadcast(shard_start_ranks), "shard"),
        shard="shard",
        slot=F.col("rank") - F.col("first"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. Rows are already ordered, so no shuffle is needed."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the number of rows and bytes preceding each row in its partition (exclusive prefix sums)."""
    row_offset = byte_offset = 0
    for batch in batches:
        sizes = batch.to_numpy()
        ranks = row_offset + np.arange(len(sizes))
        starts = byte_offset + np.cumsum(sizes) - sizes
        yield pa.StructArray.from_arrays([ranks, starts], ["rank", "start"])
        row_offset = row_offset + len(sizes)
        byte_offset = byte_offset + sizes.sum()
