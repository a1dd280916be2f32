"""Repartitioning for writes to day-partitioned tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from netsluice.functions.times import day_key

_MIN_FILE_ROWS = 50_000
_MAX_TASK_ROWS = 10_000_000
# Opening a file takes about as long as writing this many rows.
_FILE_COST_ROWS = 5_000
# Approximate slowdown factor from sampling and shuffling rows before a write.
_SHUFFLE_SLOWDOWN = 1.4


def task_load_aggs(time_column: Column | str) -> list[Column]:
    """Return aggregate expressions for the number of `rows` and `files` a task would write."""
    return [
        F.count("*").alias("rows"),
        F.size(F.collect_set(day_key(time_column))).alias("files"),
    ]


def repartition_by_day(
    df: DataFrame, time_column: str, task_loads: Sequence[Row] | None = None
) -> DataFrame:
    """Repartition `df` for a day-partitioned write, balancing tasks and limiting small files.

    Rows in arrival order are usually distributed well enough to skip the shuffle. The decision uses
    each partition's `task_load_aggs`, which cost a scan of the time column unless `task_loads` is
    provided. Load is measured in rows because Spark would use compressed bytes, which greatly
    underestimate a large number of identical rows.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    if task_loads is None:
        task_loads = (
            with_partition_id.groupBy("_origin")
            .agg(*task_load_aggs(time_column))
            .collect()
        )
    row_count = sum(load.rows for load in task_loads)
    if not row_count:
        return df.limit(0)

    min_files = max(load.files for load in task_loads)
    extra_files = sum(load.files for load in task_loads) - min_files
    max_task_cost = max(load.rows + load.files * _FILE_COST_ROWS for load in task_loads)
    total_cost = row_count + min_files * _FILE_COST_ROWS
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(min(total_cost / _MIN_FILE_ROWS, parallelism), row_count / _MAX_TASK_ROWS)
    )
    shuffled_task_cost = (
        _SHUFFLE_SLOWDOWN * total_cost / num_partitions + _MIN_FILE_ROWS
    )
    if (
        max_task_cost <= shuffled_task_cost
        and extra_files * _MIN_FILE_ROWS <= row_count
    ):
        return df
    # A low-volume day gets one file; a high-volume day gets many, covering consecutive time ranges.
    # Days are hashed so that one task does not open every file in a long run of low-volume days. The
    # input partition ID breaks ties, avoiding skew when most rows share a timestamp.
    return with_partition_id.repartitionByRange(
        num_partitions, F.xxhash64(day_key(time_column)), time_column, "_origin"
    ).drop("_origin")
