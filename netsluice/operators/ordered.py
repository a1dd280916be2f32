"""Order-dependent computations that never put all rows of one key into one task.

A window partitioned by key alone sorts a hot key on a single core. These operators split each key's
rows into ordered chunks, process the chunks in parallel, and pass only per-chunk aggregates across
chunk boundaries. In all of them `chunk` must be a non-decreasing expression of `order`, and `order`
must be unique within a key unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PairMeasure = Callable[[Column, Column], Column]

# Values are binned on a log scale; each bin has a relative width of about 1/4096.
_BINS_PER_LOG_UNIT = 4096


def aggregate_adjacent_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    sums: Mapping[str, PairMeasure],
    maxima: Mapping[str, PairMeasure] | None = None,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Pair each row with the previous row and aggregate the pairs per key and chunk.

    A measure takes the previous and current rows as structs. A pair belongs to the current row's
    chunk. The result has the keys, `chunk`, the chunk's `first` and `last` rows, the row-level
    aggregates in `totals`, and the sum or maximum of each measure (null for a chunk without pairs).
    """
    maxima = maxima or {}
    value_cols = [name for name in df.columns if name not in keys]

    def build_row_struct(field_expr: Callable[[str], Column]) -> Column:
        # Aggregating numeric fields individually lets Spark use hash aggregation; whole structs would prevent it.
        return F.struct(*(field_expr(name).alias(name) for name in value_cols))

    def apply_measure(measure: PairMeasure, row: Column) -> Column:
        return F.when(
            F.col("_earlier")[order].isNotNull(), measure(F.col("_earlier"), row)
        )

    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(order)
    current_row = build_row_struct(F.col)
    chunks_df = (
        df.withColumn("chunk", chunk)
        .withColumn(
            "_earlier", build_row_struct(lambda name: F.lag(name).over(chunk_window))
        )
        .groupBy(*keys, "chunk")
        .agg(
            build_row_struct(lambda name: F.min_by(name, order)).alias("first"),
            build_row_struct(lambda name: F.max_by(name, order)).alias("last"),
            *totals,
            *(
                F.sum(apply_measure(measure, current_row)).alias(name)
                for name, measure in sums.items()
            ),
            *(
                F.max(apply_measure(measure, current_row)).alias(name)
                for name, measure in maxima.items()
            ),
        )
    )
    merged_aggs = {
        name: F.greatest(name, apply_measure(measure, F.col("first")))
        for name, measure in maxima.items()
    }
    for name, measure in sums.items():
        boundary_value = apply_measure(measure, F.col("first"))
        merged_aggs[name] = F.coalesce(
            F.col(name) + boundary_value, name, boundary_value
        )
    lagged_df = chunks_df.withColumn(
        "_earlier", F.lag("last").over(Window.partitionBy(*keys).orderBy("chunk"))
    )
    return lagged_df.withColumns(merged_aggs).drop("_earlier")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `<name>_before`, the sum or maximum of each named column over the key's preceding rows."""
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    df = df.withColumn("_chunk", chunk)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        df.groupBy(*keys, "_chunk")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_chunks)
                for name, agg_func in agg_funcs.items()
            }
        )
        .dropna(how="all", subset=list(agg_funcs))
    )
    # Seed each chunk with a temporary leading row that holds the aggregates of all preceding chunks.
    seeded_df = df.withColumn("_real", F.lit(True)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.asc_nulls_first("_real"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        f"{name}_before": agg_func(name).over(preceding_rows)
        for name, agg_func in agg_funcs.items()
    }
    return seeded_df.withColumns(running_aggs).filter("_real").drop("_real", "_chunk")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    state: Column,
    value_col: str,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `state`.

    The result has the keys, `state`, the `first` and `last` position of the run, the position
    `following` it (null for a key's final run), its `length`, and the `peak` of `value_col`.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order)
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(chunk_window))
    segments_df = (
        df.withColumns({"_chunk": chunk, "state": state})
        .withColumns(
            {"_changed": state_changed, "following": F.lead(order).over(chunk_window)}
        )
        .withColumn("_piece", F.count_if("_changed").over(chunk_window))
        .groupBy(*keys, "_chunk", "_piece", "state")
        .agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.max_by("following", order).alias("following"),
            F.count("*").alias("length"),
            F.max(value_col).alias("peak"),
        )
    )
    # Only a chunk's first and last segments can continue in another chunk. These share one window partition
    # per key; every interior segment is already a complete run and gets its own partition.
    is_first_segment = F.col("_piece") == 1
    interior_id = F.when(~is_first_segment & F.isnotnull("following"), F.col("first"))
    merge_window = Window.partitionBy(*keys, "_alone").orderBy("first")
    continues_run = is_first_segment & F.col("state").eqNullSafe(
        F.lag("state").over(merge_window)
    )
    return (
        segments_df.withColumn("_alone", interior_id)
        .withColumns(
            {
                "_starts": ~continues_run,
                "following": F.coalesce(
                    "following", F.lead("first").over(merge_window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_starts").over(merge_window))
        .groupBy(*keys, "_alone", "_run", "state")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            F.sum("length").alias("length"),
            F.max("peak").alias("peak"),
        )
        .drop("_alone", "_run")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the non-negative `value_col` for each key.

    Percentile p is the value at rank ceil(n * p / 100) among the n non-null values. A histogram locates
    the bin containing each rank, and only that bin's distinct values are sorted. Duplicates are allowed.
    """
    bin_index = F.floor(F.log1p(value_col) * _BINS_PER_LOG_UNIT)
    value_counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .count()
        .withColumn("_band", bin_index)
    )
    key_window = Window.partitionBy(*keys)
    target_bins_df = (
        value_counts_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_all", F.sum("_size").over(key_window))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("_position", F.expr("(_all * _percent + 99) div 100 - _below"))
        .filter(F.col("_position").between(1, F.col("_size")))
    )
    reaches_rank = F.sum("count").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    ) >= F.col("_position")
    candidates_df = (
        value_counts_df.join(target_bins_df, [*keys, "_band"])
        .withColumn("_reached", reaches_rank)
        .filter("_reached")
    )
    return candidates_df.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("_percent") == percent, F.col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
