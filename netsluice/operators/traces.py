"""Analytics over trace spans. The input may contain duplicate spans, which are counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.operators.ordered import exact_percentiles, with_preceding_aggregates
from netsluice.operators.skew import lookup
from netsluice.sources.scratch import materialize

OPERATION_KEYS = ["service_name", "span_name"]


def _end_us() -> Column:
    return F.unix_micros("started_at") + F.col("duration_us")


def join_trace_summaries(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join each trace's span count, start time and duration on `trace_id`. Unmatched rows get a span count of 0."""
    summaries_df = spans_df.groupBy("trace_id").agg(
        F.count_distinct("span_id").alias("span_count"),
        F.min("started_at").alias("trace_start"),
        (F.max(_end_us()) - F.unix_micros(F.min("started_at"))).alias("trace_us"),
    )
    return lookup(df, summaries_df, ["trace_id"]).fillna(0, ["span_count"])


def hop_latency(spans_df: DataFrame) -> DataFrame:
    """Compute exact duration percentiles, total time and self time (time with no child running) per operation."""
    deduped_df = materialize(
        spans_df.select(
            "trace_id",
            "span_id",
            "parent_span_id",
            *OPERATION_KEYS,
            "duration_us",
            F.unix_micros("started_at").alias("start"),
            _end_us().alias("end"),
            F.isnotnull("attrs.fault").alias("faulty"),
        ).distinct()
    )
    totals_df = deduped_df.groupBy(*OPERATION_KEYS).agg(
        F.count("*").alias("spans"),
        F.count_if("faulty").alias("faults"),
        F.sum("duration_us").alias("total_us"),
    )
    percentiles_df = exact_percentiles(
        deduped_df, OPERATION_KEYS, "duration_us", {"p50_us": 50, "p99_us": 99}
    )
    self_time_us = F.col("total_us") - F.coalesce("covered_us", F.lit(0))
    report_df = totals_df.join(percentiles_df, OPERATION_KEYS).join(
        _time_in_children(deduped_df), OPERATION_KEYS, "left"
    )
    return report_df.select(
        *OPERATION_KEYS,
        "spans",
        "faults",
        "p50_us",
        "p99_us",
        "total_us",
        self_time_us.alias("own_us"),
    )


def _time_in_children(spans_df: DataFrame) -> DataFrame:
    """Sum the span time covered by at least one child span, in microseconds per operation."""
    parent_keys = ["trace_id", "parent_span_id"]
    children_df = spans_df.filter(F.col("parent_span_id") != F.col("span_id")).select(
        *parent_keys, "start", "end"
    )
    parents_df = spans_df.select(
        "trace_id", "span_id", *OPERATION_KEYS, "start", "end"
    ).toDF(*parent_keys, *OPERATION_KEYS, "from", "until")
    overlap_start = F.greatest("start", "from")
    overlap_end = F.least("end", "until")
    overlaps_df = (
        lookup(
            children_df,
            parents_df,
            parent_keys,
            "inner",
            condition=overlap_start < overlap_end,
        )
        .groupBy(*parent_keys, *OPERATION_KEYS, overlap_start.alias("start"))
        .agg(F.max(overlap_end).alias("end"))
    )
    # Sweep children by start time, counting only time past the latest preceding end so overlaps count once.
    sweep_df = with_preceding_aggregates(
        overlaps_df,
        parent_keys,
        ["start"],
        chunk=F.shiftright("start", 20),
        maxima=["end"],
    )
    newly_covered_us = F.greatest(
        F.col("end") - F.greatest("start", "end_before"), F.lit(0)
    )
    return sweep_df.groupBy(*OPERATION_KEYS).agg(
        F.sum(newly_covered_us).alias("covered_us")
    )


def extract_delivery_events(spans_df: DataFrame) -> DataFrame:
    """Extract per-trace delivery events from publish and insert spans. Supports batch and streaming input.

    A publish span sets `published_at` for its own trace, and an insert span sets `stored_at` for
    each linked trace. `span_trace_id` and `span_id` identify the reporting span.
    """
    is_publish = F.col("span_name") == "publish"
    events_df = spans_df.filter(F.col("span_name").isin("publish", "insert")).select(
        F.col("trace_id").alias("span_trace_id"),
        "span_id",
        F.isnotnull("attrs.fault").alias("faulty"),
        F.when(is_publish, F.col("started_at")).alias("published_at"),
        F.when(~is_publish, F.timestamp_micros(_end_us())).alias("stored_at"),
        F.explode(
            F.when(is_publish, F.array("trace_id")).otherwise(F.col("linked_traces"))
        ).alias("trace_id"),
    )
    return events_df.filter(F.isnotnull("trace_id"))


def find_lost_messages(spans_df: DataFrame) -> DataFrame:
    """Find traces that were published but never linked by an insert span."""
    publish_span_id = F.when(F.isnotnull("published_at"), F.col("span_id"))
    return (
        extract_delivery_events(spans_df)
        .select("trace_id", publish_span_id.alias("attempt"), "published_at", "faulty")
        .distinct()
        .groupBy("trace_id")
        .agg(
            F.min("published_at").alias("published_at"),
            F.count("*").alias("attempts"),
            F.count_if("faulty").alias("failed_attempts"),
            F.bool_or(F.isnull("attempt")).alias("claimed"),
        )
        .filter(~F.col("claimed"))
        .drop("claimed")
    )


def find_critical_paths(spans_df: DataFrame) -> DataFrame:
    """Return the spans on each root's critical path, following the last-finishing child at each level.

    Keeping only each span's last child leaves linear chains with no hot keys. Each span's root is
    then resolved by pointer doubling, in O(log depth) joins.
    """
    span_cols = ["span_id", "span_name", "duration_us"]
    is_root = F.isnull("parent_span_id")
    # `anchor` is the ancestor pointer. A root forms its own group and points to itself; other spans point to their parent.
    sibling_groups = spans_df.groupBy(
        "trace_id",
        is_root.alias("rooted"),
        F.coalesce("parent_span_id", "span_id").alias("anchor"),
    )
    last_child = F.min(F.struct(-_end_us(), *span_cols)).alias("span")
    nodes_df = sibling_groups.agg(last_child).select(
        "trace_id", *(f"span.{name}" for name in span_cols), "anchor", "rooted"
    )
    nodes_df = materialize(nodes_df.withColumn("depth", (~F.col("rooted")).cast("int")))

    resolved_dfs = []
    while True:
        resolved_dfs.append(nodes_df.filter("rooted"))
        pending_df = nodes_df.filter(~F.col("rooted"))
        # Depths are contiguous: if no span reached a root in this iteration, the remaining ones never will.
        if not nodes_df.select(F.bool_or("rooted") & ~F.bool_and("rooted")).first()[0]:
            break
        ancestors_df = reduce(DataFrame.union, resolved_dfs, pending_df).selectExpr(
            "trace_id", "span_id AS anchor", "struct(anchor, rooted, depth) AS above"
        )
        nodes_df = materialize(
            pending_df.join(ancestors_df, ["trace_id", "anchor"]).select(
                "trace_id",
                *span_cols,
                "above.anchor",
                "above.rooted",
                F.expr("depth + above.depth AS depth"),
            )
        )
    paths_df = reduce(DataFrame.union, resolved_dfs).withColumnRenamed(
        "anchor", "root_span_id"
    )
    return paths_df.select(
        "trace_id", "span_id", "root_span_id", "depth", "span_name", "duration_us"
    )
