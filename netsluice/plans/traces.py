"""Reports from trace spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import traces
from netsluice.plans.common import create_scratch_store
from netsluice.sources.datasets import read_table, stream_table
from netsluice.streaming.deliveries import delivery_delays, match_deliveries
from netsluice.streaming.jobs import UNTIL_DRAINED

_SPANS = """
SELECT DISTINCT *, epoch_us(started_at) AS from_us, epoch_us(started_at) + duration_us AS until_us FROM trace_spans
"""


def trace_hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operation's latency and self time (time not covered by child spans)."""
    return traces.hop_latency(read_table(spark, data_dir, "trace_spans"))


TRACE_HOP_LATENCY_SQL = f"""
WITH spans AS ({_SPANS}),
edges AS (
    SELECT p.trace_id, p.span_id, least(greatest(unnest([c.from_us, c.until_us]), p.from_us), p.until_us) AS moment,
           unnest([1, -1]) AS change
    FROM spans p JOIN spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id),
covered AS (
    SELECT trace_id, span_id, sum(until_next) FILTER (children > 0) AS covered_us
    FROM (SELECT *, sum(change) OVER span AS children, lead(moment) OVER span - moment AS until_next FROM edges
          WINDOW span AS (PARTITION BY trace_id, span_id ORDER BY moment))
    GROUP BY ALL)
SELECT service_name, span_name, count(*) AS spans, count(attrs.fault) AS faults,
       list_sort(list(duration_us))[(count(*) * 50 + 99) // 100] AS p50_us,
       list_sort(list(duration_us))[(count(*) * 99 + 99) // 100] AS p99_us,
       sum(duration_us)::BIGINT AS total_us, sum(duration_us - coalesce(covered_us, 0))::BIGINT AS own_us
FROM spans LEFT JOIN covered USING (trace_id, span_id) GROUP BY 1, 2
"""


def trace_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that an agent published but that no insert span links to."""
    return traces.find_lost_messages(read_table(spark, data_dir, "trace_spans"))


TRACE_LOST_MESSAGES_SQL = f"""
SELECT trace_id, min(started_at) AS published_at, count(*) AS attempts, count(attrs.fault) AS failed_attempts
FROM ({_SPANS})
ANTI JOIN (SELECT unnest(linked_traces) AS trace_id FROM trace_spans WHERE span_name = 'insert') USING (trace_id)
WHERE span_name = 'publish' GROUP BY 1
"""


def trace_critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's critical path, following the last child span to finish at each level."""
    return traces.find_critical_paths(read_table(spark, data_dir, "trace_spans"))


TRACE_CRITICAL_PATHS_SQL = f"""
WITH RECURSIVE spans AS ({_SPANS}),
last_children AS (
    SELECT * FROM spans
    QUALIFY row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY until_us DESC, span_id) = 1),
paths AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS depth, span_name, duration_us
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT c.trace_id, c.span_id, root_span_id, depth + 1, c.span_name, c.duration_us
    FROM paths p JOIN last_children c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id)
SELECT * FROM paths
"""


def stream_trace_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match publish spans to insert spans in a streaming job and return each record's delivery delay."""
    store = create_scratch_store(spark)
    match_deliveries(
        stream_table(spark, data_dir, "trace_spans"), store, UNTIL_DRAINED
    ).awaitTermination()
    return delivery_delays(store)


STREAM_TRACE_DELIVERIES_SQL = f"""
WITH published AS (SELECT trace_id, min(started_at) AS published_at FROM trace_spans WHERE span_name = 'publish'
                   GROUP BY 1),
claimed AS (
    SELECT linked AS trace_id, min(until_us) AS stored_us, count(DISTINCT (trace_id, span_id)) AS inserts
    FROM (SELECT *, unnest(linked_traces) AS linked FROM ({_SPANS}) WHERE span_name = 'insert') GROUP BY linked)
SELECT trace_id, published_at, timezone('UTC', make_timestamp(stored_us)) AS stored_at,
       stored_us - epoch_us(published_at) AS delay_us, inserts
FROM published JOIN claimed USING (trace_id)
"""
