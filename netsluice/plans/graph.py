"""Graph analytics over host-to-host traffic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from netsluice.operators import graph
from netsluice.plans.common import read_flows


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host graph."""
    return graph.find_host_components(read_flows(spark, data_dir))


def host_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by traffic-weighted PageRank."""
    return graph.compute_host_pagerank(read_flows(spark, data_dir))


def remote_login_reach(
    spark: SparkSession,
    data_dir: str,
    origin: str = "10.0.0.22",
    since: datetime = datetime(2026, 9, 16, tzinfo=UTC),
) -> DataFrame:
    """Find the hosts reachable from a compromised `origin` by lateral movement over remote logins."""
    return graph.find_reachable_hosts(read_flows(spark, data_dir), origin, since)
