from datetime import timedelta
from ipaddress import IPv4Address
from random import Random

import pytest

from netsluice.operators import graph
from netsluice.plans import graph as plans
from netsluice.schemas import STORED_FLOW
from netsluice.sources.scratch import ScratchSpace
from tests import brute_force
from tests.support import assert_same_rows, at, flow, read_table_rows


def host(host_id: int) -> str:
    return str(IPv4Address("10.0.0.0") + host_id)


def test_connected_components_match_reference(spark, data_dir):
    assert_same_rows(
        plans.host_components(spark, data_dir),
        brute_force.connected_components(read_table_rows(data_dir, "stored_flows")),
    )


def test_connected_components_across_partitions(spark, as_if_large):
    rng = Random(4)
    chain = [(node, node + 1) for node in range(400)]
    star = [(700, leaf) for leaf in range(500, 900)]
    sparse = [
        (rng.randrange(1_000, 1_500), rng.randrange(1_000, 1_500)) for _ in range(300)
    ]
    flows = [
        flow(src=host(src), dst=host(dst))
        for src, dst in chain + star + sparse + [(2_000, 2_000)]
    ]
    rng.shuffle(flows)
    components_df = graph.find_host_components(
        spark.createDataFrame(flows, STORED_FLOW), chunk_rows=100
    )
    assert_same_rows(components_df, brute_force.connected_components(flows))


def test_pagerank_matches_reference(spark, data_dir):
    expected = brute_force.page_rank(read_table_rows(data_dir, "stored_flows"))
    assert sum(score for _, score in expected) == pytest.approx(1)
    assert_same_rows(plans.host_importance(spark, data_dir), expected)


def test_pagerank_is_uniform_without_weighted_edges(spark):
    flows_df = spark.createDataFrame(
        [flow(size=0), flow(src="10.0.0.3", dst="10.0.0.3")], STORED_FLOW
    )
    assert_same_rows(
        graph.compute_host_pagerank(flows_df, iterations=2),
        [(host(host_id), 1 / 3) for host_id in (1, 2, 3)],
    )


def test_reachability_matches_reference(spark, data_dir):
    expected = brute_force.login_reach(
        read_table_rows(data_dir, "stored_flows"), "10.0.0.22", at("2026-09-16")
    )
    assert expected
    assert_same_rows(plans.remote_login_reach(spark, data_dir), expected)


def test_reachability_across_partitions(spark, as_if_large):
    rng, start = Random(6), at("00:00")
    chain = [(step + 1, step, step + 1) for step in range(300)]
    noise = [
        (rng.randrange(-5, 305), rng.randrange(380), rng.randrange(290, 400))
        for _ in range(300)
    ]
    flows = [
        flow(start + timedelta(seconds=offset), host(src), host(dst), port=22)
        for offset, src, dst in chain + noise
    ]
    reachable_df = graph.find_reachable_hosts(
        spark.createDataFrame(flows, STORED_FLOW), host(0), start, chunk_rows=150
    )
    assert_same_rows(reachable_df, brute_force.login_reach(flows, host(0), start))


def test_long_chain_converges_in_one_pass_with_auto_broadcast_disabled(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scratch_tables = []
    original_write = ScratchSpace.table
    monkeypatch.setattr(
        ScratchSpace,
        "table",
        lambda scratch, df: scratch_tables.append(df) or original_write(scratch, df),
    )
    flows = [
        flow(
            at("00:00") + timedelta(seconds=step + 1),
            host(step),
            host(step + 1),
            port=22,
        )
        for step in range(300)
    ]
    assert (
        graph.find_reachable_hosts(
            session.createDataFrame(flows, STORED_FLOW), host(0), at("00:00")
        ).count()
        == 300
    )
    assert len(scratch_tables) <= 6
