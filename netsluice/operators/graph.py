"""Graph algorithms over host-to-host traffic: connected components, PageRank and reachability.

Iterations are saved to the shared checkpoint directory and cleaned up at the end. This keeps lineage
short, so losing an executor costs at most a few iterations.
"""

from __future__ import annotations

import math
from datetime import datetime
from functools import reduce
from ipaddress import IPv4Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.batches import CHUNK_ROWS, register_pickle_by_value
from netsluice.functions.network import ipv4_to_long, long_to_ipv4
from netsluice.functions.times import as_utc
from netsluice.operators.components import label_connected_components, index_endpoints
from netsluice.operators.skew import (
    SALT,
    replicate_for_salts,
    find_hot_keys,
    lookup,
    salt_rows,
)
from netsluice.sources.scratch import ScratchSpace, cached, materialize

SSH_PORT = 22

_UNREACHED_TIME = np.iinfo(np.int64).max
_LOGINS_PER_BLOCK = 2_048
_HOPS_PER_TABLE = 5

register_pickle_by_value(__name__)


def _numeric_endpoints() -> list[Column]:
    return [ipv4_to_long("src_ip").alias("src"), ipv4_to_long("dst_ip").alias("dst")]


def find_host_components(flows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each host with the lowest IP address and the size of its connected component."""
    labels = label_connected_components(
        flows.select(*_numeric_endpoints()),
        ScratchSpace(flows.sparkSession),
        chunk_rows,
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("component_size")
    )
    return lookup(labels, components, ["label"]).select(
        long_to_ipv4("node").alias("ip"),
        long_to_ipv4("lowest").alias("component_ip"),
        "component_size",
    )


def compute_host_pagerank(
    flows: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute host PageRank over a fixed number of iterations, with edges weighted by bytes.

    Each iteration gives a host a uniform base score plus its incoming contributions, and the base
    depends on a global sum. Because the update is linear, a unit score per host is propagated first,
    without waiting for any global sum. The final score is the sum of the contributions at each hop
    count, each multiplied by the base score of the iteration it originated in.
    """
    edges = flows.groupBy("src_ip", "dst_ip").agg(F.sum("bytes").alias("weight"))
    with ScratchSpace(flows.sparkSession) as scratch:
        edges = scratch.table(
            edges.select(*_numeric_endpoints(), "weight").toDF("host", "peer", "weight")
        )
        hosts = edges.select(
            F.explode(F.array("host", "peer")).alias("host")
        ).distinct()
        unit_scores = hosts.withColumn("amount", F.lit(1.0))
        contribs = _propagate_scores(
            edges.filter("host != peer AND weight > 0"),
            unit_scores,
            iterations,
            damping,
            scratch,
        )

        hop_totals = dict(contribs.groupBy("hops").sum("amount").collect())
        base_scores: list[float] = []
        for _ in range(iterations + 1):
            # Base scores are ordered newest first. Each evenly distributes the mass needed for the scores to sum to 1.
            propagated_mass = sum(
                base * hop_totals.get(hops, 0.0)
                for hops, base in enumerate(base_scores, 1)
            )
            base_scores.insert(0, (1 - propagated_mass) / hop_totals.get(0, 1.0))
        scores = contribs.groupBy("host").agg(
            F.sum(F.col("amount") * F.lit(base_scores)[F.col("hops")]).alias("score")
        )
        return materialize(scores.select(long_to_ipv4("host").alias("ip"), "score"))


def _propagate_scores(
    edges: DataFrame,
    scores: DataFrame,
    hops: int,
    damping: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Propagate scores along weighted edges and return the `amount` per `host` at each hop from 0 to `hops`.

    Edges are cached and co-partitioned with each hop's aggregated output, so only scores are shuffled.
    A hot host's outgoing edges are salted across tasks, and its incoming edges are aggregated map-side.
    """
    hot_keys = scratch.table(find_hot_keys(edges, ["host"]))
    is_skewed = not hot_keys.isEmpty()
    out_weights = edges.groupBy("host").agg(F.sum("weight").alias("sent"))
    join_key = ["host", SALT] if is_skewed else ["host"]

    def prepare_for_join(per_host: DataFrame) -> DataFrame:
        return (
            replicate_for_salts(per_host, hot_keys, ["host"]) if is_skewed else per_host
        ).hint("shuffle_hash")

    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (salt_rows(edges, hot_keys, ["host"]) if is_skewed else edges).repartition(
        num_partitions, *join_key
    )
    share = (damping * F.col("weight") / F.col("sent")).alias("share")
    checkpoints = []
    pending = [scores.withColumn("hops", F.lit(0))]
    with cached(
        edges.join(prepare_for_join(out_weights), join_key).select(
            *join_key, "peer", share
        )
    ) as shares:
        for hop in range(1, hops + 1):
            contribs = (
                shares.join(prepare_for_join(scores), join_key)
                .groupBy("peer")
                .agg(F.expr("sum(amount * share)"))
            )
            scores = contribs.toDF("host", "amount").filter("host IS NOT NULL")
            pending.append(scores.withColumn("hops", F.lit(hop)))
            if hop % _HOPS_PER_TABLE == 0 or hop == hops:
                checkpoints.append(scratch.table(reduce(DataFrame.union, pending)))
                scores, pending = (
                    checkpoints[-1].filter(F.col("hops") == hop).drop("hops"),
                    [],
                )
    return reduce(DataFrame.union, checkpoints + pending)


def find_reachable_hosts(
    flows: DataFrame,
    origin: str,
    since: datetime,
    port: int = SSH_PORT,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Find hosts reachable from `origin` through chains of remote logins with strictly increasing timestamps.

    Chains only move forward in time, so logins are range-partitioned into time slices, each traversed
    by one task. Slices are resolved in batches of one per core and are not traversed again afterwards.
    This takes one iteration per slice that a chain crosses rather than one per login.
    """
    spark = flows.sparkSession
    origin_id = int(IPv4Address(origin))
    is_login = (F.col("protocol") == "TCP") & (F.col("dst_port") == port)
    logins = flows.filter(
        is_login & (F.col("ts") > as_utc(since)) & (F.col("dst_ip") != origin)
    )
    with ScratchSpace(spark) as scratch:
        logins = scratch.table(
            logins.select(
                F.unix_micros("ts").alias("at"), *_numeric_endpoints()
            ).distinct()
        )
        num_slices = max(1, math.ceil(logins.count() / chunk_rows))
        cores = spark.sparkContext.defaultParallelism
        partitioned = logins.repartitionByRange(num_slices, "at", "src", "dst")
        logins = scratch.table(partitioned.withColumn("slice", F.spark_partition_id()))
        reached = spark.range(origin_id, origin_id + 1, numPartitions=1).toDF("src")
        reached = reached.withColumn("reached", F.unix_micros(F.lit(as_utc(since))))
        for first in range(0, num_slices, cores):
            batch = logins.filter(F.col("slice").between(first, first + cores - 1))
            reached = scratch.table(
                reached.union(
                    _resolve_first_arrivals(
                        batch, min(cores, num_slices - first), reached, scratch
                    )
                )
            )

        reachable_logins = lookup(
            logins, reached, ["src"], "inner", condition=F.col("reached") < F.col("at")
        )
        earliest = F.min(
            F.struct(
                F.timestamp_micros("at").alias("reached_at"),
                long_to_ipv4("src").alias("via_ip"),
            )
        )
        first_logins = reachable_logins.groupBy("dst").agg(earliest.alias("login"))
        return materialize(
            first_logins.select(long_to_ipv4("dst").alias("ip"), "login.*")
        )


def _resolve_first_arrivals(
    logins: DataFrame, num_slices: int, visited: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the hosts first reached in a batch of consecutive slices, given those already `visited`.

    Each host is sent once to each slice where it is a login source, so busy hosts do not become hot keys.
    """
    slice_sources = logins.select(F.col("slice").alias("in_slice"), "src").distinct()
    discovered, frontier = visited.limit(0), visited
    for _ in range(num_slices):
        candidates = logins.filter(
            F.col("at") > frontier.select(F.min("reached")).scalar()
        )
        seeds = scratch.table(slice_sources.join(frontier, "src"))
        cogrouped = candidates.groupBy("slice").cogroup(seeds.groupBy("in_slice"))
        arrivals = cogrouped.applyInArrow(
            _traverse_login_slice, "src long, arrival long"
        )
        earliest = scratch.table(
            discovered.unionByName(
                arrivals.join(visited, "src", "left_anti"), allowMissingColumns=True
            )
            .groupBy("src")
            .agg(
                F.min("reached").alias("before"),
                F.min(F.coalesce("reached", "arrival")).alias("reached"),
            )
        )
        discovered = earliest.drop("before")
        frontier = earliest.filter("NOT (reached <=> before)").drop("before")
        if frontier.isEmpty():
            break
    return discovered


def _traverse_login_slice(logins: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the earliest arrival time at each host in one slice, starting from the sources already reached."""
    if not len(logins) or not len(seeds):
        return pa.schema({"src": pa.int64(), "arrival": pa.int64()}).empty_table()
    (hosts, src, dst), login_times = index_endpoints(logins), logins["at"].to_numpy()
    arrival = np.array(
        seeds["reached"]
        .take(pc.index_in(hosts, seeds["src"]))
        .fill_null(_UNREACHED_TIME)
        .to_numpy()
    )
    # Process logins in small, time-ordered blocks to keep each additional hop in a chain cheap.
    for block in np.array_split(
        np.argsort(login_times), len(login_times) // _LOGINS_PER_BLOCK + 1
    ):
        times = login_times[block]
        sources = src[block]
        targets = dst[block]
        while (
            improved := (arrival[sources] < times) & (times < arrival[targets])
        ).any():
            np.minimum.at(arrival, targets[improved], times[improved])
    is_reached = arrival < _UNREACHED_TIME
    return pa.table({"src": hosts[is_reached], "arrival": arrival[is_reached]})
