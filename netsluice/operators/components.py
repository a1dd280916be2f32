"""Connected components for graphs with 64-bit integer node IDs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.batches import (
    CHUNK_ROWS,
    iter_chunks,
    register_pickle_by_value,
)
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import ScratchSpace

register_pickle_by_value(__name__)


def label_connected_components(
    edges: DataFrame, scratch: ScratchSpace, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Assign each `node` in the (`src`, `dst`) edge list a `label`: a representative node of its component.

    Uses iterative graph contraction. Each task collapses its edges onto local roots. A node with
    multiple roots adds edges between them, and those edges form the next, smaller graph. Roots are
    chosen by a new hash each time, so the iteration count is logarithmic even for long chains.
    Each iteration is checkpointed to `scratch`, so losing an executor costs at most one iteration.
    """
    edges = edges.select(
        "src",
        "dst",
        F.xxhash64("src").alias("src_rank"),
        F.xxhash64("dst").alias("dst_rank"),
    )
    label_mappings = []
    while True:
        roots = edges.mapInArrow(
            partial(_find_local_roots, chunk_rows), "node long, root long"
        )
        # A node has one row per chunk it appears in, so the window stays small even for high-degree nodes.
        label = F.min("root").over(Window.partitionBy("node"))
        roots = scratch.table(
            roots.repartition("node").distinct().withColumn("label", label)
        )
        label_mappings.append(roots.filter("root = label").select("node", "label"))
        root_edges = roots.filter("root != label").select(
            F.col("root").alias("src"), F.col("label").alias("dst")
        )
        edge_count = root_edges.count()
        if not edge_count:
            break
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(len(label_mappings)))
            for endpoint in ("src", "dst")
        }
        if edge_count <= chunk_rows:
            edges = root_edges.withColumns(ranks).coalesce(1)
        else:
            edges = (
                root_edges.distinct()
                .withColumns(ranks)
                .orderBy(F.greatest(*ranks), F.least(*ranks))
            )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        relabelled = join_lookup_table(
            mapping, labels.toDF("label", "final"), ["label"]
        )
        labels = scratch.table(
            relabelled.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def index_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes of `edges`, and each edge's source and destination as indices into them."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    return endpoints.dictionary.to_numpy(), *np.split(endpoints.indices.to_numpy(), 2)


def union_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root after applying vectorized union-find to the edges. Each union keeps the lower root."""
    root, src, dst = root.copy(), root[src], root[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
    return root


def _find_local_roots(
    chunk_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-ranked node connected to it within the chunk."""
    for edges in iter_chunks(batches, chunk_rows):
        nodes, src, dst = index_endpoints(edges)
        rank = np.empty(len(nodes), np.int64)
        rank[src], rank[dst] = (
            edges["src_rank"].to_numpy(),
            edges["dst_rank"].to_numpy(),
        )
        rank_order = np.argsort(rank)
        position = np.argsort(rank_order)
        nodes, root = nodes[rank_order], union_roots(
            np.arange(len(nodes)), position[src], position[dst]
        )
        yield pa.record_batch({"node": nodes, "root": nodes[root]})
