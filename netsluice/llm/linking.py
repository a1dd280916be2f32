"""Link matching members within groups of any size, without materializing all pairs.

Each task compares its members, skips pairs that are already connected, and emits only a spanning forest.
A group too large for one task is split into tiles. The first pass links members within each tile, which
connects nearly all of a near-duplicate cluster at linear cost. The second pass compares members outside
the group's largest component against every tile, so no link is missed regardless of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import group_start_mask, expand_counts, slice_by_size
from netsluice.operators.components import label_connected_components, union_roots
from netsluice.operators.skew import join_lookup_table
from netsluice.schemas import BIGINT, columns
from netsluice.sources.scratch import ScratchSpace

register_pickle_by_value(__name__)

# In the first pass, one in this many members is replicated to a parent tile, which connects the tiles in a tree.
_REPRESENTATIVE_STRIDE = 8

# Approximate number of tile pairs per task in the second pass, once all cores are busy.
_TILE_PAIRS_PER_TASK = 16

# Number of pairs prefiltered at a time, sized to fit the CPU cache.
_PAIRS_PER_BLOCK = 2**16

# In bulk mode, the target load per task and the target size in bytes of each batch of cells.
_BULK_LOAD = 2**17
_BULK_BYTES = 48 * 2**20

# Bulk mode pairs rows at increasing offsets within a cell. Pairs beyond the last stride are prefiltered as a matrix.
_STRIDES = (1, 2, 48)


class Matcher(Protocol):
    """A symmetric match predicate over pairs of the rows it was built from."""

    def screen(self, left: slice, right: slice) -> np.ndarray:
        """Prefilter pairs and return a boolean matrix of candidates."""

    def confirm(self, one: int, other: int) -> bool:
        """Return whether a pair that passed the prefilter is a match."""


class BulkMatcher(Matcher, Protocol):
    """A vectorized matcher that is efficient only on large batches of pairs, given as two arrays of row indices."""

    def possible(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that pass the prefilter."""

    def confirm(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate pairs that match."""


def estimate_text_load() -> Column:
    """Estimate how much tile capacity a member uses from the size of its `text`."""
    return 1 + F.octet_length("text") / 1024


def link_members(
    members: DataFrame,
    make_matcher: Callable[[pa.Table], Matcher],
    scratch: ScratchSpace,
    tile: int,
    load: Column | None = None,
    in_bulk: bool = False,
) -> DataFrame:
    """Return (`src`, `dst`) links with the same connected components as the matching pairs within each group.

    `members` must have `group`, `node` and any columns the matcher reads. A tile holds about `tile` members,
    or fewer if their `load` is greater than one.

    Set `in_bulk` for a `BulkMatcher`, which then receives pairs from many groups at once. Group IDs must then be
    hashes. Small groups with the same upper 32 bits go to one task, which links their shared members only once.
    """
    payload_cols = [name for name in members.columns if name != "group"]
    load = (F.lit(1) if load is None else load).alias("load")
    members, parallelism = (
        members.select("*", load),
        members.sparkSession.sparkContext.defaultParallelism,
    )
    member_hash = F.shiftrightunsigned(F.xxhash64("group", "node"), 1)

    def link_within_cells(
        df: DataFrame, cells: Column, *extra_cols: str, num_tasks: int | None = None
    ) -> DataFrame:
        cell_rows = df.select(
            F.explode(cells).alias("cell"), *payload_cols, *extra_cols
        )
        partition_key, sort_cols = (
            (F.shiftright("cell", 32), ["cell", "node"])
            if in_bulk
            else ("cell", ["cell"])
        )
        cell_rows = (
            cell_rows.repartition(num_tasks, partition_key)
            if num_tasks
            else cell_rows.repartition(partition_key)
        )
        find_links = partial(
            _find_links_in_bulk if in_bulk else _find_spanning_links, make_matcher
        )
        schema = columns(src=BIGINT, dst=BIGINT)
        if "home" in cell_rows.columns:
            schema = columns(schema, cell_rows.schema.toNullable())
        return scratch.table(
            cell_rows.sortWithinPartitions(*sort_cols).mapInArrow(find_links, schema)
        )

    group_loads, num_tasks = (
        members.groupBy("group").agg(F.sum("load").alias("load")),
        None,
    )
    if in_bulk:
        group_loads = scratch.table(group_loads)
        num_tasks = parallelism * (
            int(group_loads.select(F.sum("load")).first()[0] or 0)
            // (parallelism * _BULK_LOAD)
            + 1
        )
    skewed_groups = scratch.table(
        group_loads.select("group", F.ceil(F.col("load") / tile).alias("tiles")).filter(
            "tiles > 1"
        )
    )
    if skewed_groups.isEmpty():
        return link_within_cells(members, F.array("group"), num_tasks=num_tasks)
    members = join_lookup_table(members, skewed_groups, ["group"])
    tile_id = member_hash % F.col("tiles")
    replica_tile_id = F.when(
        F.shiftright(member_hash, 32) % _REPRESENTATIVE_STRIDE == 0,
        F.shiftright(tile_id, 1),
    ).otherwise(tile_id)
    cells = F.array_distinct(
        F.array(F.xxhash64("group", tile_id), F.xxhash64("group", replica_tile_id))
    )
    cells = F.when(F.isnull("tiles"), F.array("group")).otherwise(cells)
    if in_bulk:
        # Tasks also return the members of skewed groups, which avoids rescanning all members to find them.
        primary_cell = F.when(F.isnotnull("tiles"), F.xxhash64("group", tile_id))
        results = link_within_cells(
            members.withColumn("home", primary_cell),
            cells,
            "group",
            "home",
            num_tasks=num_tasks,
        )
        links = results.filter("home IS NULL").select("src", "dst")
        skewed_members = results.filter("home IS NOT NULL")
    else:
        links = link_within_cells(members, cells)
        skewed_members = members.filter("tiles IS NOT NULL")

    labeled = join_lookup_table(
        skewed_members.select("group", *payload_cols, load),
        label_connected_components(links, scratch),
        ["node"],
    )
    labeled = scratch.table(labeled.withColumn("label", F.coalesce("label", "node")))
    component_loads = labeled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    disconnected_groups = component_loads.groupBy("group").agg(
        F.max_by("label", "load").alias("main"),
        F.ceil(F.max("load") / tile).alias("main_tiles"),
        F.ceil((F.sum("load") - F.max("load")) / tile).alias("other_tiles"),
    )
    disconnected_groups = scratch.table(disconnected_groups.filter("other_tiles > 0"))
    is_main = F.col("label") == F.col("main")
    other_tiles = F.col("other_tiles")
    main_tiles = F.col("main_tiles")
    num_tile_pairs = disconnected_groups.select(
        F.sum(other_tiles * (other_tiles + 1) / 2 + other_tiles * main_tiles).cast(
            "long"
        )
    ).first()[0]
    if not num_tile_pairs:
        return links
    # Set the task count explicitly: Spark would size by the small input and run all tile comparisons in one task.
    num_tasks = max(
        min(num_tile_pairs, 4 * parallelism), num_tile_pairs // _TILE_PAIRS_PER_TASK
    )
    tile_id = F.when(is_main, other_tiles + member_hash % main_tiles).otherwise(
        member_hash % other_tiles
    )
    paired_tile_ids = F.sequence(
        F.lit(0), F.when(is_main, other_tiles).otherwise(other_tiles + main_tiles) - 1
    )
    cells = F.transform(
        paired_tile_ids,
        lambda paired_id: F.xxhash64(
            "group", F.least(tile_id, paired_id), F.greatest(tile_id, paired_id)
        ),
    )
    return links.union(
        link_within_cells(
            join_lookup_table(labeled, disconnected_groups, ["group"], "inner"),
            cells,
            "label",
            num_tasks=num_tasks,
        )
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `cell` so that no cell is split across output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start or buffer and buffer[-1]["cell"][0].as_py() != cells[0]:
            yield pa.Table.from_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_spanning_links(
    make_matcher: Callable[[pa.Table], Matcher], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_cell(batches):
        matcher, nodes = make_matcher(rows), rows["node"].to_numpy()
        labels = np.array(
            rows["label"].to_numpy() if "label" in rows.column_names else nodes
        )
        starts = np.flatnonzero(group_start_mask(rows["cell"].to_numpy())).tolist()
        cell_ranges = zip(starts, [*starts[1:], len(rows)])
        pairs = [
            pair
            for start, end in cell_ranges
            for pair in _connect_components(matcher, labels, start, end)
        ]
        src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"src": nodes[src], "dst": nodes[dst]})


def _connect_components(
    matcher: Matcher, labels: np.ndarray, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the row pairs that merge two components within a cell, updating `labels` in place."""
    cell_labels = labels[start:end]
    block_size = _PAIRS_PER_BLOCK // (end - start) + 1
    for block_start in range(start, end - 1, block_size):
        block_end = min(block_start + block_size, end - 1)
        is_candidate = matcher.screen(
            slice(block_start, block_end), slice(block_start, end)
        )
        np.fill_diagonal(is_candidate, False)
        for row_idx in np.flatnonzero(is_candidate.any(axis=1)).tolist():
            src = block_start + row_idx
            candidates = src + np.flatnonzero(
                is_candidate[row_idx, row_idx:] & (labels[src:end] != labels[src])
            )
            for dst in candidates.tolist():
                if labels[dst] != labels[src] and matcher.confirm(src, dst):
                    cell_labels[cell_labels == labels[dst]] = labels[src]
                    yield src, dst


def _find_links_in_bulk(
    make_matcher: Callable[[pa.Table], BulkMatcher], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each node to its component root, then emit rows in their primary (`home`) cell in separate columns."""
    for tables in _batch_by_size(
        _rebatch_by_cell(batches), lambda table: table.nbytes, _BULK_BYTES
    ):
        rows = pa.concat_tables(tables)
        nodes, node_idx = np.unique(
            rows["label" if "label" in rows.column_names else "node"],
            return_inverse=True,
        )
        matcher = make_matcher(rows)
        roots = np.arange(len(nodes))
        labels = node_idx.copy()
        for pairs in _iter_candidate_pairs(
            matcher, labels, np.flatnonzero(group_start_mask(rows["cell"].to_numpy()))
        ):
            roots = union_roots(roots, *node_idx[pairs[:, matcher.confirm(*pairs)]])
            labels[:] = roots[node_idx]
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        results = [
            pa.table({"src": nodes[non_root_idx], "dst": nodes[roots[non_root_idx]]})
        ]
        if "home" in rows.column_names:
            results.append(rows.filter(pc.equal(rows["cell"], rows["home"])))
        yield from pa.concat_tables(results, promote_options="default").to_batches()


def _iter_candidate_pairs(
    matcher: BulkMatcher, labels: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of same-cell pairs that pass the prefilter and have different labels.

    The caller may merge `labels` in place between blocks.
    """
    cell_sizes = np.diff(starts, append=len(labels))
    cell_idx, position = expand_counts(cell_sizes)

    def has_multiple_components() -> np.ndarray:
        return np.minimum.reduceat(labels, starts) < np.maximum.reduceat(labels, starts)

    def iter_nearby_pairs(min_offset: int, stop_offset: int) -> Iterator[np.ndarray]:
        rows = np.flatnonzero(
            has_multiple_components()[cell_idx] & (position >= min_offset)
        )
        counts = np.minimum(position[rows] + 1, stop_offset) - min_offset
        for block in slice_by_size(counts, _PAIRS_PER_BLOCK):
            row_idx, offset = expand_counts(counts[block])
            src = rows[block][row_idx]
            pairs = np.stack([src, src - min_offset - offset])
            pairs = pairs[:, labels[src] != labels[pairs[1]]]
            yield pairs[:, matcher.possible(*pairs)]

    def iter_distant_pairs(min_offset: int) -> Iterator[np.ndarray]:
        needs_scan = has_multiple_components() & (cell_sizes > min_offset)
        for start, end in zip(
            starts[needs_scan].tolist(), (starts + cell_sizes)[needs_scan].tolist()
        ):
            block_size = _PAIRS_PER_BLOCK // (end - start) + 1
            for block_start in range(start, end - min_offset, block_size):
                left = slice(
                    block_start, min(block_start + block_size, end - min_offset)
                )
                right = slice(block_start + min_offset, end)
                src, dst = np.nonzero(
                    np.triu(
                        matcher.screen(left, right)
                        & (labels[left, None] != labels[right])
                    )
                )
                yield np.stack([src + left.start, dst + right.start])

    for blocks in [
        *(iter_nearby_pairs(*offset_range) for offset_range in pairwise(_STRIDES)),
        iter_distant_pairs(_STRIDES[-1]),
    ]:
        yield from map(
            np.hstack,
            _batch_by_size(blocks, lambda pairs: pairs.shape[1], _PAIRS_PER_BLOCK),
        )


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield a batch each time its total size reaches `target_size`, then any remainder of nonzero size."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch
