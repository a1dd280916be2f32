"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingle bags (multisets).

Signatures are computed with BagMinHash (Ertl, KDD 2018). Documents that share an LSH band and match on
enough other signature values form candidate components. Only the candidates' texts are then shuffled,
once, and each link is verified by exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    group_start_mask,
    expand_counts,
    mix64,
    pack_binary,
    unpack_binary,
)
from netsluice.llm.corpus import with_document_key, join_results, unnest_row
from netsluice.llm.linking import link_members, estimate_text_load
from netsluice.llm.tokens import RollingHash, TokenizedTexts, iter_text_chunks
from netsluice.operators.components import label_connected_components
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import ScratchSpace, materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SIGNATURE_SIZE = 128
TILE_SIZE = 2048

# Probability that a pair exactly at the threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-4

# Bytes stored per value in a signature, and bits stored per value in its sketch.
_VALUE_BYTES = 4
_SKETCH_BITS = 4

# Arrival times use integer ticks so that sums do not depend on how many points are drawn at once.
_TICKS = 2.0**46

_SIGNATURE_SCHEMA = "key long, id long, bag binary, signature binary, sketch binary"


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking pairs with similarity of at least `threshold`.

    Text is lowercased and split on ASCII whitespace. Similarity is weighted Jaccard: the sum of per-shingle
    minimum counts over the sum of maximum counts. Pairs below the threshold are never linked. The false negative
    rate is about 1 in 10,000 at the threshold and much lower for more similar pairs. `tile` only affects task size.

    Adds `group_id` (the lowest id in the group), `group_size` and `kept` (true only for the group's first row).
    A text shorter than a shingle counts as one shingle, so null and blank texts form a single group. Duplicate
    rows are treated like any other exact duplicates.
    """
    grouped = _with_duplicate_groups(docs, threshold, shingle_words, tile)
    group_size = F.coalesce("group_size", F.lit(1))
    return unnest_row(
        grouped,
        group_id=F.coalesce("group_id", "row.doc_id"),
        group_size=group_size,
        kept="kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the documents that `group_near_duplicates` marks as `kept`, unchanged."""
    return unnest_row(
        _with_duplicate_groups(docs, threshold, shingle_words, TILE_SIZE).filter("kept")
    )


def _with_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, tile: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle has at least one word"
        )
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.select(
        "key", F.col("row.doc_id").cast("long").alias("id"), "text"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.table(
            texts.mapInArrow(
                partial(_compute_signatures, shingle_words), _SIGNATURE_SCHEMA
            )
        )
        # Collapse exact duplicates into a single node, identified by their lowest key.
        agg_exprs = [
            F.min("key").alias("node"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        ]
        bags = scratch.table(
            signatures.groupBy("bag", "signature", "sketch").agg(*agg_exprs)
        )
        buckets = _buckets(
            bags,
            partial(_find_unmatchable_keys, texts, shingle_words, threshold),
            threshold,
            tile,
            scratch,
        )
        members = join_results(
            texts.drop("id"),
            _find_candidate_components(bags, buckets, threshold, tile, scratch),
            "inner",
        )
        members = scratch.table(members.withColumnRenamed("key", "node"))
        edges = link_members(
            members,
            partial(_ExactBagMatcher, shingle_words, threshold),
            scratch,
            tile,
            estimate_text_load(),
        )
        groups = _summarize_duplicate_groups(
            bags, label_connected_components(edges, scratch), scratch
        )
        assignments = materialize(
            join_lookup_table(
                signatures.select("key", "bag"), groups, ["bag"], "inner"
            ).drop("bag")
        )
    return join_results(keyed_docs, assignments).withColumn(
        "kept", F.coalesce("first", "key") == F.col("key")
    )


def _find_candidate_components(
    bags: DataFrame,
    buckets: DataFrame,
    threshold: float,
    tile: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `key`, `sketch` and connected component (`group`) of each bag with a candidate match."""
    sketches = bags.select("node", "sketch")
    members = scratch.table(buckets.join(sketches, "node"))
    labels = label_connected_components(
        link_members(members, partial(_SketchMatcher, threshold), scratch, tile),
        scratch,
    )
    return scratch.table(labels.join(sketches, "node").toDF("key", "group", "sketch"))


def _summarize_duplicate_groups(
    bags: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the group's `first` key, `group_id` and `group_size` for each `bag` with exact or near duplicates."""
    labelled = bags.join(labels, "node", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    labelled = scratch.table(
        labelled.select(
            "bag", "node", "id", "copies", F.coalesce("label", "node").alias("label")
        )
    )
    agg_exprs = [
        F.min("node").alias("first"),
        F.min("id").alias("group_id"),
        F.sum("copies").alias("group_size"),
    ]
    groups = scratch.table(labelled.groupBy("label").agg(*agg_exprs))
    return scratch.table(
        join_lookup_table(labelled.select("bag", "label"), groups, ["label"]).drop(
            "label"
        )
    )


def build_shingle_bags(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and per-text offsets into both arrays."""
    tokens = TokenizedTexts(pc.utf8_lower(texts))
    counts = np.maximum(tokens.counts - shingle_words + 1, 1)
    doc_idx, positions = expand_counts(counts)
    starts = tokens.bounds[doc_idx] + positions
    shingles = RollingHash(tokens.hashes()).of(
        starts, np.minimum(starts + shingle_words, tokens.bounds[doc_idx + 1])
    )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(group_start_mask(doc_idx, shingles))
    return (
        shingles[distinct_idx],
        np.diff(distinct_idx, append=len(shingles)),
        np.searchsorted(distinct_idx, offsets),
    )


def bag_min_hash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a signature row per non-empty bag. Per-column collision probability is the weighted Jaccard similarity.

    Each unit of an element's weight generates a Poisson process whose points are assigned to random columns.
    A signature value is the earliest arrival time in its column. Units between consecutive powers of two share
    one process: random bits map each point to a unit, and the point is accepted if the weight covers that unit,
    so cost is logarithmic in the weight. A process stops once its time passes all of its bag's signature values.
    """
    element_idx, level = expand_counts(np.frexp(weights - 1)[1] + 1)
    lower_bound = (1 << level) >> 1
    width, residual_weight = (
        np.maximum(lower_bound, 1),
        weights[element_idx] - lower_bound,
    )
    seeds = mix64(elements[element_idx] + level.view(np.uint64) * GOLDEN_GAMMA)
    bag_idx, last_time, num_drawn = (
        expand_counts(np.diff(offsets))[0][element_idx],
        np.zeros(len(seeds), np.int64),
        0,
    )
    signatures = np.full((len(offsets) - 1, SIGNATURE_SIZE), np.iinfo(np.int64).max)
    while len(seeds):
        # Small bags have few processes that each need many points, so draw points in batches.
        draw_idx = np.arange(
            num_drawn + 1,
            (num_drawn := num_drawn + 1 + num_drawn // 3) + 1,
            dtype=np.uint64,
        )[:, None]
        bits = mix64(seeds + draw_idx * GOLDEN_GAMMA)
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = last_time + np.cumsum(
            (np.log(uniform) * (-_TICKS / width)).astype(np.int64), axis=0
        )
        bits = (mix64(bits) >> np.uint64(1)).view(np.int64)
        accepted = (bits & (width - 1)) < residual_weight
        column_idx = (bits >> 32) * SIGNATURE_SIZE >> 31
        np.minimum.at(
            signatures.ravel(),
            (bag_idx * SIGNATURE_SIZE + column_idx)[accepted],
            times[accepted],
        )
        active_idx = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seeds, bag_idx, width, residual_weight, last_time = (
            state[active_idx]
            for state in (seeds, bag_idx, width, residual_weight, times[-1])
        )
    return signatures


def _compute_signatures(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's 128-bit bag fingerprint, its signature, and a bit-plane sketch of the signature."""
    for chunk in iter_text_chunks(batches):
        shingles, counts, offsets = build_shingle_bags(chunk["text"], shingle_words)
        signature = mix64(
            bag_min_hash(shingles, counts, offsets).view(np.uint64)
        ).astype(np.uint32)
        weighted_hashes = (
            np.stack([shingles, mix64(shingles)], axis=1)
            * counts.view(np.uint64)[:, None]
        )
        matrices = {
            "bag": np.add.reduceat(weighted_hashes, offsets[:-1]),
            "signature": signature,
            "sketch": np.hstack(
                [
                    np.packbits(signature >> bit & 1, axis=1)
                    for bit in range(_SKETCH_BITS)
                ]
            ),
        }
        row_offsets = np.arange(len(chunk) + 1)
        columns = {
            name: pack_binary(matrix.ravel(), row_offsets * matrix.shape[1])
            for name, matrix in matrices.items()
        }
        yield pa.record_batch({"key": chunk["key"], "id": chunk["id"], **columns})


def _min_signature_matches(threshold: float) -> int:
    """Return the required number of matching values: the mean at the threshold minus 4.5 standard deviations."""
    expected = SIGNATURE_SIZE * threshold
    return max(1, math.floor(expected - 4.5 * math.sqrt(expected * (1 - threshold))))


def _explode_lsh_bands(bags: DataFrame, band_width: int) -> DataFrame:
    """Return one row per `node` and band of `band_width` signature values, with the band's hash as `group`."""
    bands = bags.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(SIGNATURE_SIZE // band_width - 1)))
    )
    band_values = F.substring(
        "signature",
        _VALUE_BYTES * band_width * F.col("band") + 1,
        _VALUE_BYTES * band_width,
    )
    return bands.select("node", F.xxhash64("band", band_values).alias("group"))


def _buckets(
    bags: DataFrame,
    find_unmatchable: Callable[[DataFrame], DataFrame],
    threshold: float,
    tile: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each `node` to the LSH buckets (`group`) used to generate its candidate pairs.

    A passage shared by many documents causes skewed buckets. Documents that `find_unmatchable` reports as having
    no possible match there are pruned. The rest are rebucketed by their rarest individual signature values
    (prefix filtering): two signatures with enough matches must share at least one of those values.
    """
    band_widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (SIGNATURE_SIZE // width) <= _FALSE_NEGATIVE_RATE
    ]
    banded = _drop_singleton_groups(
        _explode_lsh_bands(bags, max(band_widths, default=1)), scratch
    )
    oversized_buckets = banded.filter(F.col("members") > tile)
    buckets = banded.filter(F.col("members") <= tile)
    if not oversized_buckets.isEmpty():
        candidate_keys = scratch.table(
            oversized_buckets.select(F.col("node").alias("key")).distinct()
        )
        remaining = scratch.table(
            bags.join(
                candidate_keys.join(
                    find_unmatchable(candidate_keys), "key", "anti"
                ).toDF("node"),
                "node",
            )
        )
        value_buckets = _drop_singleton_groups(
            _explode_lsh_bands(remaining, 1), scratch
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("members"), "group")
        )
        prefix_buckets = value_buckets.withColumn("rank", rank).filter(
            F.col("rank") >= _min_signature_matches(threshold)
        )
        buckets = buckets.union(prefix_buckets.drop("rank"))
    return (
        buckets.select(F.col("roster").alias("group"), "node")
        .repartition("node")
        .distinct()
    )


def _find_unmatchable_keys(
    texts: DataFrame, shingle_words: int, threshold: float, candidate_keys: DataFrame
) -> DataFrame:
    """Return the keys of candidates with too many unshared shingles to reach the threshold with any other candidate."""

    def compute_shingle_shares(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, counts, offsets = build_shingle_bags(chunk["text"], shingle_words)
            doc_idx = expand_counts(np.diff(offsets))[0]
            share = counts / np.add.reduceat(counts, offsets[:-1])[doc_idx]
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "key": chunk["key"].take(doc_idx),
                    "share": share,
                }
            )

    shingles = join_results(texts, candidate_keys, "inner").mapInArrow(
        compute_shingle_shares, "shingle long, key long, share double"
    )
    agg_exprs = [
        F.count("*").alias("docs"),
        F.min("key").alias("key"),
        F.min("share").alias("share"),
    ]
    unique_shares = (
        shingles.groupBy("shingle")
        .agg(*agg_exprs)
        .filter("docs = 1")
        .groupBy("key")
        .agg(F.sum("share").alias("share"))
    )
    return unique_shares.filter(F.round(F.col("share") + threshold, 9) > 1).select(
        "key"
    )


def _drop_singleton_groups(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep members of groups of two or more, adding the group size (`members`) and a membership hash (`roster`)."""
    agg_exprs = [
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    ]
    groups = scratch.table(
        members.groupBy("group").agg(*agg_exprs).filter("members > 1")
    )
    return scratch.table(join_lookup_table(members, groups, ["group"], "inner"))


class _SketchMatcher:
    """Matches candidate near duplicates by comparing their signature sketches."""

    def __init__(self, threshold: float, table: pa.Table):
        self._planes = (
            unpack_binary(table["sketch"], np.uint64)[0]
            .reshape(len(table), _SKETCH_BITS, -1)
            .T.copy()
        )
        self._allowed = SIGNATURE_SIZE - _min_signature_matches(threshold)

    def screen(self, left: slice, right: slice) -> np.ndarray:
        mismatches = np.bitwise_or.reduce(
            self._planes[:, :, left, None] ^ self._planes[:, :, None, right], axis=1
        )
        return np.bitwise_count(mismatches).sum(axis=0, dtype=np.uint8) <= self._allowed

    def confirm(self, left: int, right: int) -> bool:
        return True


class _ExactBagMatcher(_SketchMatcher):
    """Matches near duplicates by the exact weighted Jaccard similarity of their shingle bags."""

    def __init__(self, shingle_words: int, threshold: float, table: pa.Table):
        super().__init__(threshold, table)
        self._threshold, self._bags = threshold, []
        for chunk in iter_text_chunks(table.to_batches()):
            shingles, counts, offsets = build_shingle_bags(chunk["text"], shingle_words)
            totals = np.add.reduceat(counts, offsets[:-1]).tolist()
            self._bags += [
                (shingles[start:end], counts[start:end], total)
                for start, end, total in zip(offsets, offsets[1:], totals)
            ]

    def confirm(self, left: int, right: int) -> bool:
        (left_shingles, left_counts, left_total), (
            right_shingles,
            right_counts,
            right_total,
        ) = (self._bags[left], self._bags[right])
        positions = right_shingles[:-1].searchsorted(left_shingles)
        intersection = int(
            np.minimum(left_counts, right_counts[positions])
            @ (right_shingles[positions] == left_shingles)
        )
        return (
            intersection / (left_total + right_total - intersection) >= self._threshold
        )
