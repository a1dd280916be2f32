"""Corpus-wide deduplication of exact and near-duplicate lines.

Lines with a small edit distance share many character n-grams, so they have a good chance of colliding in each of
many independent MinHash LSH bands (Broder, 1997). Only lines that share an LSH bucket are fetched as candidates,
and edit distance alone determines whether they match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    group_start_mask,
    expand_counts,
    mix64,
    pack_binary,
    slice_by_size,
    unpack_binary,
    to_utf8_buffer,
)
from netsluice.llm.corpus import with_document_key, join_results, unnest_row
from netsluice.llm.linking import link_members, estimate_text_load
from netsluice.llm.tokens import ALPHANUMERIC_TABLE, iter_text_chunks
from netsluice.operators.components import label_connected_components
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import ScratchSpace, materialize

register_pickle_by_value(__name__)

MIN_SIMILARITY = 0.8
BANDS = 32
TILE_SIZE = 1024

_VALUES_PER_BAND = 3

# A pair's n-gram size increases as its longer line reaches each threshold. A single edit changes most large n-grams
# of a short line, while long lines share most small n-grams by chance.
_NGRAM_LENGTH_THRESHOLDS = (16, 32, 64, 128)
_NGRAM_SIZES = (2, 3, 5, 7, 8)

# Number of bands shuffled at a time, which bounds the disk usage of shuffle files.
_BANDS_PER_BATCH = 32

# An entry records a line's membership in one LSH bucket (`group`). Entries are shuffled as packed binary, in
# partitions of roughly the size below. Collisions between 32-bit bucket IDs within a partition, and clipping
# lengths to 16 bits, can only add candidates.
_ENTRY_DTYPE = np.dtype(
    [("digest", "u8"), ("group", "u4"), ("length", "u2"), ("spread", "?")]
)
_ENTRIES_PER_PART = 2**18

# A bucket with more lines than this in one text chunk is salted across partitions.
_SKEW_THRESHOLD = 8

# Lines are prefiltered with a bigram sketch of 2**_SKETCH_BITS bits. Lines over the maximum length would saturate it.
_SKETCH_BITS = 10
_MAX_SKETCHED_LENGTH = 256

# Edit distances are computed one stripe (a machine word, one bit per character) at a time, in blocks of about
# _BLOCK_WORDS words. With at most _FEW_PAIRS pairs per word of the diagonal band, the scalar version is faster.
_STRIPE_WIDTH = 64
_BLOCK_WORDS = 2**20
_FEW_PAIRS = 12

# Maps each byte that is not part of a letter or digit to a space.
_NORMALIZATION_TABLE = bytes(
    byte if is_alnum else ord(" ") for byte, is_alnum in enumerate(ALPHANUMERIC_TABLE)
)

# Number of n-grams hashed at a time, sized to fit the CPU cache.
_NGRAMS_PER_BLOCK = 2**16

# Together, these columns form the 128-bit fingerprint of a normalized line.
_FINGERPRINT_COLUMNS = ["digest", "checksum"]


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    tile: int = TILE_SIZE,
    bands: int = BANDS,
) -> DataFrame:
    """Keep only the first occurrence, by id and then line number, in each connected component of similar lines.

    Each line is normalized to its lowercase alphanumeric tokens, joined by single spaces. Two lines match
    if 1 - edit distance / longer length is at least `min_similarity`. No other pair is linked. A pair whose
    n-gram sets have Jaccard similarity J is missed with probability (1 - J**3) ** `bands`: by default 1 in 70
    at 0.5 and 1 in 700,000 at 0.7. Word substitutions keep J high, but typos scattered across a line do not.
    Increase `bands` for such data, or when lowering `min_similarity`.

    Replaces `text` with the remaining lines and adds `n_lines` and `removed_lines` (zero-based line numbers).
    Lines with no letters or digits are always kept, as are null and empty texts, which have no lines. Among
    duplicate rows, the first keeps its lines. `tile` only affects task size.
    """
    if bands < 1 or not 0 <= min_similarity <= 1:
        raise ValueError("bands must be at least 1, and min_similarity from 0 to 1")
    keyed_docs = with_document_key(docs)
    position = F.struct("key", "line")
    texts = keyed_docs.select("key", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        occurrences = scratch.table(
            texts.mapInArrow(
                _fingerprint_lines, "key long, line int, digest long, checksum long"
            )
        )
        lines = occurrences.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
        lines = scratch.table(lines.withColumn("node", F.monotonically_increasing_id()))

        num_partitions = occurrences.count() * _BANDS_PER_BATCH // _ENTRIES_PER_PART + 1
        candidates = _find_candidates(
            texts, lines, min_similarity, bands, num_partitions, scratch
        )
        lines_to_fetch = scratch.table(
            candidates.groupBy("key").agg(
                F.collect_list(F.struct("line", "node")).alias("wanted")
            )
        )
        candidate_texts = join_results(texts, lines_to_fetch, "inner").mapInArrow(
            _fetch_lines, "node long, text string"
        )
        members = scratch.table(
            candidate_texts.join(candidates.select("node", "groups"), "node")
        )
        members = members.withColumn("group", F.explode("groups")).withColumn(
            "venue", F.col("group")
        )
        links = link_members(
            members,
            partial(_LineMatcher, min_similarity),
            scratch,
            tile,
            estimate_text_load(),
            in_bulk=True,
        )
        first_occurrences = _find_first_occurrences(
            lines, label_connected_components(links, scratch), scratch
        )
        removed = join_lookup_table(
            occurrences, first_occurrences, _FINGERPRINT_COLUMNS, "inner"
        ).filter(position != F.col("first"))
        removed = materialize(
            removed.groupBy("key").agg(
                F.sort_array(F.collect_list("line")).alias("removed")
            )
        )

    # Explode a single-element array so the optimizer does not re-evaluate the split for each line.
    keyed_docs = join_results(keyed_docs, removed).withColumn(
        "lines", F.explode(F.array(F.split("text", "\n")))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    return unnest_row(
        keyed_docs,
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=F.when(F.col("text") == "", 0).otherwise(F.size("lines")).cast("long"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def _find_first_occurrences(
    lines: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Map each distinct line that has an exact or near duplicate to the `first` occurrence in its component."""
    duplicates = lines.join(labels, "node", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    duplicates = scratch.table(
        duplicates.select(
            *_FINGERPRINT_COLUMNS, "first", F.coalesce("label", "node").alias("label")
        )
    )
    first_by_label = scratch.table(
        duplicates.groupBy("label").agg(F.min("first").alias("first"))
    )
    return scratch.table(
        join_lookup_table(duplicates.drop("first"), first_by_label, ["label"]).drop(
            "label"
        )
    )


def _find_candidates(
    texts: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    num_bands: int,
    num_partitions: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `key`, `line` and `node` of each candidate line, with the buckets (`groups`) it shares with others."""
    with ScratchSpace(texts.sparkSession) as local_scratch:
        batch_results = []
        for band_start in range(0, num_bands, _BANDS_PER_BATCH):
            partition_fn = partial(
                _partition_entries,
                min_similarity,
                range(num_bands)[band_start : band_start + _BANDS_PER_BATCH],
                num_partitions,
            )
            partitioned = texts.mapInArrow(
                partition_fn, "part long, entries binary"
            ).groupBy("part")
            candidates = partitioned.applyInArrow(
                lambda partition: _filter_candidate_groups(min_similarity, partition),
                "group long, digest long",
            )
            batch_results.append(local_scratch.table(candidates))
        members = (
            reduce(DataFrame.union, batch_results).repartition("digest").distinct()
        )
        members = members.groupBy("digest").agg(F.collect_list("group").alias("groups"))
        return scratch.table(
            lines.join(members, "digest").select("first.*", "node", "groups")
        )


def compute_lsh_bands(
    lines: pa.Array, min_similarity: float, bands: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and band hashes, with one row per n-gram size used by a line or a possible longer match."""
    lengths = pc.utf8_length(lines).to_numpy()
    min_match_lengths = [
        threshold - _max_edit_distances(threshold, min_similarity)
        for threshold in _NGRAM_LENGTH_THRESHOLDS
    ]
    min_tier, max_tier = (
        np.searchsorted(thresholds, lengths, "right")
        for thresholds in (_NGRAM_LENGTH_THRESHOLDS, min_match_lengths)
    )
    indices_by_tier = [
        np.flatnonzero((min_tier <= tier) & (tier <= max_tier))
        for tier in range(len(_NGRAM_SIZES))
    ]
    band_hashes = [
        _compute_minhash_bands(lines.take(indices), size, bands)
        for indices, size in zip(indices_by_tier, _NGRAM_SIZES)
        if len(indices)
    ]
    return np.concatenate(indices_by_tier), np.concatenate(band_hashes)


def _compute_minhash_bands(
    lines: pa.Array, ngram_size: int, bands: range
) -> np.ndarray:
    seeds = np.arange(
        _VALUES_PER_BAND * bands.start, _VALUES_PER_BAND * bands.stop, dtype=np.uint64
    )
    seeds = mix64(seeds * GOLDEN_GAMMA + np.uint64(ngram_size))
    signatures = np.empty((len(seeds), len(lines)), np.uint32)
    for block in slice_by_size(pc.binary_length(lines).to_numpy(), _NGRAMS_PER_BLOCK):
        hashes, offsets = _hash_ngrams(lines[block], ngram_size)
        permuted = np.empty_like(hashes)
        starts = offsets[:-1]
        for minhashes, multiplier in zip(
            signatures[:, block], seeds.astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=minhashes
            )
    return (
        mix64(signatures + seeds[:, None])
        .reshape(len(bands), _VALUES_PER_BAND, -1)
        .sum(axis=1)
        .T
    )


def _hash_ngrams(lines: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all character n-grams, including padded ones at both ends, and per-line offsets."""
    padding = "\n" * (ngram_size - 1)
    code_points = _code_points(
        pa.concat_arrays(
            [pc.binary_join_element_wise(padding, lines, ""), pa.array([padding])]
        )
    )
    offsets = counts_to_offsets(pc.utf8_length(lines).to_numpy() + len(padding))
    base = int(GOLDEN_GAMMA >> np.uint64(32))
    hashes, width = code_points * base, 1
    # Compute the polynomial hash of each window from the hashes of its two halves.
    while 2 * width <= ngram_size:
        hashes = hashes[:-width] * pow(base, width, 2**32) + hashes[width:]
        width = 2 * width
    for shift in range(width, ngram_size):
        hashes = (hashes[:-1] + code_points[shift:]) * base
    return hashes ^ hashes >> 15, offsets


def _code_points(lines: pa.Array) -> np.ndarray:
    return np.frombuffer(to_utf8_buffer(lines)[0].decode().encode("utf-32-le"), "<u4")


def _max_edit_distances(lengths: np.ndarray | int, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance allowed for a match, given the length of each pair's longer line."""
    return np.round((1 - min_similarity) * lengths, 6).astype(np.int32)


def _partition_entries(
    min_similarity: float,
    bands: range,
    num_partitions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition entries by bucket, salting skewed buckets.

    The first entry of a salted bucket stays in the unsalted partition to signal that others exist elsewhere.
    """
    for chunk in iter_text_chunks(batches):
        lines = _normalize_lines(pc.split_pattern(chunk["text"], "\n").flatten())
        if not len(lines := lines.filter(pc.not_equal(lines, "")).unique()):
            continue
        digests = _compute_fingerprints(lines)[0]
        line_idx, buckets = compute_lsh_bands(lines, min_similarity, bands)
        bucket_ids = buckets.ravel().astype(np.uint32)
        order = _stable_argsort(bucket_ids)
        buckets = buckets.ravel()[order]
        bucket_sizes = np.diff(
            np.flatnonzero(group_start_mask(buckets)), append=len(buckets)
        )
        bucket_idx, salt = expand_counts(bucket_sizes)
        is_salted = bucket_sizes[bucket_idx] > _SKEW_THRESHOLD
        partition_ids = (
            (buckets >> np.uint64(32)).view(np.int64) + salt * is_salted
        ) % num_partitions
        partition_order = _stable_argsort(partition_ids)
        counts = np.bincount(partition_ids)
        order = order[partition_order]
        lengths = np.minimum(
            pc.utf8_length(lines).to_numpy(), np.iinfo(_ENTRY_DTYPE["length"]).max
        )
        line_idx = line_idx[order // len(bands)]
        columns = [
            digests.view(np.uint64)[line_idx],
            bucket_ids[order],
            lengths[line_idx],
            is_salted[partition_order],
        ]
        entries = pack_binary(
            np.rec.fromarrays(columns, _ENTRY_DTYPE),
            counts_to_offsets(counts[counts > 0]),
        )
        yield pa.record_batch({"part": np.flatnonzero(counts), "entries": entries})


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of uint32 values using a plain sort, which is several times faster."""
    packed = values.astype(np.uint64) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    return np.sort(packed).view(np.int64) & (2**32 - 1)


def _filter_candidate_groups(min_similarity: float, partition: pa.Table) -> pa.Table:
    """Return the `group` and `digest` of entries whose bucket may contain another line of similar enough length."""
    entries = unpack_binary(partition["entries"], _ENTRY_DTYPE)[0]
    order = _stable_argsort(entries["group"])
    bucket_idx = np.cumsum(group_start_mask(entries["group"][order]))
    is_salted = np.bincount(bucket_idx, entries["spread"][order]) > 0
    colliding_idx = np.flatnonzero(
        (is_salted | (np.bincount(bucket_idx) > 1))[bucket_idx]
    )
    entries = entries.take(order[colliding_idx])
    entries["spread"] = is_salted[bucket_idx[colliding_idx]]
    entries = entries.take(
        np.lexsort([entries[name] for name in ("digest", "length", "group")])
    )
    entries = entries.compress(group_start_mask(entries["group"], entries["digest"]))
    similar_length = np.diff(entries["length"]) <= _max_edit_distances(
        entries["length"][1:], min_similarity
    )
    similar_length = np.flatnonzero(
        similar_length & ~group_start_mask(entries["group"])[1:]
    )
    is_candidate = entries["spread"].copy()
    is_candidate[similar_length] = is_candidate[similar_length + 1] = True
    entries = entries.compress(is_candidate)
    # Derive an unsalted bucket's ID from its lines, so lines that share many bands are compared once. The upper
    # 32 bits come from the minimum digest alone, which co-locates a cluster's overlapping buckets in one task.
    is_bucket_start = group_start_mask(entries["group"])
    min_digest, digest_sum = (
        ufunc.reduceat(entries["digest"], np.flatnonzero(is_bucket_start))
        for ufunc in (np.minimum, np.add)
    )
    membership_hashes = (min_digest << np.uint64(32) | digest_sum >> np.uint64(32))[
        np.cumsum(is_bucket_start) - 1
    ]
    bucket_ids = np.where(
        entries["spread"], mix64(entries["group"].astype(np.uint64)), membership_hashes
    )
    return pa.table(
        {
            "group": bucket_ids.astype(np.int64),
            "digest": entries["digest"].astype(np.int64),
        }
    )


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most `limit`, using Myers' bit-parallel algorithm (1999)."""
    if abs(len(one) - len(other)) > limit:
        return False
    if _greedy_edit_upper_bound(one.split(" "), other.split(" "), limit) <= limit:
        return True
    char_masks = _build_char_bitmasks(one)
    length_diff = len(one) - len(other)
    limit = int(limit)
    # Only rows from `top` to `bottom` can lie on a path within the limit. `top_distance` is the distance at `top`,
    # and `vp` and `vn` are the bit vectors of positive and negative vertical deltas.
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(other), 32):
        end = min(start + 32, len(other))
        shift = max(0, start + (length_diff - limit) // 2) - top
        dropped_mask = (1 << shift) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + end
            - start
        )
        overlap_mask, top = (1 << bottom - top) - 1 >> shift, top + shift
        bottom = min(len(one), end + (length_diff + limit + 1) // 2)
        band_mask = (1 << bottom - top) - 1
        vp = vp >> shift | band_mask ^ overlap_mask
        vn = vn >> shift
        window_masks = {
            char: char_masks.get(char, 0) >> top & band_mask
            for char in set(other[start:end])
        }
        for char in other[start:end]:
            eq = window_masks[char] | vn
            d0 = ((eq & vp) + vp) ^ vp | eq
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
        # Distances never decrease along the diagonal ending in the final cell, so check it periodically to exit early.
        prefix_mask = (1 << max(0, end + length_diff - top)) - 1
        if (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
            > limit
        ):
            return False
    return True


def _build_char_bitmasks(line: str) -> dict[str, int]:
    """Map each character in a line to a bitmask of its positions."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4")
    return {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(line)
    }


def _greedy_edit_upper_bound(
    left_words: list[str], right_words: list[str], limit: int
) -> int:
    """Upper-bound the edit distance by greedy word alignment, which confirms most near duplicates in linear time."""
    edits = 0
    while left_words and right_words and edits <= limit:
        if left_words[-1] == right_words[-1]:
            del left_words[-1], right_words[-1]
        elif left_words[-3:-1] == right_words[-2:]:
            edits += len(left_words.pop()) + 1
        elif left_words[-2:] == right_words[-3:-1]:
            edits += len(right_words.pop()) + 1
        else:
            edits += max(len(left_words.pop()), len(right_words.pop()))
    return (
        edits
        + sum(map(len, left_words + right_words))
        + len(left_words)
        + len(right_words)
    )


def _normalize_lines(lines: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(pc.utf8_lower(lines))
    translated = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = translated != ord(" ")
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return pc.ascii_trim(
        pack_binary(translated[keep_mask], offsets).view(pa.string()), " "
    )


def _compute_fingerprints(lines: pa.Array) -> np.ndarray:
    """Return line fingerprints as a 2 x N array of digests and checksums."""
    hashes = b"".join(
        [sha256(line).digest() for line in lines.cast(pa.binary()).to_numpy(False)]
    )
    return np.frombuffer(hashes, "<i8").reshape(-1, 4).T[:2].copy()


def _fingerprint_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        lines_by_doc = pc.split_pattern(chunk["text"], "\n")
        lines = _normalize_lines(lines_by_doc.flatten())
        if len(nonempty_idx := np.flatnonzero(pc.binary_length(lines))):
            doc_idx, line_idx = expand_counts(
                pc.list_value_length(lines_by_doc).to_numpy()
            )
            positions = {
                "key": chunk["key"].take(doc_idx[nonempty_idx]),
                "line": line_idx[nonempty_idx].astype(np.int32),
            }
            yield pa.record_batch(
                positions
                | dict(
                    zip(
                        _FINGERPRINT_COLUMNS,
                        _compute_fingerprints(lines.take(nonempty_idx)),
                    )
                )
            )


def _fetch_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        requested = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        doc_idx = expand_counts(pc.list_value_length(chunk["wanted"]).to_numpy())[0]
        lines = lines.values.take(
            lines.offsets.to_numpy()[doc_idx] + requested["line"].to_numpy()
        )
        yield requested.drop_columns("line").append_column(
            "text", _normalize_lines(lines)
        )


class _LineMatcher:
    """Matches lines by edit distance. The prefilter uses lower bounds on the distance, so it has no false negatives.

    Two lines can share many buckets (`groups`). They are always compared when the current bucket (`venue`) is the
    lowest they share. In other buckets the pair is skipped once either line has failed a comparison, so a large set
    of lines just below the similarity threshold is not compared again in every band.
    """

    def __init__(self, min_similarity: float, rows: pa.Table):
        texts = rows["text"].combine_chunks()
        groups = rows["groups"].combine_chunks()
        self._lengths = pc.utf8_length(texts).to_numpy()
        self._limits = _max_edit_distances(self._lengths, min_similarity)
        encoded = texts.dictionary_encode()
        self._line = encoded.indices.to_numpy().astype(np.int64)
        self._distances = _BatchEditDistance(encoded.dictionary)
        self._failed = np.zeros(len(rows), np.bool_)

        row_idx = pc.list_parent_indices(groups).to_numpy()
        bucket_ids = groups.flatten().to_numpy()
        is_lower = bucket_ids < rows["venue"].to_numpy()[row_idx]
        unique_buckets, bucket_ids = np.unique(
            bucket_ids[is_lower], return_inverse=True
        )
        # Store each row's buckets below its `venue` in one sorted array of composite (row, bucket) keys.
        self._group_count = len(unique_buckets)
        self._lower = np.sort(row_idx[is_lower] * len(unique_buckets) + bucket_ids)
        self._lower_bounds = counts_to_offsets(
            np.bincount(row_idx[is_lower], minlength=len(rows))
        )

        # Lines too long to sketch get all bits set and a count of zero, so they always pass the bigram filter.
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        bigrams = np.full((len(lengths), 2**_SKETCH_BITS // 64), ~np.uint64(0))
        counts = np.zeros(len(lengths), np.int16)
        short_idx = np.flatnonzero(lengths <= _MAX_SKETCHED_LENGTH)
        for indices in (
            short_idx[block]
            for block in slice_by_size(lengths[short_idx], _NGRAMS_PER_BLOCK)
        ):
            bigrams[indices] = self._sketches(encoded.dictionary.take(indices))
            counts[indices] = np.bitwise_count(bigrams[indices]).sum(axis=1)
        self._bigrams, self._bigram_counts = (
            bigrams[self._line].T.copy(),
            counts[self._line],
        )

    @staticmethod
    def _sketches(lines: pa.Array) -> np.ndarray:
        """Build a bigram bitset per line. Each repeat of a bigram sets the bit after that of its previous occurrence."""
        hashes, offsets = _hash_ngrams(lines, 2)
        line_idx = np.repeat(np.arange(len(lines), dtype=np.uint32), np.diff(offsets))
        hashes = np.sort(line_idx << 16 | hashes >> 16)
        occurrence_idx = expand_counts(
            np.diff(np.flatnonzero(group_start_mask(hashes)), append=len(hashes))
        )[1]
        bits = np.zeros(len(lines) << _SKETCH_BITS, np.bool_)
        bits[
            line_idx << _SKETCH_BITS | (hashes + occurrence_idx) & (2**_SKETCH_BITS - 1)
        ] = True
        return np.packbits(bits).view(np.uint64).reshape(len(lines), -1)

    def possible(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a candidate mask, given that an edit removes at most one character and two bigrams from either line."""
        limits = np.maximum(self._limits[one], self._limits[other])
        unmatched_bigrams = np.maximum(
            self._bigram_counts[one], self._bigram_counts[other]
        )
        for bits in self._bigrams:
            unmatched_bigrams -= np.bitwise_count(bits[one] & bits[other])
        return (np.abs(self._lengths[one] - self._lengths[other]) <= limits) & (
            unmatched_bigrams <= 2 * limits
        )

    def screen(self, left: slice, right: slice) -> np.ndarray:
        return self.possible(
            np.arange(left.start, left.stop)[:, None],
            np.arange(right.start, right.stop),
        )

    def confirm(self, one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray:
        one, other = np.atleast_1d(one, other)
        should_compare = ~(self._failed[one] | self._failed[other])
        should_compare[~should_compare] = ~self._share_a_lower_group(
            one[~should_compare], other[~should_compare]
        )
        one = one[should_compare]
        other = other[should_compare]
        matches = np.zeros(len(should_compare), np.bool_)
        low, high = np.sort([self._line[one], self._line[other]], axis=0)
        _, unique_idx, inverse_idx = np.unique(
            low * len(self._line) + high, return_index=True, return_inverse=True
        )
        limits = np.maximum(self._limits[one], self._limits[other])
        matches[should_compare] = is_match = self._distances.within(
            low[unique_idx], high[unique_idx], limits[unique_idx]
        )[inverse_idx]
        self._failed[one[~is_match]] = self._failed[other[~is_match]] = True
        return matches

    def _share_a_lower_group(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        starts = self._lower_bounds[one]
        pair_idx, offset = expand_counts(self._lower_bounds[one + 1] - starts)
        lookup_keys = (
            self._lower[starts[pair_idx] + offset]
            + (other - one)[pair_idx] * self._group_count
        )
        found = (
            self._lower.take(np.searchsorted(self._lower, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(pair_idx[found], minlength=len(one)) > 0


class _BatchEditDistance:
    """Vectorized `within_edits` for pairs drawn from a fixed set of lines."""

    def __init__(self, lines: pa.Array):
        self._lines = lines
        self._lengths = pc.utf8_length(lines).to_numpy()
        self._starts = counts_to_offsets(self._lengths + _STRIPE_WIDTH)
        # Pad the last stripe of each line with a common suffix, which does not affect edit distances.
        padded = pc.binary_join_element_wise(lines, "\n" * _STRIPE_WIDTH, "")
        blocks = slice_by_size(self._lengths + _STRIPE_WIDTH, _BLOCK_WORDS)
        char_to_id = np.zeros(0x110000, np.uint32)
        self._alphabet = 1
        encoded_blocks = []
        for code_points in (_code_points(padded[block]) for block in blocks):
            if not (char_ids := char_to_id.take(code_points)).all():
                unseen = np.flatnonzero(np.bincount(code_points[char_ids == 0]))
                char_to_id[unseen] = self._alphabet + np.arange(len(unseen))
                self._alphabet = self._alphabet + len(unseen)
                char_ids = char_to_id.take(code_points)
            encoded_blocks.append(char_ids.astype(np.min_scalar_type(self._alphabet)))
        padding = np.zeros(self._lengths.max() + _STRIPE_WIDTH, np.uint8)
        self._letters, self._starts = np.concatenate(
            [padding, *encoded_blocks, padding]
        ), self._starts + len(padding)

    def within(
        self, one: np.ndarray, other: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's edit distance is within its limit. Limits must not exceed the maximum line length."""
        is_match = np.zeros(len(one), np.bool_)
        widths = _STRIPE_WIDTH + limits
        # Batch pairs whose limits are close enough to share one diagonal band.
        tiers = np.where(
            np.abs(self._lengths[one] - self._lengths[other]) <= limits,
            np.ceil(2 * np.log2(widths)),
            0,
        )
        for tier in np.unique(tiers[tiers > 0]):
            tier_pairs = np.flatnonzero(tiers == tier)
            for indices in (
                tier_pairs[block]
                for block in slice_by_size(
                    widths[tier_pairs] + self._alphabet, _BLOCK_WORDS
                )
            ):
                is_match[indices] = self._in_stripes(
                    one[indices], other[indices], limits[indices]
                )
        return is_match

    def _in_stripes(
        self, one: np.ndarray, other: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Evaluate the edit distance matrices stripe by stripe, with one row per character of `one`.

        Falls back to `within_edits` once few pairs remain unresolved.
        """
        is_match, pairs, row_offset = (
            np.zeros(len(one), np.bool_),
            np.arange(len(one)),
            0,
        )
        length_diff = self._lengths[other] - self._lengths[one]
        # A path within the limit deviates at most `left_width` columns to the left of the main diagonal.
        left_width = (limits - length_diff) // 2
        columns = np.arange(limits.max())[:, None]
        # The row above a stripe is delta-encoded: `base_distance` at the band's left edge, followed by `deltas`.
        base_distance = left_width
        deltas = np.where(columns < left_width, np.int8(-1), np.int8(1))
        while len(pairs) > _FEW_PAIRS * (1 + len(columns) / _STRIPE_WIDTH):
            row_starts = self._starts[one[pairs]] + row_offset
            col_starts = self._starts[other[pairs]] + row_offset - left_width[pairs]
            deltas = self._stripe(
                row_starts,
                col_starts,
                np.vstack([deltas, np.ones((_STRIPE_WIDTH, len(pairs)), np.int8)]),
            )
            base_distance = (
                base_distance + _STRIPE_WIDTH + deltas[:_STRIPE_WIDTH].sum(axis=0)
            )
            deltas = deltas[_STRIPE_WIDTH:]
            row_offset = row_offset + _STRIPE_WIDTH
            # Distances never decrease along the diagonal ending in the final cell.
            distances = base_distance + (
                deltas * (columns < (left_width + length_diff)[pairs])
            ).sum(axis=0)
            is_match[pairs] = (
                distances + np.maximum(self._lengths[one[pairs]] - row_offset, 0)
                <= limits[pairs]
            )
            unresolved = (distances <= limits[pairs]) & ~is_match[pairs]
            pairs, base_distance, deltas = (
                pairs[unresolved],
                base_distance[unresolved],
                deltas.compress(unresolved, axis=1),
            )
        remaining_lines = (
            self._lines.take(side[pairs]).to_pylist() for side in (one, other)
        )
        is_match[pairs] = list(
            map(within_edits, *remaining_lines, limits[pairs].tolist())
        )
        return is_match

    def _stripe(
        self, row_starts: np.ndarray, col_starts: np.ndarray, deltas: np.ndarray
    ) -> np.ndarray:
        """Compute the horizontal deltas in the last row of each pair's stripe from those in the row above the stripe."""
        pair_offsets = np.arange(len(row_starts)) * self._alphabet
        char_masks = np.zeros(len(row_starts) * self._alphabet, np.uint64)
        bits = np.tile(1 << np.arange(_STRIPE_WIDTH, dtype=np.uint64), len(row_starts))
        np.add.at(
            char_masks,
            (
                sliding_window_view(self._letters, _STRIPE_WIDTH)[row_starts]
                + pair_offsets[:, None]
            ).ravel(),
            bits,
        )
        # Positive and negative horizontal deltas per column: initially the carry-in, then overwritten with the stripe's own.
        horizontal = np.stack([deltas > 0, deltas < 0], axis=1).astype(np.uint64)
        eq_masks = (
            char_masks.take(
                sliding_window_view(self._letters, len(deltas))[col_starts].T.copy()
                + pair_offsets
            )
            | horizontal[:, 1]
        )
        vp = np.full(len(row_starts), ~np.uint64(0))
        vn = np.zeros(len(row_starts), np.uint64)
        (hp, hn), (hp_shifted, hn_shifted) = unshifted, shifted = np.empty(
            (2, 2, len(row_starts)), np.uint64
        )
        for eq, carry in zip(eq_masks, horizontal):
            d0 = ((eq & vp) + vp) ^ vp | eq | vn
            np.bitwise_or(vn, ~(d0 | vp), hp)
            np.bitwise_and(d0, vp, hn)
            np.bitwise_or(unshifted + unshifted, carry, shifted)
            vp, vn, carry[...] = (
                hn_shifted | ~(d0 | hp_shifted),
                hp_shifted & d0,
                unshifted,
            )
        carry_out = (horizontal.view(np.int64) < 0).view(np.int8)
        return carry_out[:, 0] - carry_out[:, 1]
