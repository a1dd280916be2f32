"""Exact substring deduplication using recompression (Jeż, "Recompression", 2013).

Each round compresses runs of equal symbols, then pairs of adjacent symbols. A symbol's name is a hash
of what it replaces and determines whether it can be the left or right side of a pair, so all tasks
agree without a shared dictionary. Identical passages therefore parse to identical symbols, except near
their boundaries. Each symbol tracks its context: the span of words that guarantees the symbol is
formed, regardless of the surrounding text.

A window's anchor is the highest-priority symbol whose context lies inside the window, so identical
windows have identical anchors and no duplicate is missed. Consecutive windows with the same anchor form
a fragment. Only anchors are shuffled, about one per seven words. A fragment whose anchor occurs once is
unique, a fragment seen earlier is a full duplicate, and only the few remaining fragments are compared
window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.batches import (
    CHUNK_ROWS,
    iter_chunks,
    register_pickle_by_value,
)
from netsluice.llm.arrays import GOLDEN_GAMMA, group_start_mask, expand_counts, mix64
from netsluice.llm.corpus import with_document_key, unnest_row
from netsluice.llm.tokens import RollingHash, TokenizedTexts, iter_text_chunks
from netsluice.sources.scratch import ScratchSpace, materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 20

Batches = Iterable[pa.RecordBatch]

# Task-local fragment classification, in order: the only distinct fragment for its anchor, the first of
# several distinct fragments, the first occurrence of any of the others, or a duplicate.
_ONLY_KIND, _FIRST_KIND, _OTHER_KIND, _REPEAT = range(4)

_SECOND_HASH_BASE = 0xD6E8FEB86659FD93

_REWRITTEN_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. Words are split on ASCII
    whitespace and compared verbatim using two 64-bit hashes. Duplicates are detected on the original input.

    Replaces `text` with the remaining text, preserving its whitespace, and adds `n_words`, `n_removed` and
    `removed` (the removed word index ranges). Texts that are null, empty or shorter than a window are
    unchanged. Among duplicate rows, the first keeps its text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.select("key", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        shared_fragments = scratch.table(_find_shared_fragments(texts, window))
        duplicate_fragments = shared_fragments.filter("is_repeat").drop("is_repeat")
        duplicate_windows = _find_repeated_windows(
            texts, shared_fragments.filter("NOT is_repeat"), window
        )
        duplicates = materialize(
            _collect_runs_per_document(duplicate_fragments.union(duplicate_windows))
        )

    def rewrite_texts(originals: pa.Array, runs: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [
                pa.record_batch(
                    {"text": originals.fill_null(""), "given": originals, "runs": runs}
                )
            ]
        )
        return pa.concat_arrays([_remove_windows(chunk, window) for chunk in chunks])

    rewrite_udf = F.arrow_udf(rewrite_texts, _REWRITTEN_SCHEMA).asNondeterministic()
    result = keyed_docs.join(duplicates, "key", "left").select(
        "row", rewrite_udf("row.text", "runs").alias("new")
    )
    return unnest_row(
        result,
        text="new.text",
        n_words="new.n_words",
        n_removed="new.n_removed",
        removed="new.removed",
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs of `count` windows from word `start`. Its word count bounds the list size."""
    return (
        runs.repartition("key")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    )


def _find_shared_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Return fragments that are duplicates (`is_repeat`) or share their anchor with a different fragment.

    As in a partial aggregate, each task emits an anchor once, so even an anchor in every document causes no skew.
    """
    schema = "anchor long, fragment long, key long, start int, count int, kind byte"
    fragments = texts.mapInArrow(
        lambda batches: _combine_fragments(_extract_fragments(batches, window)), schema
    )
    by_anchor = Window.partitionBy("anchor").orderBy("fragment", "key", "start")
    prev_fragment, next_fragment = (
        offset_func("fragment").over(by_anchor) for offset_func in (F.lag, F.lead)
    )
    fragments = fragments.withColumns(
        {
            "is_repeat": (F.col("kind") == _REPEAT)
            | prev_fragment.eqNullSafe(F.col("fragment")),
            "is_new": (F.col("kind") == _ONLY_KIND)
            & prev_fragment.isNull()
            & next_fragment.isNull(),
        }
    )
    frame = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    varied = (F.max("kind").over(frame) > _ONLY_KIND) | (
        F.min("fragment").over(frame) < F.max("fragment").over(frame)
    )
    candidates = fragments.filter("NOT is_new").withColumn("varied", varied)
    return candidates.filter("is_repeat OR varied").select(
        "key", "start", "count", "is_repeat"
    )


def _find_repeated_windows(
    texts: DataFrame, fragments: DataFrame, window: int
) -> DataFrame:
    """Return the windows in `fragments` that duplicate an earlier window in any of those fragments."""
    schema = "hash long, check long, key long, start int, count int, is_repeat boolean"
    candidates = texts.join(_collect_runs_per_document(fragments), "key")
    windows = candidates.mapInArrow(
        lambda batches: _combine_windows(_hash_windows(batches, window)), schema
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "check").orderBy("key", "start")
    )
    return (
        windows.withColumn("turn", row_number)
        .filter("is_repeat OR turn > 1")
        .select("key", "start", "count")
    )


class ParseLevel(NamedTuple):
    """One parse level: each symbol's hash (`name`), word count (`size`) and context range [`low`, `high`)."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[ParseLevel]:
    """Yield the initial parse of a sequence of word hashes, then the parse after each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = ParseLevel(
        word_hashes, np.ones(len(word_hashes), np.int32), positions, positions + 1
    )
    yield symbols
    for _ in range(rounds):
        symbols = _compress_pairs(
            _compress_runs(symbols, len(word_hashes)), len(word_hashes)
        )
        yield symbols


def _compress_runs(symbols: ParseLevel, n_words: int) -> ParseLevel:
    """Merge each maximal run of equal symbols. The context includes both neighbours, since they delimit the run."""
    first = np.flatnonzero(group_start_mask(symbols.name))
    count = np.diff(first, append=len(symbols.name))
    hashes = mix64(symbols.name[first] + count.view(np.uint64) * GOLDEN_GAMMA)
    return ParseLevel(
        hashes,
        symbols.size[first] * count,
        *_merge_contexts(symbols, first - 1, first + count, n_words),
    )


def _compress_pairs(symbols: ParseLevel, n_words: int) -> ParseLevel:
    """Merge adjacent left-right pairs. An unpaired symbol's context includes the neighbour that rules out a pair."""
    is_left = symbols.name.view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_paired = is_pair_start[first]
    is_left = is_left[first]
    hashes = mix64(
        symbols.name[first] * GOLDEN_GAMMA + symbols.name[first + is_paired] * is_paired
    )
    sizes = symbols.size[first] + symbols.size[first + is_paired] * is_paired
    return ParseLevel(
        hashes,
        sizes,
        *_merge_contexts(symbols, first - ~is_left, first + is_left, n_words),
    )


def _merge_contexts(
    symbols: ParseLevel, first: np.ndarray, last: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the contexts of symbols `first` through `last`. An out-of-bounds context fits in no window."""
    return (
        np.append(symbols.low, np.int32(-1))[first],
        np.append(symbols.high, np.int32(n_words + 1))[last],
    )


def find_anchor_contexts(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context range of each window's anchor, chosen by parse level, then size, then hash.

    Contexts roughly double with each round. Recompression stops when they approach half a window, beyond
    which few windows would share an anchor.
    """
    levels = list(recompress(word_hashes, rounds=max(1, window.bit_length() - 3)))
    hashes, sizes, low, high = (np.concatenate(column) for column in zip(*levels))
    level = np.repeat(np.arange(len(levels)), [len(symbols.name) for symbols in levels])
    priority = (
        level << 58
        | np.minimum(sizes, 3) << 56
        | (hashes.view(np.int64) & 0xFFFFFF) << 32
    )
    priority |= 0xFFFFFFFF - np.arange(len(hashes))

    # Reverse sparse table: cover each symbol's window starts with two power-of-two ranges, then push maxima down.
    n_windows = len(word_hashes) - window + 1
    first = np.maximum(high - window, 0)
    end = np.minimum(low + 1, n_windows)
    fits_window = first < end
    first = first[fits_window]
    end = end[fits_window]
    priority = priority[fits_window]
    exponent = np.frexp(end - first)[1].astype(np.int64) - 1
    sparse_table = np.zeros((window.bit_length(), n_windows), np.int64)
    np.maximum.at(sparse_table.ravel(), exponent * n_windows + first, priority)
    np.maximum.at(
        sparse_table.ravel(), exponent * n_windows + end - (1 << exponent), priority
    )
    for exponent in reversed(range(1, len(sparse_table))):
        parent = sparse_table[exponent]
        child = sparse_table[exponent - 1]
        half_width = 1 << (exponent - 1)
        np.maximum(child, parent, out=child)
        np.maximum(child[half_width:], parent[:-half_width], out=child[half_width:])
    anchor_idx = 0xFFFFFFFF - (sparse_table[0] & 0xFFFFFFFF)
    return low[anchor_idx], high[anchor_idx]


def _extract_fragments(batches: Batches, window: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        doc_idx, start = expand_counts(np.maximum(words.counts - window + 1, 0))
        if not len(doc_idx):
            continue
        hashes, positions = words.hashes(), words.bounds[doc_idx] + start
        low, high = (bound[positions] for bound in find_anchor_contexts(hashes, window))
        first = np.flatnonzero(group_start_mask(low, high))
        count = np.diff(first, append=len(positions))
        rolling_hash = RollingHash(hashes)
        yield pa.record_batch(
            {
                "anchor": rolling_hash.of(low[first], high[first]).view(np.int64),
                "fragment": rolling_hash.of(
                    positions[first], positions[first] + count + window - 1
                ).view(np.int64),
                "key": chunk["key"].take(doc_idx[first]),
                "start": start[first].astype(np.int32),
                "count": count.astype(np.int32),
            }
        )


def _combine_fragments(fragments: Batches) -> Batches:
    """Add each fragment's `kind`. Only the first per anchor keeps it as its shuffle key; the rest get unique keys."""
    for columns, order in _argsort_chunks(fragments, "anchor", "fragment"):
        anchor = columns["anchor"][order]
        fragment = columns["fragment"][order]
        is_new_anchor = group_start_mask(anchor)
        is_new_fragment = group_start_mask(anchor, fragment)
        distinct_per_anchor = np.add.reduceat(
            is_new_fragment, np.flatnonzero(is_new_anchor)
        )
        kind = np.empty(len(order), np.int8)
        kind[order] = np.where(is_new_fragment, _OTHER_KIND, _REPEAT)
        kind[order[is_new_anchor]] = np.where(
            distinct_per_anchor > 1, _FIRST_KIND, _ONLY_KIND
        )
        anchor = np.where(
            kind > _FIRST_KIND, _unique_shuffle_keys(columns), columns["anchor"]
        )
        yield pa.record_batch(
            columns
            | {
                "anchor": anchor,
                "fragment": columns["fragment"] * (kind != _REPEAT),
                "kind": kind,
            }
        )


def _hash_windows(batches: Batches, window: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        doc_idx, start, count = _flatten_runs(chunk["runs"])
        run_idx, offset = expand_counts(count)
        hashes = words.hashes()
        positions = (words.bounds[doc_idx] + start)[run_idx] + offset
        yield pa.record_batch(
            {
                "hash": RollingHash(hashes)
                .of(positions, positions + window)
                .view(np.int64),
                "check": RollingHash(hashes, _SECOND_HASH_BASE)
                .of(positions, positions + window)
                .view(np.int64),
                "key": chunk["key"].take(doc_idx[run_idx]),
                "start": (start[run_idx] + offset).astype(np.int32),
            }
        )


def _combine_windows(windows: Batches) -> Batches:
    """Flag task-local duplicate windows, give them unique shuffle keys and merge consecutive ones into runs."""
    for columns, order in _argsort_chunks(windows, "hash", "check"):
        is_repeat = np.empty(len(order), np.bool_)
        is_repeat[order] = ~group_start_mask(
            columns["hash"][order], columns["check"][order]
        )
        run_starts = np.flatnonzero(
            ~is_repeat
            | group_start_mask(
                is_repeat, columns["key"], columns["start"] - np.arange(len(order))
            )
        )
        columns |= {
            "hash": np.where(is_repeat, _unique_shuffle_keys(columns), columns["hash"]),
            "check": columns["check"] * ~is_repeat,
        }
        runs = {
            "count": np.diff(run_starts, append=len(order)).astype(np.int32),
            "is_repeat": is_repeat[run_starts],
        }
        yield pa.record_batch(
            {name: column[run_starts] for name, column in columns.items()} | runs
        )


def _argsort_chunks(
    batches: Batches, *hash_columns: str
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield each bounded chunk's columns and the indices that sort it by `hash_columns`, then by corpus position."""
    for table in iter_chunks(batches, CHUNK_ROWS):
        columns = {name: table[name].to_numpy() for name in table.column_names}
        yield columns, np.lexsort(
            [columns[name] for name in reversed([*hash_columns, "key", "start"])]
        )


def _unique_shuffle_keys(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Return a unique shuffle key per row, for rows that do not need to be co-located with any others."""
    return mix64(
        columns["key"].view(np.uint64) * GOLDEN_GAMMA
        + columns["start"].astype(np.uint64)
    ).view(np.int64)


def _flatten_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, count = runs.flatten().flatten()
    return (
        expand_counts(pc.list_value_length(runs).fill_null(0).to_numpy())[0],
        start.to_numpy(),
        count.to_numpy(),
    )


def _remove_windows(chunk: pa.RecordBatch, window: int) -> pa.Array:
    """Remove the words covered by each text's window runs, along with their trailing whitespace."""
    words = TokenizedTexts(chunk["text"])
    doc_idx, start, count = _flatten_runs(chunk["runs"])
    order = np.lexsort((start, doc_idx))
    doc_idx, first = doc_idx[order], (words.bounds[doc_idx] + start)[order]
    max_end = np.maximum.accumulate(first + count[order] + window - 1)
    is_span_start = group_start_mask(doc_idx) | (first > np.roll(max_end, 1))
    doc_idx, first, end = (
        doc_idx[is_span_start],
        first[is_span_start],
        max_end[np.roll(is_span_start, -1)],
    )

    texts = chunk["given"].cast(pa.binary()).to_pylist()
    bounds = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
    byte_ends = np.minimum(
        np.append(words.starts, words.offsets[-1])[end], words.offsets[doc_idx + 1]
    )
    for row in np.unique(doc_idx):
        spans = slice(bounds[row], bounds[row + 1])
        retained = zip(
            [words.offsets[row], *byte_ends[spans]],
            [*words.starts[first[spans]], words.offsets[row + 1]],
        )
        texts[row] = b"".join(
            words.data[start_byte:end_byte] for start_byte, end_byte in retained
        )
    removed_ranges = [
        (position - words.bounds[doc_idx]).astype(np.int32) for position in (first, end)
    ]
    columns = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_idx, end - first, len(chunk)).astype(np.int64),
        "removed": pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(removed_ranges, ["start", "end"])
        ),
    }
    return pa.record_batch(columns).to_struct_array()
