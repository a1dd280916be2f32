"""Detect benchmark contamination with phrase search over a positional inverted index of the corpus.

The index is split into segments, each covering a few megabytes of whole documents, so building it needs no
shuffle and posting lists stay short even for the most frequent terms. Each row stores the `frequency` and
`positions` of one `term` in one `segment`. The empty term is a sentinel that marks the start of each
document; its row lists the document `keys`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import (
    counts_to_offsets,
    group_start_mask,
    expand_counts,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from netsluice.llm.corpus import with_document_key, join_results, unnest_row
from netsluice.llm.tokens import (
    ALPHANUMERIC_TABLE,
    CHUNK_BYTES,
    TokenizedTexts,
    iter_text_chunks,
)
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import ScratchSpace, materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SEGMENT_BYTES = 4 * 2**20

# Each task loads one segment and one block of phrases, and checks candidate matches in batches of `_CANDIDATES`.
PHRASES_PER_BLOCK = 100_000
_CANDIDATES = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Flag documents that contain `window` consecutive words from a `benchmark` item (`item_id`, `text`).

    Shorter items must match in full. Words are runs of digits, letters and non-ASCII characters, with
    only A to Z lowercased. `slop` is the maximum number of extra words allowed within a match.

    Adds `n_words`, `n_hit` (words covered by a match), `item_ids` (sorted), `hits` (word offset ranges
    with their item ID) and `contaminated`. Null and empty documents and items have no words and never
    match. Items with the same ID count as one; items with a null ID produce hits but are omitted from
    `item_ids`. Duplicate documents get identical results.
    """
    return unnest_row(
        _with_hits(docs, benchmark, window, slop),
        n_words="n_words",
        n_hit=_count_covered_words(F.col("hits")),
        item_ids=F.sort_array(F.array_distinct(F.array_compact("hits.item_id"))),
        hits="hits",
        contaminated=F.size("hits") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the documents that `mark_contaminated` would flag and return the rest unchanged."""
    return unnest_row(
        _with_hits(docs, benchmark, window, slop).filter(F.size("hits") == 0)
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    keyed_df = with_document_key(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        index = scratch.table(build_index(keyed_df))
        matches = find_phrases(
            index, benchmark_phrases(benchmark, window), scratch, slop
        )
        sorted_hits = F.sort_array(F.collect_set(F.struct("start", "end", "item_id")))
        hits = matches.groupBy("key").agg(sorted_hits.alias("hits"))
        results = materialize(document_lengths(index).join(hits, "key", "left"))
    return join_results(keyed_df, results).withColumn(
        "hits", F.coalesce("hits", F.array())
    )


def build_index(texts: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index texts with unique keys. Materialize the index before searching; it is reusable across benchmarks."""
    schema = "segment long, term string, frequency long, positions binary, keys array<long>, lengths array<long>"
    return texts.select("key", "text").mapInArrow(
        partial(_build_segments, segment_bytes), schema
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the `key` and `n_words` of every indexed document."""
    return (
        index.filter("term = ''")
        .select(F.inline(F.arrays_zip("keys", "lengths")))
        .toDF("key", "n_words")
    )


def benchmark_phrases(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each item's distinct n-grams of `window` words as `item_id` and `terms`, keeping shorter items whole."""
    if window < 1:
        raise ValueError("a window has at least one word")
    words = F.regexp_extract_all(
        F.translate("text", _UPPER, _UPPER.lower()), F.lit(TERM_PATTERN), 0
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    window_start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    terms = F.slice("words", "first", window).alias("terms")
    return items.withColumn("first", window_start).select("item_id", terms).distinct()


def find_phrases(
    index: DataFrame, phrases: DataFrame, scratch: ScratchSpace, slop: int = 0
) -> DataFrame:
    """Find in-order occurrences of each phrase's `terms`, allowing up to `slop` extra words per match.

    Returns `key`, `item_id` and the word offsets `start` and `end`; overlapping matches of an item may
    be merged. Each phrase is sent only to segments that contain its rarest term, and only postings for
    terms used in a phrase are shuffled.
    """
    phrases = scratch.table(
        phrases.select(
            "item_id", "terms", F.monotonically_increasing_id().alias("phrase")
        )
    )
    num_blocks = phrases.count() // PHRASES_PER_BLOCK + 1
    phrases = phrases.withColumn("block", F.pmod(F.hash("phrase"), F.lit(num_blocks)))
    phrase_terms = phrases.select(
        "phrase", "block", F.explode(F.array_append("terms", "")).alias("term")
    )
    term_blocks = scratch.table(
        phrase_terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
    )
    postings = join_lookup_table(index, term_blocks, ["term"], "inner")

    frequencies = scratch.table(
        postings.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    sort_key = F.struct(F.coalesce("frequency", F.lit(0)), "term")
    terms_with_frequency = join_lookup_table(
        phrase_terms.filter("term != ''"), frequencies, ["term"]
    )
    rarest_terms = terms_with_frequency.groupBy("phrase").agg(
        F.min_by("term", sort_key).alias("term")
    )
    segment_phrases = join_lookup_table(
        index.select("segment", "term"),
        scratch.table(phrases.join(rarest_terms, "phrase")),
        ["term"],
        "inner",
    )

    def search(posting_lists: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_segment(posting_lists, queries, slop)

    posting_lists = postings.select(
        "segment", F.explode("blocks").alias("block"), "term", "positions", "keys"
    )
    queries = segment_phrases.select(
        F.col("segment").alias("in_segment"),
        F.col("block").alias("in_block"),
        "item_id",
        "terms",
    )
    schema = f"key long, item_id {phrases.schema['item_id'].dataType.simpleString()}, start long, end long"
    cogrouped = posting_lists.groupBy("segment", "block").cogroup(
        queries.groupBy("in_segment", "in_block")
    )
    return cogrouped.applyInArrow(search, schema)


def _count_covered_words(ranges: Column) -> Column:
    """Count the words covered by the union of `ranges`, which must be sorted by start."""

    def add_range(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc.reach, hit.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, hit.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        ranges, F.expr("struct(0L AS words, 0L AS reach)"), add_range
    ).words


def _build_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, segment_bytes):
        # Tokenize in small batches, so only dictionary-encoded tokens are kept in memory for the whole segment.
        token_batches = [
            _tokenize(batch["text"])
            for batch in iter_text_chunks([chunk], CHUNK_BYTES // 4)
        ]
        terms = pa.chunked_array(token_batches).unify_dictionaries().combine_chunks()
        keys = chunk["key"].to_numpy()
        postings = np.arange(len(terms))
        postings |= np.left_shift(terms.indices.to_numpy(), 32, dtype=np.int64)
        postings.sort()
        frequency = np.bincount(terms.indices.to_numpy())
        lengths = np.diff(postings[: len(keys)], append=len(terms)) - 1
        sentinel_row_offsets = np.minimum(np.arange(len(frequency) + 1), 1) * len(keys)
        yield pa.record_batch(
            {
                "segment": np.full(len(frequency), keys[0]),
                "term": terms.dictionary,
                "frequency": frequency,
                "positions": pack_binary(
                    postings.astype(np.int32), counts_to_offsets(frequency)
                ),
                "keys": pa.ListArray.from_arrays(sentinel_row_offsets, keys),
                "lengths": pa.ListArray.from_arrays(sentinel_row_offsets, lengths),
            }
        )


def _tokenize(texts: pa.Array) -> pa.DictionaryArray:
    """Return the dictionary-encoded words of `texts` in order, with the empty sentinel term before each text."""
    words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)
    encoded = words.strings().dictionary_encode()
    term_ids = np.insert(encoded.indices.to_numpy() + 1, words.bounds[:-1], 0)
    return pa.DictionaryArray.from_arrays(
        term_ids, pa.concat_arrays([pa.array([""]), encoded.dictionary])
    )


class _Postings:
    """A subset of a segment's posting lists, indexed by row. The index after the last row maps to an empty list."""

    def __init__(self, posting_lists: pa.Table):
        self.positions, self.bounds = unpack_binary(
            posting_lists["positions"], np.int32
        )
        self.frequency = np.append(np.diff(self.bounds), 0)
        terms = np.repeat(np.arange(len(self.frequency)) << 32, self.frequency)
        self._postings = np.append(terms | self.positions, 2**62)

    def seek(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or a value past any text if there is none."""
        return self._postings[
            np.searchsorted(self._postings, (term << 32) + position)
        ] - (term << 32)

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as (phrase index, start, end) arrays. `phrases` has one row of term IDs per phrase."""
        frequency_order = np.argsort(self.frequency[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slice_by_size(
            self.frequency[rarest_terms], _CANDIDATES // (slop + 1)
        ):
            phrase_idx, candidate_idx = expand_counts(
                self.frequency[rarest_terms[batch]] * (slop + 1)
            )
            phrase_idx += batch.start
            start = (
                self.positions[
                    self.bounds[rarest_terms[phrase_idx]] + candidate_idx // (slop + 1)
                ]
                - frequency_order[phrase_idx, 0]
            )
            start = np.maximum(start - candidate_idx % (slop + 1), 0)
            for offsets in frequency_order.T[1:]:
                expected = start + offsets[phrase_idx]
                within_slop = (
                    self.seek(phrases[phrase_idx, offsets[phrase_idx]], expected)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            # Every term is within `slop` of its expected position; now verify term order and the exact start.
            end = start
            for offset in range(phrases.shape[1]):
                end = self.seek(phrases[phrase_idx, offset], end) + 1
                within_slop = end <= start + offset + 1 + (slop if offset else 0)
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
                end = end[within_slop]
            yield phrase_idx, start, end


def _search_segment(posting_lists: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    postings = _Postings(posting_lists)
    sentinel_idx = pc.index(posting_lists["term"], "").as_py()
    doc_starts = postings.positions[
        postings.bounds[sentinel_idx] : postings.bounds[sentinel_idx + 1]
    ]
    keys = posting_lists["keys"][sentinel_idx].values.to_numpy()
    term_ids = pc.index_in(pc.list_flatten(queries["terms"]), posting_lists["term"])
    term_ids = term_ids.fill_null(len(posting_lists)).to_numpy().astype(np.int64)
    lengths = pc.list_value_length(queries["terms"]).to_numpy()
    items = (
        queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )

    matches = [np.empty((4, 0), np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for phrase_idx, start, end in postings.intersect(
            term_ids[counts_to_offsets(lengths)[rows, None] + np.arange(length)], slop
        ):
            doc = np.searchsorted(doc_starts, start) - 1
            within_doc = doc == np.searchsorted(doc_starts, end) - 1
            matches.append(
                _merge_matches(
                    np.stack(
                        [items.indices.to_numpy()[rows[phrase_idx]], doc, start, end]
                    )[:, within_doc]
                )
            )
    item, doc, start, end = _merge_matches(np.concatenate(matches, axis=1))
    doc_offset = doc_starts[doc] + 1
    item_ids = items.dictionary.take(item)
    return pa.table(
        {
            "key": keys[doc],
            "item_id": item_ids,
            "start": start - doc_offset,
            "end": end - doc_offset,
        }
    )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches of each item. The matrix rows are item, document, start and end."""
    item, doc, start, end = matches[:, np.lexsort((matches[2], matches[0]))]
    max_end = np.maximum.accumulate(item << 32 | end) & 0xFFFFFFFF
    is_range_start = group_start_mask(item) | (start > np.roll(max_end, 1))
    return np.stack(
        [
            item[is_range_start],
            doc[is_range_start],
            start[is_range_start],
            max_end[np.roll(is_range_start, -1)],
        ]
    )
