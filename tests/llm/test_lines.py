import re
from collections import defaultdict
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netsluice.llm import linking
from netsluice.llm.lines import (
    BANDS,
    _BatchEditDistance,
    _LineMatcher,
    _normalize_lines,
    compute_lsh_bands,
    remove_repeated_lines,
    within_edits,
)
from netsluice.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    documents,
    replace_random_words,
    connected_component_ids,
    make_documents_df,
    in_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, force_large_input_paths


def edit_distance(one, other):
    positions = np.arange(len(other) + 1)
    code_points = np.array([ord(char) for char in other])
    row = positions
    for i, char in enumerate(one, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def longest_common_subsequence(one, other):
    char_masks = defaultdict(int)
    for position, char in enumerate(one):
        char_masks[char] |= 1 << position
    row = full_mask = (1 << len(one)) - 1
    for char in other:
        matched = row & char_masks[char]
        row = (row + matched | row - matched) & full_mask
    return len(one) - row.bit_count()


def fingerprints(lines):
    line_indices, bands = compute_lsh_bands(pa.array(lines), 0.8, range(BANDS))
    return [set(bands[line_indices == i].ravel().tolist()) for i in range(len(lines))]


def add_typos(line, num_typos, seed):
    """Return the line with random character deletions, substitutions and insertions."""
    rng, chars = Random(seed), list(line)
    for position in rng.sample(range(len(chars)), num_typos):
        chars[position] = rng.choice(["", "q", f"{chars[position]}q"])
    return "".join(chars)


def normalised(line):
    return " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))


def is_similar(one, other):
    return within_edits(one, other, max(len(one), len(other)) // 5)


def brute_force(rows):
    split_docs = [
        (doc_id, text, text.split("\n") if text else [])
        for doc_id, text, *_ in in_order(rows)
    ]
    distinct_lines = sorted(
        {normalised(line) for *_, lines in split_docs for line in lines} - {""}
    )

    def is_near_duplicate(one, other):
        pair = distinct_lines[one], distinct_lines[other]
        min_len, max_len = sorted(map(len, pair))
        # Each character not shared by both lines costs an edit, so these lower bounds prune most pairs cheaply.
        if (
            5 * (max_len - min_len) > max_len
            or 5 * (max_len - longest_common_subsequence(*pair)) > max_len
        ):
            return False
        return 5 * edit_distance(*pair) <= max_len

    group_by_line = dict(
        zip(
            distinct_lines,
            connected_component_ids(len(distinct_lines), is_near_duplicate),
        )
    )
    seen = set()
    for doc_id, text, lines in split_docs:
        removed = []
        for line_index, line in enumerate(map(normalised, lines)):
            if line and group_by_line[line] in seen:
                removed.append(line_index)
            seen.add(group_by_line.get(line))
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, text and deduplicated_text, len(lines), removed


@pytest.mark.parametrize("tile", [1024, 1])
def test_line_deduplication_matches_brute_force(spark, monkeypatch, tile):
    if tile == 1:
        force_large_input_paths(monkeypatch)
        monkeypatch.setattr("netsluice.llm.lines._ENTRIES_PER_PART", 64)
    rng = Random(4)
    notice = generate_text("notice", 60)
    shuffled_notice = " ".join(rng.sample(notice.split(), 60))
    texts = [
        f"{generate_text(n, 12)}\n{replace_random_words(notice, 1 + n % 3, n)}\n---\n\n{rng.choice(['Read more', 'READ  MORE!'])}"
        for n in range(70)
    ]
    rows = documents([*texts, notice, shuffled_notice, "again\r\nagain\n"]) + (
        edge_case_rows() if tile > 1 else []
    )
    expected = list(brute_force(rows))
    assert sum(1 in removed for *_, removed in expected) > 35
    result_df = remove_repeated_lines(make_documents_df(spark, rows), tile=tile)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )


def test_detects_near_duplicates_by_edit_similarity_alone(spark):
    originals = [generate_text(n, 3 + n % 25) for n in range(75)]
    reworded = [
        replace_random_words(line, 1 + line.count(" ") // 10, n)
        for n, line in enumerate(originals)
    ]
    misspelled = [
        add_typos(line, 1 + len(line) // 25, n) for n, line in enumerate(originals)
    ]
    rows = documents([*originals, *reworded, *misspelled])
    expected = {doc_id for doc_id, *_, removed in brute_force(rows) if removed}
    actual = {
        row.doc_id
        for row in remove_repeated_lines(make_documents_df(spark, rows)).collect()
        if row.removed_lines
    }
    assert len(expected) > 120 and actual <= expected
    assert len(actual) / len(expected) >= 0.98


@settings(max_examples=300, deadline=None)
@given(st.text("aé ", min_size=1, max_size=90), st.text("aé ", min_size=1, max_size=90))
def test_edit_distance_threshold_is_exact(one, other):
    distance = edit_distance(one, other)
    assert within_edits(one, other, distance) and not within_edits(
        one, other, distance - 1
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "bc", "déf"]), min_size=5, max_size=40),
        min_size=4,
        max_size=4,
    )
)
def test_edit_distance_threshold_is_exact_with_shared_passages(parts):
    one = " ".join(parts[0] + parts[1] + parts[2])
    other = " ".join(parts[1] + parts[3] + parts[2])
    distance = edit_distance(one, other)
    assert within_edits(one, other, distance) and not within_edits(
        one, other, distance - 1
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abé😀 ", min_size=7, max_size=40), st.integers(0, 6), st.integers())
def test_prefilter_accepts_pairs_at_similarity_threshold(line, num_typos, seed):
    pair = [line, add_typos(line, num_typos, seed)]
    table = pa.table({"text": pair, "groups": [[0], [0]], "venue": [0, 0]})
    matcher = _LineMatcher(1 - edit_distance(*pair) / max(map(len, pair)), table)
    assert matcher.screen(slice(0, 2), slice(0, 2)).all() and matcher.confirm(0, 1)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aB7É😀 -.\t\r\0", max_size=12), max_size=6))
def test_lines_are_normalized_independently(lines):
    assert _normalize_lines(pa.array(["before", *lines])[1:]).to_pylist() == list(
        map(normalised, lines)
    )


@pytest.mark.parametrize("few", [0, 12])
@pytest.mark.parametrize("letters", [2, 5, 700])
def test_batch_edit_distance_threshold_is_exact(monkeypatch, few, letters):
    monkeypatch.setattr("netsluice.llm.lines._FEW_PAIRS", few)
    rng = Random(letters)
    alphabet = ["a", " ", "é", "😀", *map(chr, range(0x4E00, 0x5200))][:letters]
    lines = []
    for length in [1, 63, 64, 65, 128, 129, *rng.choices(range(1, 400), k=50)]:
        line, unrelated = ("".join(rng.choices(alphabet, k=length)) for _ in range(2))
        offset = rng.randrange(length)
        for other in (
            line,
            unrelated,
            add_typos(line, offset // 3, offset),
            line[offset:],
            line[offset:] + unrelated[:offset],
        ):
            lines += rng.sample([line, other], 2)
    distances = np.array(list(map(edit_distance, lines[::2], lines[1::2])))
    within = partial(
        _BatchEditDistance(pa.array(lines)).within,
        np.arange(0, len(lines), 2),
        np.arange(1, len(lines), 2),
    )
    assert within(distances).all() and not within(distances - 1).any()


def test_large_bucket_of_near_misses_is_compared_in_batches(monkeypatch):
    lines = [
        normalised(f"{generate_text('shared', 12)} {generate_text(n, 12)}")
        for n in range(300)
    ]
    lines += [add_typos(line, 3, n) for n, line in enumerate(lines[:20])]
    rows = [
        {"cell": group, "venue": group, "groups": [0, 1], "node": node, "text": line}
        for group in (0, 1)
        for node, line in enumerate(lines)
    ]
    component_ids = connected_component_ids(
        len(lines), lambda *pair: is_similar(*(lines[i] for i in pair))
    )
    scalar_calls = []
    monkeypatch.setattr(
        "netsluice.llm.lines.within_edits",
        lambda *args: scalar_calls.append(args) or within_edits(*args),
    )
    links = linking._find_links_in_bulk(
        partial(_LineMatcher, 0.8), pa.Table.from_pylist(rows).to_batches(100)
    )
    assert_same_rows(
        pa.Table.from_batches(links),
        [link for link in enumerate(component_ids) if link[0] != link[1]],
    )
    assert 250 < len(set(component_ids)) <= 300 and len(scalar_calls) < 1_000


def test_large_bucket_tiles_are_distributed_across_partitions(spark, monkeypatch):
    partition_counts = []
    original_table = ScratchSpace.table

    def record_partition_count(scratch, df):
        if df.columns == ["src", "dst"]:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_table(scratch, df)

    monkeypatch.setattr(ScratchSpace, "table", record_partition_count)
    rows = [
        (0, 0, [0], node, normalised(generate_text(node, 12))) for node in range(40)
    ]
    members_df = spark.createDataFrame(
        rows, "group long, venue long, groups array<long>, node long, text string"
    )
    with ScratchSpace(spark) as scratch:
        assert linking.link_members(
            members_df, partial(_LineMatcher, 0.8), scratch, tile=8
        ).isEmpty()
    assert partition_counts[-1] >= spark.sparkContext.defaultParallelism


def test_line_shares_lsh_band_with_shortest_match_at_any_length():
    lines = [generate_text(length)[:length] for length in range(5, 200)]
    shortened = [line[: len(line) - len(line) // 5] for line in lines]
    assert all(
        one & other for one, other in zip(fingerprints(lines), fingerprints(shortened))
    )


def test_fingerprints_overlap_for_small_edits_but_not_for_unrelated_lines():
    lines = [generate_text(n, 600) for n in range(40)]
    original = fingerprints(lines)
    edited = fingerprints([replace_random_words(line, 1, 0) for line in lines])
    assert (
        min(len(one & other) for one, other in zip(original, edited)) > BANDS * 3 // 4
    )
    assert not any(one & other for one, other in zip(original, original[1:]))
