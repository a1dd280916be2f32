from collections import Counter

import numpy as np
import pytest

from netsluice.llm.arrays import mix64
from netsluice.llm.near_duplicates import bag_min_hash, group_near_duplicates
from tests.llm.corpora import (
    documents,
    replace_random_words,
    connected_component_ids,
    make_documents_df,
    in_order,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(rows):
    rows = in_order(rows)
    tokenized_docs = [split_words((row[1] or "").lower()) for row in rows]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_docs
    ]

    def is_near_duplicate(left, right):
        small, large = sorted((shingle_counts[left], shingle_counts[right]), key=len)
        return 9 * (small & large).total() >= 4 * (small.total() + large.total())

    component_ids = connected_component_ids(len(rows), is_near_duplicate)
    return [
        (
            row[0],
            rows[component_ids[i]][0],
            component_ids.count(component_ids[i]),
            component_ids[i] == i,
        )
        for i, row in enumerate(rows)
    ]


def run_near_duplicate_grouping(spark, rows, **options):
    return group_near_duplicates(make_documents_df(spark, rows), **options).select(
        "doc_id", "group_id", "group_size", "kept"
    )


def test_groups_match_brute_force(spark):
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    base_words = generate_text("base", 104).split()
    repeated_phrase = generate_text("refrain", 10) + " "
    at_threshold = " ".join(base_words[:84])
    below_threshold = " ".join(base_words[21:])
    same_shingles_different_counts = [
        repeated_phrase * 3,
        repeated_phrase * 30,
        repeated_phrase * 33,
    ]
    texts = [
        *chain,
        " ".join(base_words),
        at_threshold,
        below_threshold,
        *same_shingles_different_counts,
        "ONE",
        generate_text(1),
        generate_text(1).upper(),
        generate_text(2),
    ]
    rows = documents(texts) + edge_case_rows()
    assert_same_rows(run_near_duplicate_grouping(spark, rows), brute_force(rows))


def test_preserves_links_in_groups_split_across_tasks(spark, as_if_large):
    variants = [
        replace_random_words(generate_text("family", 200), 1 + n % 6, n)
        for n in range(90)
    ]
    with_boilerplate = [
        f"{generate_text('boilerplate', 150)} {replace_random_words(generate_text(n // 2, 40), 1, n)}"
        for n in range(80)
    ]
    # A document with up to 25 extra words is still a near-duplicate of the base passage.
    near_threshold = [
        f"{generate_text('passage', 104)} {generate_text(f'own {n}', n)}"
        for n in [0, *range(15, 45)]
    ]
    rows = documents(variants + with_boilerplate + near_threshold)
    assert_same_rows(
        run_near_duplicate_grouping(spark, rows, tile=6), brute_force(rows)
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1] * 50, [1] * 40),
        ([1, 2, 3, 700], [3, 2, 1, 500]),
        ([5], [7]),
        ([1_000_000, 1], [300_000, 9]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(ours, theirs):
    trials, match_rate = 200, 0.0
    for trial in range(trials):
        elements = mix64(
            np.array([*range(len(ours)), *range(len(theirs))], np.uint64)
            + np.uint64(1_000 * trial)
        )
        left, right = bag_min_hash(
            elements, np.array(ours + theirs), np.array([0, len(ours), len(elements)])
        )
        match_rate += (left == right).mean() / trials
    left = Counter(dict(enumerate(ours)))
    right = Counter(dict(enumerate(theirs)))
    assert match_rate == pytest.approx(
        (left & right).total() / (left | right).total(), abs=0.012
    )
