from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netsluice.llm.arrays import mix64
from netsluice.llm.substrings import (
    find_anchor_contexts,
    recompress,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_documents_df,
    in_order,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, window):
    seen = set()
    for doc_id, text, *_ in in_order(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [1, 7, 20])
def test_substring_deduplication_matches_brute_force(spark, window):
    rng = Random(window)
    passage = generate_text("passage", 60).split()
    texts = [
        f"{generate_text(n, 9)} {' '.join(passage[n % 30 :][: 17 + n % 9])} {generate_text(-n - 99, 5)}"
        for n in range(60)
    ]
    texts += [
        replace_random_words(generate_text("family", 150), n % 4, n) for n in range(12)
    ]
    texts += [" ".join(rng.choices("ab", k=900)) for _ in range(6)]
    texts += [
        " ".join(
            word for word in rng.choices("pqr", k=9) for _ in range(rng.randint(1, 45))
        )
        for _ in range(9)
    ]
    rows = documents([*texts, "a b c " * 40, "z " * 20, "z " * 21]) + edge_case_rows()
    result = collect_rows(
        remove_repeated_passages(make_documents_df(spark, rows, 7), window).select(
            "doc_id", "n_words", "n_removed", "text"
        )
    )
    assert_same_rows(
        [(*row[:3], " ".join(split_words(row[3]))) for row in result],
        brute_force(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, documents(["a b c", " x\ta  b\nc y\n\nz a b c\n", None, ""])
    )
    result = remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    assert [(row.text, row.removed) for row in result] == [
        ("a b c", []),
        (" x\ty\n\nz ", [(1, 4), (6, 9)]),
        (None, []),
        ("", []),
    ]


def hash_word_ids(word_ids):
    return mix64(np.array(word_ids, np.uint64) + np.uint64(1))


@settings(max_examples=300, deadline=None)
@given(
    *(
        st.lists(st.integers(0, 4), min_size=min_size, max_size=40)
        for min_size in (1, 0, 0)
    )
)
def test_window_anchor_is_independent_of_surrounding_words(window, prefix, suffix):
    standalone, embedded = (
        find_anchor_contexts(hash_word_ids(word_ids), len(window))
        for word_ids in (window, prefix + window + suffix)
    )
    assert [bounds[len(prefix)] - len(prefix) for bounds in embedded] == [
        bounds[0] for bounds in standalone
    ]


def test_recompression_shortens_text_and_anchors_are_sparse():
    word_hashes = hash_word_ids(Random(1).choices(range(5_000), k=20_000))
    assert all(
        symbols.size.sum() == len(word_hashes) for symbols in recompress(word_hashes, 4)
    )
    assert len(list(recompress(word_hashes, 4))[-1].name) < 0.35 * len(word_hashes)
    assert len(set(zip(*find_anchor_contexts(word_hashes, 20)))) < len(word_hashes) / 6
