import re
from random import Random

import pytest

from netsluice.llm import decontamination
from netsluice.llm.decontamination import mark_contaminated
from tests.llm.corpora import (
    documents,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_match_end(words, start, phrase, slop):
    """Return the exclusive end of a phrase match from `start` that skips at most `slop` words, or None."""
    remaining = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
    return [
        next((end for end, word in remaining if word == term), None) for term in phrase
    ][-1]


def brute_force(rows, items, window, slop):
    phrases = {
        (item_id, tuple(words[i : i + window]))
        for item_id, text in items
        if (words := terms(text))
        for i in range(max(len(words) - window + 1, 1))
    }
    for doc_id, text, *_ in rows:
        words, hit_positions, item_ids = terms(text), set(), set()
        for item_id, phrase in phrases:
            for start, word in enumerate(words):
                if word == phrase[0] and (
                    end := find_match_end(words, start, phrase, slop)
                ):
                    hit_positions.update(range(start, end))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(item_ids - {None}), bool(
            hit_positions
        )


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (5, 2)])
def test_contamination_matches_brute_force(spark, monkeypatch, window, slop):
    monkeypatch.setattr(decontamination, "PHRASES_PER_BLOCK", 40)
    rng = Random(slop)
    question = generate_text("question", 30)
    items = [
        (1, question),
        (1, "Naïve İ"),
        (2, None),
        (3, "?!"),
        (None, "ONE"),
        (10, generate_text("twice", 12)),
        (10, generate_text("twice", 12)),
    ]
    items += [(20 + n, " ".join(rng.choices("abc", k=n))) for n in range(4, 14)]
    texts = [
        " ".join(rng.choices("abcd"[: 3 + n % 2], k=rng.randrange(400)))
        for n in range(30)
    ]
    texts += [
        f"{generate_text(n, 5)} {'-'.join(question.split()[n : 2 * n])}"
        for n in range(8, 13)
    ]
    rows = documents([*texts, *question.split(". ")]) + edge_case_rows()
    marked_df = mark_contaminated(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        window,
        slop,
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        brute_force(rows, items, window, slop),
    )


def test_hits_report_word_offsets_and_never_span_documents(spark, as_if_large):
    docs_df = (
        make_documents_df(
            spark, documents(["so Red, GREEN; blue!", "red green", "blue"]), 1
        )
        .orderBy("doc_id")
        .coalesce(1)
    )
    marked_df = mark_contaminated(
        docs_df,
        spark.createDataFrame([("q", "red green blue")], "item_id string, text string"),
        slop=1,
    )
    assert collect_rows(marked_df.orderBy("doc_id").select("hits")) == [
        ([{"start": 1, "end": 4, "item_id": "q"}],),
        ([],),
        ([],),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contaminated(
        make_documents_df(spark, documents(["a b"])),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert collect_rows(marked_df.select("n_words", "contaminated")) == [(2, False)]
