"""Tests for toxicity training and scoring. The toxic examples are synthetic."""

from random import Random

import numpy as np
import pytest

from netsluice.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    documents,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def add_toxic_words(text, seed):
    rng, words = Random(seed), text.split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["blockhead", "nitwit", "numbskull", "clodpole"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        add_toxic_words(generate_text(n), n) if n % 6 == 0 else generate_text(n)
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1_001, 1),
        (1_000, 0),
        (9_999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, documents(texts) + edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifies_held_out_texts(spark, model):
    texts = [
        (
            add_toxic_words(generate_text(-n - 700), n)
            if n % 2
            else generate_text(-n - 700)
        )
        for n in range(200)
    ]
    scored = score_toxicity(make_documents_df(spark, documents(texts)), model).collect()
    assert np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored]) >= 0.98


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    toxic_suffix_row = (1, f"{generate_text(1, 30_000)} {'NITWIT ' * 2_000}", "en", "s")
    scored = score_toxicity(
        make_documents_df(spark, [*edge_case_rows(), toxic_suffix_row]), model
    ).collect()
    assert len(scored) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.score >= 0.5] == [1]
    assert {row.score for row in scored if not row.text} == {0}


def test_probabilities_sum_to_one_per_context_and_class(model):
    unseen_mass = model.tokens.rows[-1] * (2**32 - len(model.tokens.ids))
    for context in [*model.backoffs.ids[:20], 12_345]:
        seen_mass = model.probabilities(context << 32 | model.tokens.ids).sum(axis=0)
        assert seen_mass + model.backoffs[np.array([context])][
            0
        ] * unseen_mass == pytest.approx([1, 1])


def test_sample_limits_bound_model_size_and_non_toxic_labels_give_low_scores(spark):
    docs_df = make_documents_df(spark, documents([f"w{n:03}" for n in range(100)]))
    labels_df = docs_df.selectExpr("doc_id", "0 AS toxic")
    assert len(train_toxicity_model(docs_df, labels_df, max_docs=10).tokens.ids) == 10
    model = train_toxicity_model(docs_df, labels_df, max_bytes=23)
    assert len(model.tokens.ids) == 5
    assert all(row.score < 0.1 for row in score_toxicity(docs_df, model).collect())
