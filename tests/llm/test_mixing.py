from random import Random

import numpy as np
import pytest

from netsluice.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.brute_force import group_by
from tests.llm.corpora import make_documents_df, edge_case_rows, split_words
from tests.support import assert_same_rows, collect_rows


def targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, redistributing any excess over twice a source's size."""
    weights = {
        name: (3, 1, 2)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name, share in shares.items()
                if share > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_sources_meet_targets_and_mix_matches_plan(spark, as_if_large):
    rng, config = Random(2), MixConfig(fan_in=16)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "～", None], [12, 1, 3, 2, 1, 2, 5], k=600
    )
    rows = [
        (doc_id, "w " * rng.randrange(900), "en", source)
        for doc_id, source in enumerate(sources)
    ] + edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    plan = plan_mix(docs_df, weights_df, config).collect()
    assert_same_rows(
        [(*row[:4], row.size) for row in plan],
        [(*row, len(split_words(row[1]))) for row in rows],
    )
    by_source = group_by(plan, lambda row: row.source)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size
            and abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
        )

    mixed_df = mix_sources(make_documents_df(spark, rows[::-1], 5), weights_df, config)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select(docs_df.columns[:4]),
        [row[:4] for row in plan for _ in range(row.copies)],
    )


def test_sampling_ignores_document_length_and_excludes_unweighted_sources(spark):
    rows = [
        (
            doc_id,
            "w " * (0, 1, 10, 100)[doc_id % 4],
            "en",
            "web" if doc_id < 8_000 else "other",
        )
        for doc_id in range(8_400)
    ]
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan = collect_rows(
        plan_mix(
            make_documents_df(spark, rows), weights_df, MixConfig(budget=0.3 / 1.05)
        ).select("source", "size", "copies")
    )
    for (source, _), group_rows in group_by(plan, lambda row: row[:2]).items():
        assert np.mean([row[2] for row in group_rows]) == (
            pytest.approx(0.3, abs=0.035) if source == "web" else 0
        )
