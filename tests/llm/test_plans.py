"""Tests for the built-in jobs and the pipeline, using the provided datasets and edge-case rows."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from netsluice.llm import plans
from netsluice.llm.__main__ import main
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_quality import expected_quality_metrics
from tests.support import assert_same_rows, collect_rows


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


@pytest.fixture
def given_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("plan", [plans.benchmark_contamination, plans.substring_dedup])
def test_plans_match_reference_sql(spark, given_dir, plan):
    assert_same_rows(
        plan(spark, given_dir),
        run_sql(given_dir, getattr(plans, f"{plan.__name__.upper()}_SQL")),
    )


def test_quality_filter_agrees_with_labels(spark, given_dir):
    result = plans.quality_rules(spark, given_dir).collect()
    texts = run_sql(given_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        [row[:7] for row in result], [expected_quality_metrics(*row) for row in texts]
    )
    quality_labels = dict(run_sql(given_dir, "SELECT doc_id, quality FROM labels"))
    for label, min_recall in ((1, 0.99), (0, 0.85)):
        labeled_rows = [
            row
            for row in result
            if quality_labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean([row.kept == label for row in labeled_rows]) >= min_recall


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    toxicity_labels = dict(
        run_sql(data_root / "sf0.1", "SELECT doc_id, toxic FROM labels")
    )
    held_out = (
        plans.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    for label, min_recall in ((1, 0.8), (0, 0.99)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if toxicity_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize(
    "report", ["license_scan", "line_dedup", "near_dedup", "source_mix"]
)
def test_cli_report_contains_each_document_once(spark, data_root, tmp_path, report):
    main([report, str(data_root / "sf0.001"), str(tmp_path / "report")], spark)
    written_df = spark.read.parquet(str(tmp_path / "report")).select("doc_id")
    assert_same_rows(
        written_df, run_sql(data_root / "sf0.001", "SELECT doc_id FROM documents")
    )


def write_dataset(spark, folder, rows):
    make_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, tmp_path):
    bad_texts = [
        generate_text("junk").upper(),
        replace_random_words(generate_text(3, 200), 1, 0),
        f"{generate_text('leak')} {generate_text('item', 20)}",
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        documents([*(generate_text(n, 200) for n in range(30)), *bad_texts])
        + edge_case_rows(),
    )
    docs_df = input_df = plans.read(spark, data_dir)
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.schema == input_df.schema
            and docs_df.filter("key != 'extra' OR kept != 'extra'").isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - filtered == Counter(
        [30, 1_001, 1_002, 1_003, 1_004, 1_006, 1_007, None]
    )
    assert filtered - deduplicated == Counter([31, 1_000, 2**63 - 1])
    assert deduplicated - decontaminated == Counter([32])
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert sharded == mixed and docs_df.columns[-2:] == ["shard", "slot"]


def test_pipeline_handles_empty_stage_output(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, write_dataset(spark, tmp_path, documents(["too short"]))
            )
        )
        == []
    )
