from random import Random

import pytest
from pyspark.sql import functions as F

from netsluice.llm.sharding import assign_shards, write_shards
from tests.brute_force import group_by
from tests.llm.corpora import documents, make_documents_df, edge_case_rows
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def size(text):
    return len((text or "").encode()) + 1


def test_shards_are_balanced_and_only_large_groups_are_split(spark):
    rng = Random(3)
    duplicated_texts = ["é" * rng.randrange(100) + str(i) for i in range(300)] * 2
    rows = (
        documents([*duplicated_texts, "x" * 500]) + [(7, "hot" * 30, "en", "s")] * 400
    )
    result = collect_rows(
        assign_shards(make_documents_df(spark, rows)).select(
            "text", "shard", "slot", "doc_id"
        )
    )
    target_size = sum(size(row[1]) for row in rows) / 8
    by_shard = group_by(result, lambda row: row[1])
    assert sorted(by_shard) == list(range(8))
    for shard_rows in by_shard.values():
        assert sorted(row[2] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(size(row[0]) for row in shard_rows) - target_size) <= 501
    multi_shard_texts = [
        text
        for text, group_rows in group_by(result, lambda row: row[0]).items()
        if len({row[1] for row in group_rows}) > 1
    ]
    assert multi_shard_texts == ["hot" * 30]
    assert_same_rows(
        assign_shards(make_documents_df(spark, rows[::-1], 5)).select(
            "text", "shard", "slot", "doc_id"
        ),
        result,
    )


def test_shards_are_contiguous_in_group_key_order(spark):
    docs_df = make_documents_df(
        spark, documents(["aaa", None, "", "a", "aaaaaaa", "aaa", "aaa"])
    )
    result_df = (
        assign_shards(docs_df, 3, group=F.col("doc_id"))
        .orderBy("doc_id")
        .select("shard", "slot")
    )
    assert collect_rows(result_df) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_written_shards_contain_each_edge_case_row_once(spark, tmp_path):
    docs_df = make_documents_df(spark, edge_case_rows())
    write_shards(assign_shards(docs_df), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(docs_df.columns[:4]), edge_case_rows())
    assert written_df.filter("shard BETWEEN 0 AND 7").select(
        "shard", "slot"
    ).distinct().count() == len(edge_case_rows())
