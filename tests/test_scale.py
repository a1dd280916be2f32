"""Tests for scalability properties that cannot be verified from query results on small datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from netsluice.operators import ranges, skew
from netsluice.plans import all_plans
from netsluice.sources import scratch
from netsluice.store.layout import repartition_by_day
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def physical_plan(spark, data_root, capsys):
    def explain(name):
        all_plans()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rankings_apply_top_n_limit_per_partition(physical_plan):
    plan = physical_plan("top_talkers")
    assert (
        "TakeOrderedAndProject" in plan and "partial_sum" in plan and "Sort" not in plan
    )
    assert re.search(r"row_number\(\), 10, Partial", physical_plan("daily_top_talkers"))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("bandwidth_per_minute", "GreaterThanOrEqual(minute_start"),
        ("top_talkers_in_range", "LessThan(ts"),
        ("raw_flow_lookup", "EqualTo(dst_ip"),
        ("decode_avro_messages", "EqualTo(topic"),
    ],
)
def test_filters_are_pushed_down(physical_plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", physical_plan(name))[0]


def test_unused_columns_are_pruned(physical_plan):
    assert (
        "ReadSchema: struct<ts:timestamp,bytes:bigint,packets:bigint>"
        in physical_plan("bandwidth_rates")
    )


def test_messages_are_decoded_once_in_arrow_batches_without_a_shuffle(physical_plan):
    operators = re.findall(
        r"^\(\d+\) (\w+)", physical_plan("decode_avro_messages"), re.MULTILINE
    )
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


@pytest.mark.parametrize(
    "name",
    [
        "agent_silence_gaps",
        "answer_bandwidth_requests",
        "country_traffic_matrix",
        "queue_alerts_with_logs",
        "traffic_spikes",
    ],
)
def test_range_conditions_avoid_cross_joins_and_python_udfs(physical_plan, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", physical_plan(name))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = spark.createDataFrame(
        [(key, 0) for key in [1] * 40 + [2] * 20 + [None] * 9 + [3, 4]],
        "key int, same int",
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "e")], "key int, value string"
    )
    assert_same_rows(
        skew.lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_distributes_identical_hot_key_rows_evenly(spark):
    df = spark.range(1_200_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 99).alias("key")
    )
    bucket_counts = (
        skew.salt_rows(df, skew.find_hot_keys(df, ["key"]), ["key"])
        .groupBy("key", skew.SALT)
        .count()
    )
    assert bucket_counts.select(F.max("count")).first()[0] <= skew.ROWS_PER_SHARE


def test_salting_distributes_hot_key_from_single_partition(spark):
    df = spark.range(400_000, numPartitions=1).withColumn("key", F.col("id") % 1)
    bucket_counts = (
        skew.salt_rows(df, skew.find_hot_keys(df, ["key"]), ["key"])
        .groupBy(skew.SALT)
        .count()
    )
    assert bucket_counts.select(F.max("count")).first()[0] <= 1.05 * skew.ROWS_PER_SHARE


def test_hot_key_detection_is_complete_and_bounded(spark, as_if_large, monkeypatch):
    df = spark.range(20_000).select((F.col("id") % 5_000).alias("key"))
    assert skew.find_hot_keys(df, ["key"]).count() == 5_000
    monkeypatch.setattr(skew, "_MAX_SHARES", 4_000)
    assert skew.find_hot_keys(df, ["key"]).isEmpty()


def test_broadcast_check_accounts_for_row_size(spark):
    df = spark.range(40).withColumn(
        "words", F.array(F.repeat(F.col("id").cast("string"), 2**20))
    )
    assert skew.is_broadcastable(df.limit(2)) and not skew.is_broadcastable(df)


def make_days_df(spark, day_expr, partitions):
    df = spark.range(400_000, numPartitions=partitions).withColumn(
        "day", F.expr(day_expr).cast("int")
    )
    return df.withColumn("ts", F.timestamp_seconds(F.col("day") * 86_400))


def test_repartition_by_day_skips_shuffle_for_time_ordered_input(spark):
    df = make_days_df(spark, "id / 150000", partitions=4)
    assert repartition_by_day(df, "ts") is df


def test_repartition_by_day_colocates_days_and_splits_skewed_timestamp(spark):
    df = make_days_df(spark, "if(id % 2 = 0, 0, id % 101)", partitions=16)
    files = (
        repartition_by_day(df, "ts")
        .withColumn("task", F.spark_partition_id())
        .groupBy("task", "day")
        .count()
    )
    assert files.count() <= 101 + 4
    assert (
        files.groupBy("task")
        .agg(F.sum("count").alias("rows"))
        .select(F.max("rows"))
        .first()[0]
        < 150_000
    )


def test_blocks_cover_each_range_exactly_once(spark):
    bounds = [
        (first, last)
        for first in range(-20, 20)
        for last in range(first - 2, first + 31)
    ]
    blocks = ranges.explode_range_blocks(
        spark.createDataFrame(bounds, "first long, last long"),
        "first",
        "last",
        max_level=4,
    )
    covered = Counter(
        (first, last, value)
        for first, last, level, block in collect_rows(blocks)
        for value in range(block << level, block + 1 << level)
    )
    assert covered == Counter(
        (first, last, value)
        for first, last in bounds
        for value in range(first, last + 1)
    )


def test_materialize_writes_to_shared_directory(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(
        scratch.shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_without_shared_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_output_path(spark, "store")
