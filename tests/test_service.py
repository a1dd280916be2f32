import pytest
from pyspark.errors import ArithmeticException

from netsluice.operators import rollups
from netsluice.plans import service, traffic
from netsluice.schemas import STORED_FLOW
from tests.support import at, flow, collect_rows


@pytest.mark.parametrize(
    ("plan", "name", "value"),
    [
        (service.top_talkers, "limit", 0),
        (service.top_talkers, "limit", 501),
        (traffic.top_talkers_in_range, "limit", 501),
        (service.bandwidth_per_minute, "minutes", 0),
        (service.bandwidth_per_minute, "minutes", 1441),
    ],
)
def test_out_of_range_arguments_are_rejected_before_reading(
    spark, tmp_path, plan, name, value
):
    with pytest.raises(ValueError, match=name):
        plan(spark, str(tmp_path / "absent"), **{name: value})


def test_ranking_counts_duplicates_and_breaks_ties_lexicographically(spark):
    flows = [flow(src="10.0.0.9", size=5), flow(src="10.0.0.10", size=5)] + [
        flow(src="10.0.0.5", size=3)
    ] * 2
    ranking = rollups.top_talkers(
        rollups.talker_rollup(spark.createDataFrame(flows, STORED_FLOW)), limit=2
    )
    assert [row[:2] for row in collect_rows(ranking)] == [
        ("10.0.0.5", 6),
        ("10.0.0.10", 5),
    ]


def test_lookback_excludes_partial_first_minute_and_includes_future_minutes(spark):
    flows = spark.createDataFrame(
        [flow("10:09"), flow("10:00:45"), flow("10:01")], STORED_FLOW
    )
    series = rollups.bandwidth_per_minute(
        rollups.minute_rollup(flows), minutes=5, now=at("10:05:30")
    )
    assert [row[0] for row in collect_rows(series)] == [at("10:01"), at("10:09")]


def test_rollup_raises_on_int64_overflow(spark):
    with pytest.raises(ArithmeticException):
        rollups.talker_rollup(
            spark.createDataFrame([flow(size=2**62)] * 2, STORED_FLOW)
        ).collect()
