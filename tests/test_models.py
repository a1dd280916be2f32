"""Evaluate models on held-out data."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from netsluice.models import verdicts
from netsluice.models.forecast import forecast_hourly
from netsluice.models.outliers import TrafficModel
from netsluice.models.profiles import cluster_sources
from netsluice.models.templates import mine_templates
from netsluice.plans import learning as plans
from netsluice.schemas import LOG_ENTRY, SOURCE_LABEL, STORED_FLOW
from netsluice.sources.datasets import stream_files
from tests.brute_force import group_by, traffic_totals
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    flow,
    collect_rows,
    read_table_rows,
    write_dataset,
)

CUTOFF = plans.TRAINING_END


def source_hour_key(row):
    return row[1], row[0].replace(minute=0, second=0, microsecond=0)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_classifier_recall_on_held_out_hours(spark, large_dir):
    result = collect_rows(plans.classify_source_hours(spark, large_dir))
    holdout_counts = Counter(
        source_hour_key(row)
        for row in read_table_rows(large_dir, "stored_flows")
        if row[0] >= CUTOFF
    )
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, count) for key, count in holdout_counts.items()],
    )
    predicted = {row[:2]: row[3] for row in result}
    holdout_labels = [
        row
        for row in read_table_rows(large_dir, "source_labels")
        if row[2] and row[:2] in predicted
    ]
    for label, rows in group_by(holdout_labels, lambda row: row[2]).items():
        assert np.mean([predicted[row[:2]] == label for row in rows]) >= 0.85, label


def test_predictions_are_unaffected_by_holdout_labels_file_layout_and_model_reload(
    spark, awkward_dir, tmp_path
):
    baseline = collect_rows(
        plans.classify_source_hours(
            spark, awkward_dir, model_path=str(tmp_path / "model")
        )
    )
    labels = [
        (*row[:2], row[2] if row[1] < CUTOFF else "flood")
        for row in read_table_rows(awkward_dir, "source_labels")
    ]
    tables = {
        "stored_flows": read_table_rows(awkward_dir, "stored_flows")[::-1],
        "source_labels": labels,
    }
    assert_same_rows(
        plans.classify_source_hours(
            spark, write_dataset(tmp_path / "other", tables, files=2)
        ),
        baseline,
    )

    unlabelled_dir = write_dataset(
        tmp_path / "unlabelled", {"stored_flows": tables["stored_flows"]}
    )
    assert_same_rows(
        plans.classify_source_hours(
            spark, unlabelled_dir, model_path=str(tmp_path / "model")
        ),
        baseline,
    )


@pytest.mark.parametrize(("verdict", "expected"), [(None, "normal"), ("scan", "scan")])
def test_classifier_handles_fewer_than_two_classes(spark, verdict, expected):
    features_df = verdicts.build_source_hour_features(
        spark.createDataFrame([flow()], STORED_FLOW)
    )
    labels_df = spark.createDataFrame(
        [("10.0.0.1", at("10:00"), verdict), ("10.9.9.9", at("10:00"), "flood")],
        SOURCE_LABEL,
    )
    model = verdicts.train_verdict_model(features_df, labels_df)
    assert verdicts.predict_verdicts(features_df, model).first().predicted == expected


def test_clusters_converge_with_low_inertia(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sources = group_by(read_table_rows(data_dir, "stored_flows"), lambda row: row[1])
    result = {
        row[0]: row[1:]
        for row in collect_rows(plans.cluster_source_profiles(spark, data_dir))
    }
    assert {ip: count for ip, (count, _) in result.items()} == {
        ip: len(rows) for ip, rows in sources.items()
    }
    features = [
        (
            len(rows),
            *traffic_totals(rows),
            len({r[2] for r in rows}),
            len({r[4] for r in rows}),
        )
        for rows in sources.values()
    ]
    points = np.log1p(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([result[ip][1] for ip in sources])
    distances = np.array(
        [
            ((points - points[cluster_ids == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    assert (distances.argmin(axis=0) == cluster_ids).mean() >= 0.95
    assert np.choose(cluster_ids, distances).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_profiles_share_a_cluster(spark, kinds):
    flows = [
        flow(src=f"10.0.0.{host_id}", size=1000 ** (host_id % kinds))
        for host_id in range(8)
    ]
    clustered_df = cluster_sources(spark.createDataFrame(flows, STORED_FLOW))
    assignments = set(collect_rows(clustered_df.select("bytes", "cluster_id")))
    assert (
        len(assignments) == len({cluster_id for _, cluster_id in assignments}) == kinds
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    cutoff, hourly_bytes = at("2026-09-28"), Counter()
    for row in read_table_rows(large_dir, "stored_flows"):
        hourly_bytes[source_hour_key(row)[1]] += row[6]
    hours, forecast, actual = zip(
        *sorted(collect_rows(plans.forecast_hourly_bytes(spark, large_dir)))
    )
    assert list(hours) == [cutoff + timedelta(hours=offset) for offset in range(48)]
    assert list(actual) == [hourly_bytes[hour] for hour in hours]
    mean = np.mean(
        [hourly_bytes[cutoff - timedelta(hours=lag)] for lag in range(1, 289)]
    )
    assert (
        np.abs(np.subtract(forecast, actual)).mean()
        <= 0.75 * np.abs(np.subtract(mean, actual)).mean()
    )


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    recurring_flows = [flow(f"2026-09-{day} 02:30", size=500) for day in range(25, 30)]
    one_off_flows = [flow("2026-09-28 01:10", size=10**9), flow("01:00", size=77)]
    forecast_df = forecast_hourly(
        spark.createDataFrame(recurring_flows + one_off_flows, STORED_FLOW),
        at("00:00"),
        hours=3,
        history_days=5,
    )
    assert_same_rows(
        forecast_df,
        [(at("00:00"), 0.0, 0), (at("01:00"), 0.0, 77), (at("02:00"), 500.0, 0)],
    )


def test_incidents_are_flagged_and_normal_traffic_is_not(spark, large_dir):
    labels = {row[:2]: row[2] for row in read_table_rows(large_dir, "source_labels")}
    rows_by_label = group_by(
        collect_rows(plans.score_unusual_flows(spark, large_dir)),
        lambda row: labels.get(source_hour_key(row)),
    )
    normal_scores = np.sort([row[9] for row in rows_by_label["normal"]])
    for incident in ("flood", "scan"):
        percentile_ranks = np.searchsorted(
            normal_scores, [row[9] for row in rows_by_label[incident]]
        ) / len(normal_scores)
        assert percentile_ranks.mean() >= 0.8, incident
        assert np.mean([row[11] for row in rows_by_label[incident]]) >= 0.7, incident
    assert np.mean([row[11] for row in rows_by_label["normal"]]) <= 0.02


def test_traffic_model_retains_histograms_for_every_service(spark):
    model = TrafficModel.learn(
        spark.createDataFrame([flow(port=port) for port in range(5_000)], STORED_FLOW)
    )
    assert model.histograms.filter("service != '*'").count() == 5_000


def test_saved_traffic_model_scores_a_stream(spark, tmp_path):
    rng = Random(8)
    training_flows = [
        flow(packets=packets, size=packets * rng.randrange(500, 1_400))
        for packets in rng.choices(range(5, 40), k=2_000)
    ]
    TrafficModel.learn(spark.createDataFrame(training_flows, STORED_FLOW)).save(
        str(tmp_path / "model")
    )
    expected_reason_by_flow = {
        flow(packets=20, size=20_000): None,
        flow(packets=20, size=20_000, port=31_337): "service",
        flow(packets=2**53, size=2**63 - 1): "flow_length",
        flow(packets=20, size=0): "packet_size",
    }
    append_parquet_file(tmp_path / "inbox", list(expected_reason_by_flow), STORED_FLOW)
    scored_df = TrafficModel.load(spark, str(tmp_path / "model")).score(
        stream_files(spark, str(tmp_path / "inbox"), STORED_FLOW)
    )
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "scores")).awaitTermination()
    rows = collect_rows(spark.read.parquet(str(tmp_path / "scores")))
    assert {
        row[:9]: row[10] if row[11] else None for row in rows
    } == expected_reason_by_flow


def test_templates_mask_parameters_and_flag_incident_logs(spark):
    # These log lines are synthetic.
    names = "ada bo cy dee eli fay".split()
    logins = [
        f"login by {name} from 10.0.0.{n} took {n}.5 ms" for n, name in enumerate(names)
    ]
    busy_error = '{"time":"2026-09-30T09:00:00Z","level":"ERROR","msg":"store is busy","status":503}'
    baseline_lines = logins * 20 + [busy_error] * 3 + ["cache warmed", "disk 3 slow"]
    incident_lines = (
        logins + [busy_error] * 6 + ["disk 4 slow", "x " * 3_000 + "checksum mismatch"]
    )
    entries = [
        (at(ts), "c", "stdout", line)
        for ts, lines in (("09:00", baseline_lines), ("10:00", incident_lines))
        for line in lines
    ]
    templates_df = mine_templates(
        spark.createDataFrame(entries, LOG_ENTRY), at("10:00"), rare_share=0.01
    )
    assert_same_rows(
        templates_df.select("template", "entries", "status"),
        [
            ("login by <*> from <IP> took <NUM> ms", 126, "usual"),
            (
                "time: <TIME> level: ERROR msg: store is busy status: <NUM>",
                9,
                "surging",
            ),
            ("cache warmed", 1, "quiet"),
            ("disk <NUM> slow", 2, "rare"),
            ("x " * 3_000 + "checksum mismatch", 1, "new"),
        ],
    )


def test_unseen_tokens_at_any_position_create_new_template(spark):
    # These log lines are synthetic.
    changes = {
        'req {"id":1} finished ok': 'req {"id":2} FATAL out of memory',
        '{"level":"ERROR","event":"cache miss"}': '{"level":"ERROR","event":"disk corrupted"}',
        '{"msg":"trace_id=ab12","err":"slow pe': '{"msg":"trace_id=cd34","err":"broken pi',
        "level=info msg=started": "level=fatal msg=panic",
    } | {
        f"{level} disk full": "FATAL disk full"
        for level in ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")
    }
    entries = [
        (at(ts), "c", "stdout", line)
        for pair in changes.items()
        for ts, line in zip(("09:00", "10:00"), pair)
    ]
    new_templates = (
        mine_templates(spark.createDataFrame(entries, LOG_ENTRY), at("10:00"))
        .filter("status = 'new'")
        .collect()
    )
    assert {row.example for row in new_templates} == set(changes.values())
    assert "msg: err: broken pi" in {row.template for row in new_templates}


def test_every_entry_has_one_template(spark, data_dir):
    templates = collect_rows(
        plans.mine_log_templates(spark, data_dir).select("template", "entries")
    )
    entry_count = len(read_table_rows(data_dir, "container_logs"))
    assert sum(dict(templates).values()) == entry_count
    assert len(templates) < entry_count / 5
