"""Model training and inference on historical data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.functions.times import MINUTE
from netsluice.models.forecast import forecast_hourly
from netsluice.models.outliers import TrafficModel
from netsluice.models.profiles import cluster_sources
from netsluice.models.templates import mine_templates
from netsluice.models.verdicts import (
    predict_verdicts,
    build_source_hour_features,
    train_verdict_model,
)
from netsluice.operators.logs import label_logs
from netsluice.plans.common import AS_OF, read_flows
from netsluice.sources.datasets import read_table
from netsluice.sources.files import Folder
from netsluice.sources.scratch import new_output_path

TRAINING_END = datetime(2026, 9, 26, tzinfo=UTC)


def classify_source_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Predict a verdict for each source-hour at or after `cutoff`, using a model trained on earlier labels.

    Loads the model from `model_path` if it exists. Otherwise trains a new model and saves it there.
    """
    flows = read_flows(spark, data_dir)
    model_path = model_path or new_output_path(spark, "verdict-model")
    if Folder(spark, model_path).exists():
        model = PipelineModel.load(model_path)
    else:
        labels = read_table(spark, data_dir, "source_labels").filter(
            F.col("hour_start") < cutoff
        )
        model = train_verdict_model(
            build_source_hour_features(flows.filter(F.col("ts") < cutoff)), labels
        )
        model.save(model_path)
    return predict_verdicts(
        build_source_hour_features(flows.filter(F.col("ts") >= cutoff)), model
    )


def cluster_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into six clusters by traffic profile."""
    return cluster_sources(read_flows(spark, data_dir)).select(
        "src_ip", "flow_count", "cluster_id"
    )


def forecast_hourly_bytes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 9, 28, tzinfo=UTC),
    history_days: int = 12,
) -> DataFrame:
    """Forecast hourly bytes for the two days after `cutoff` from the preceding `history_days`, alongside actuals."""
    return forecast_hourly(
        read_flows(spark, data_dir), cutoff, history_days=history_days
    )


def score_unusual_flows(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Compute outlier scores for flows ingested at or after `cutoff`, using a model trained on earlier flows.

    Loads the model from `model_path` if it exists. Otherwise trains a new model and saves it there.
    """
    flows = read_flows(spark, data_dir)
    model_path = model_path or new_output_path(spark, "traffic-model")
    if Folder(spark, model_path).exists():
        model = TrafficModel.load(spark, model_path)
    else:
        model = TrafficModel.learn(flows.filter(F.col("ingested_at") < cutoff))
        model.save(model_path)
    return model.score(flows.filter(F.col("ingested_at") >= cutoff))


def mine_log_templates(
    spark: SparkSession, data_dir: str, incident_start: datetime = AS_OF - 30 * MINUTE
) -> DataFrame:
    """Mine log templates and flag them as new, rare or surging since `incident_start` (default: last 30 minutes)."""
    return mine_templates(
        label_logs(read_table(spark, data_dir, "container_logs")), incident_start
    )
