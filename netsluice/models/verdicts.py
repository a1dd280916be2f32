"""Classify traffic as flood, scan, backup or normal using a model trained on analyst verdicts."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.functions.times import hour_bucket
from netsluice.operators.rollups import sum_columns
from netsluice.sources.scratch import cached

DEFAULT_VERDICT = "normal"
SOURCE_HOUR_KEYS = ["src_ip", "hour_start"]
FEATURES = [
    "flow_count",
    "bytes",
    "packets",
    "hosts",
    "ports",
    "probes",
    "longest_flow_packets",
    "packet_size",
    "packets_per_flow",
    "udp_share",
]

_EXAMPLES_PER_TASK = 20_000


def build_source_hour_features(flows: DataFrame) -> DataFrame:
    """Compute `FEATURES` per source IP and hour. Approximate distinct counts suffice and need only one shuffle."""
    return flows.groupBy("src_ip", hour_bucket("ts").alias("hour_start")).agg(
        F.count("*").alias("flow_count"),
        *sum_columns("bytes", "packets"),
        F.approx_count_distinct("dst_ip", rsd=0.15).alias("hosts"),
        F.approx_count_distinct("dst_port", rsd=0.15).alias("ports"),
        F.count_if((F.col("protocol") == "TCP") & (F.col("packets") <= 3)).alias(
            "probes"
        ),
        F.max("packets").alias("longest_flow_packets"),
        (F.sum("bytes") / F.greatest(F.sum("packets"), F.lit(1))).alias("packet_size"),
        (F.sum("packets") / F.count("*")).alias("packets_per_flow"),
        (F.count_if(F.col("protocol") == "UDP") / F.count("*")).alias("udp_share"),
    )


def train_verdict_model(
    features: DataFrame, labels: DataFrame, seed: int = 7
) -> PipelineModel:
    """Train a random forest on the labeled source-hours. Training is deterministic for a given input.

    Minority classes are weighted to match the majority class. With fewer than two classes, the
    model always predicts the only verdict seen, or `DEFAULT_VERDICT` if there is none.
    """
    with cached(
        features.join(labels.dropna(subset="verdict").distinct(), SOURCE_HOUR_KEYS)
    ) as examples:
        class_counts = dict(sorted(examples.groupBy("verdict").count().collect()))
        verdicts = list(class_counts) or [DEFAULT_VERDICT]
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=verdicts
        )
        if len(verdicts) == 1:
            return PipelineModel(
                [
                    SQLTransformer(
                        statement="SELECT *, 0D AS prediction FROM __THIS__"
                    ),
                    label_decoder,
                ]
            )

        # For reproducibility: integer weights sum exactly, and fixed partitioning and order pin each tree's sample.
        weights = F.lit(
            [max(class_counts.values()) // count for count in class_counts.values()]
        )
        label = (F.array_position(F.lit(verdicts), F.col("verdict")) - 1).cast("int")
        partitioned = examples.repartition(
            math.ceil(sum(class_counts.values()) / _EXAMPLES_PER_TASK),
            *SOURCE_HOUR_KEYS,
        )
        training = partitioned.sortWithinPartitions(*SOURCE_HOUR_KEYS).withColumns(
            {"label": label, "weight": weights[label]}
        )
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(
            weightCol="weight",
            numTrees=24,
            maxDepth=6,
            minInstancesPerNode=3,
            seed=seed,
        )
        return PipelineModel(
            [assembler, forest.fit(assembler.transform(training)), label_decoder]
        )


def predict_verdicts(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict a verdict per source-hour, using a newly trained model or one loaded with `PipelineModel.load`."""
    return model.transform(features).select(
        *SOURCE_HOUR_KEYS, "flow_count", "predicted"
    )
