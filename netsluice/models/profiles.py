"""Unsupervised clustering of source IPs by traffic behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsluice.operators.rollups import sum_columns
from netsluice.sources.scratch import materialize

PROFILE_FEATURES = ("flow_count", "bytes", "packets", "hosts", "ports")


def build_source_profiles(flows: DataFrame) -> DataFrame:
    """Aggregate `PROFILE_FEATURES` per source: traffic volume and distinct destination host and port counts."""
    return flows.groupBy("src_ip").agg(
        F.count("*").alias("flow_count"),
        *sum_columns("bytes", "packets"),
        F.count_distinct("dst_ip").alias("hosts"),
        F.count_distinct("dst_port").alias("ports"),
    )


def cluster_sources(flows: DataFrame, n_clusters: int = 6, seed: int = 7) -> DataFrame:
    """Return each source's profile with its k-means `cluster_id`.

    Features span many orders of magnitude, so they are log-transformed and standardized.
    """
    profiles = materialize(build_source_profiles(flows))
    log_features = [F.log1p(feature) for feature in PROFILE_FEATURES]
    moments = profiles.select(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", F.lit(0))
    training_data = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=n_clusters, predictionCol="cluster_id", maxIter=100, tol=0.01, seed=seed
    ).fit(training_data)
    return model.transform(training_data).drop("features")
