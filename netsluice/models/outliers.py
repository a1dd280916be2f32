"""Unsupervised, histogram-based anomaly scoring for flows.

Baseline traffic is modelled with histograms of service frequency, per-service flow length and packet
size, hour of day, and per-minute fan-out (targets per source) and fan-in (sources per destination).
A flow's score is its negative log-likelihood under these histograms, in bits, so a flow that scores
one point higher is half as likely.

The training data contains incidents too. To keep them from being learned as normal, a bin's weight
is the square of the sum of the square roots of its hourly flow counts: traffic concentrated in one
hour out of a hundred gets one hundredth of the weight of the same volume spread evenly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.functions.network import PROTOCOL_NAMES
from netsluice.functions.times import HOUR, bucket_number, hour_bucket, minute_bucket
from netsluice.operators.skew import SALT, replicate_for_salts, find_hot_keys, salt_rows
from netsluice.sources.scratch import materialize

# Flows with both ports at or above this value count as a single peer-to-peer service. This caps the
# broadcast model at this many services for each of a few protocols.
_MIN_PEER_PORT = 10_000
_UNSEEN_SERVICE_PROBABILITY = 1 / _MIN_PEER_PORT
_ALL_SERVICES = "*"
_NUM_BINS = 128
# Pseudo-count that smooths each service's histogram towards the global one, to avoid overfitting a short history.
_PRIOR_WEIGHT = 100
# Floor on the median absolute deviation, in bits, so near-constant training data does not flag every small change.
_MIN_DEVIATION = 1.0

_PER_SERVICE_FEATURES = ("flow_length", "packet_size")


def _service_key() -> Column:
    protocol = F.upper(F.trim("protocol"))
    protocol_group = F.when(
        protocol.isin(*PROTOCOL_NAMES.values()), protocol
    ).otherwise("other")
    return F.concat(
        protocol_group,
        F.lit("/"),
        F.least("src_port", "dst_port", F.lit(_MIN_PEER_PORT)).cast("string"),
    )


def _with_fan_in_out(flows: DataFrame) -> DataFrame:
    """Add each flow's per-minute source fan-out and destination fan-in. A count of one is left null."""
    if flows.isStreaming:
        return flows.withColumns({"_fan_out": F.lit(None), "_fan_in": F.lit(None)})
    bucketed = joined = flows.withColumn("_minute", minute_bucket("ts"))
    for name, host_col, peer_cols in (
        ("_fan_out", "src_ip", ["dst_ip", "dst_port"]),
        ("_fan_in", "dst_ip", ["src_ip"]),
    ):
        join_keys = [host_col, "_minute"]
        counts = bucketed.groupBy(*join_keys).agg(
            F.count_distinct(*peer_cols).alias(name)
        )
        hot_keys = find_hot_keys(bucketed, join_keys)
        salted_counts = replicate_for_salts(
            counts.filter(F.col(name) > 1), hot_keys, join_keys
        )
        joined = (
            salt_rows(joined, hot_keys, join_keys)
            .join(salted_counts, [*join_keys, SALT], "left")
            .drop(SALT)
        )
    return joined


def _bin_features() -> dict[str, Column]:
    """Return each feature's bin id, in a separate id range per feature. Numeric features use two bins per doubling."""
    numeric_features = {
        "flow_length": F.col("packets"),
        "packet_size": F.col("bytes") / F.greatest("packets", F.lit(1)),
        "fan_out": F.coalesce("_fan_out", F.lit(1)),
        "fan_in": F.coalesce("_fan_in", F.lit(1)),
    }
    bins = {name: 2 * F.log2(value + 1.0) for name, value in numeric_features.items()}
    bins["hour_of_day"] = F.pmod(bucket_number("ts", HOUR), F.lit(24))
    return {
        name: index * _NUM_BINS + bin_idx.cast("int")
        for index, (name, bin_idx) in enumerate(bins.items())
    }


def _build_histograms(flows: DataFrame) -> DataFrame:
    """Compute the total and per-bin weights for each service and for all services combined."""
    service_bins = [
        F.struct(
            (
                _service_key()
                if name in _PER_SERVICE_FEATURES
                else F.lit(_ALL_SERVICES)
            ).alias("service"),
            bin_id.alias("cell"),
        )
        for name, bin_id in _bin_features().items()
    ]
    per_service_weight = F.when(
        F.col("cell") < len(_PER_SERVICE_FEATURES) * _NUM_BINS, F.col("weight")
    )
    return (
        flows.select(F.inline(F.array(*service_bins)), hour_bucket("ts").alias("hour"))
        .groupBy("service", "cell", "hour")
        .count()
        .groupBy("service", "cell")
        .agg((F.sum(F.sqrt("count")) ** 2).alias("weight"))
        .withColumn(
            "service",
            F.explode(F.array_distinct(F.array("service", F.lit(_ALL_SERVICES)))),
        )
        .groupBy("service", "cell")
        .agg(F.round(F.sum("weight")).alias("weight"))
        .groupBy("service")
        .agg(
            (F.sum(per_service_weight) / len(_PER_SERVICE_FEATURES)).alias(
                "service_weight"
            ),
            F.map_from_entries(F.collect_list(F.struct("cell", "weight"))).alias(
                "cell_weights"
            ),
        )
    )


@dataclass(frozen=True)
class TrafficModel:
    """Baseline traffic histograms and the score threshold above which a flow is anomalous."""

    histograms: DataFrame
    threshold: float

    @classmethod
    def learn(cls, flows: DataFrame, deviations: float = 6.0) -> TrafficModel:
        """Fit the model on historical flows.

        The threshold is the median score plus `deviations` times the median absolute deviation (MAD).
        Unlike a high percentile, it is robust to incidents in the training data.
        """
        flows = _with_fan_in_out(flows)
        model = cls(materialize(_build_histograms(flows)), math.inf)
        score_counts = (
            model._score(flows).groupBy(F.round("score", 2)).count().toArrow()
        )
        if not len(score_counts):
            return model
        scores, counts = (column.to_numpy() for column in score_counts.columns)
        median = np.quantile(scores, 0.5, weights=counts, method="inverted_cdf")
        mad = np.quantile(
            abs(scores - median), 0.5, weights=counts, method="inverted_cdf"
        )
        return replace(
            model, threshold=float(median + deviations * max(mad, _MIN_DEVIATION))
        )

    def score(self, flows: DataFrame) -> DataFrame:
        """Add `score`, `main_reason` (the top contributing feature) and the `unusual` flag.

        On a streaming DataFrame, each flow is scored independently. To include fan-out and fan-in, score
        the micro-batches in `foreachBatch`.
        """
        scored = self._score(_with_fan_in_out(flows)).select(
            *flows.columns, "score", "main_reason"
        )
        return scored.withColumn("unusual", F.col("score") > self.threshold)

    def _score(self, flows: DataFrame) -> DataFrame:
        global_row = self.histograms.filter(F.col("service") == _ALL_SERVICES).first()
        total_weight, global_bins = (
            (global_row.service_weight, global_row.cell_weights)
            if global_row
            else (0, {})
        )
        bins = _bin_features()
        smoothed = np.array(
            [global_bins.get(bin_id, 0) + 1 for bin_id in range(len(bins) * _NUM_BINS)]
        ).reshape(-1, _NUM_BINS)
        prior = F.lit((smoothed / smoothed.sum(axis=1, keepdims=True)).ravel())

        service_weight = F.coalesce("service_weight", F.lit(0))
        probs = {name: prior[bin_id] for name, bin_id in bins.items()}
        for name in _PER_SERVICE_FEATURES:
            bin_weight = F.coalesce(
                F.try_element_at("cell_weights", bins[name]), F.lit(0)
            )
            probs[name] = (bin_weight + _PRIOR_WEIGHT * probs[name]) / (
                service_weight + _PRIOR_WEIGHT
            )
        probs["service"] = (
            service_weight / (total_weight + 1) + _UNSEEN_SERVICE_PROBABILITY
        )
        score = sum(-F.log2(prob) for prob in probs.values())
        named_probs = (
            F.struct(prob.alias("chance"), F.lit(name).alias("name"))
            for name, prob in probs.items()
        )
        least_likely = F.least(*named_probs)

        joined = flows.join(
            F.broadcast(self.histograms), _service_key() == F.col("service"), "left"
        )
        return joined.withColumns({"score": score, "main_reason": least_likely["name"]})

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.histograms.withColumn("threshold", F.lit(self.threshold)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrafficModel:
        """Load a saved model."""
        saved = spark.read.parquet(path)
        threshold = saved.select(
            F.coalesce(F.max("threshold"), F.lit(math.inf))
        ).first()[0]
        return cls(saved.drop("threshold"), threshold)
