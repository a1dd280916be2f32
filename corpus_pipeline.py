"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory. Every stage except the last
returns the same columns as its input, regardless of their names. Nulls, empty tables and duplicate rows are
handled as documented in `netsluice.llm` and in each operator.

Run it with `spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from netsluice.llm import (
    decontamination,
    mixing,
    near_duplicates,
    plans,
    quality,
    sharding,
)
from netsluice.session import build_session
from netsluice.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, plans.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, plans.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage."""
    docs = plans.read(spark, sf_dir)
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        current_scratch = ScratchSpace(spark)
        docs = current_scratch.table(stage(spark, docs, sf_dir))
        previous_scratch.remove()
        previous_scratch = current_scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a dataset's documents as training shards."
    )
    parser.add_argument(
        "dataset", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.dataset), arguments.output)
