"""Predefined corpus jobs. Each takes `(spark, data_dir)` and returns results for every document in a dataset.

Where a job can be expressed in plain SQL, the adjacent `<PLAN>_SQL` constant holds the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.llm import (
    credentials,
    decontamination,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substrings,
    toxicity,
)
from netsluice.llm.tokens import WORD_PATTERN
from netsluice.session import configure
from netsluice.sources.datasets import table_path

SOURCE_WEIGHTS = (3, 1, 2)


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read all columns of the `documents`, `labels` or `benchmark` table from the dataset in `data_dir`."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids are `held_out` from training for model evaluation."""
    docs = read(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_likelihood",
        "ordinary_likelihood",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality rules."""
    return quality.apply_quality_rules(
        read(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest for kinds that need no supporting match."""
    strong_kinds = [rule.kind for rule in credentials.RULES if rule.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.find_credentials(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with a budget of 150% of the corpus."""
    docs = read(spark, data_dir)
    planned = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    grouped = near_duplicates.group_near_duplicates(read(spark, data_dir))
    return grouped.select("doc_id", "group_id", "group_size", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of roughly equal byte size."""
    docs = read(spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("group"),
    )
    sharded = sharding.assign_shards(docs, size=F.col("size"), group=F.col("group"))
    return sharded.drop("group").withColumn("grown_shard", F.lit(None).cast("int"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return lines.remove_repeated_lines(read(spark, data_dir).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a count and digest of the matched items."""
    marked = decontamination.mark_contaminated(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return marked.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '{decontamination.TERM_PATTERN}') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM texts),
sought AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width,
        array_to_string(words[first:first + 9], ' ') AS phrase
    FROM starts WHERE is_item AND (first = 1 OR first + 9 <= len(words))
), offered AS (
    SELECT id, first, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM starts JOIN (SELECT DISTINCT width FROM sought) ON first + width - 1 <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + width)) AS word FROM offered JOIN sought USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    return licenses.find_licenses(read(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier 20-word passages, and hash the remaining words."""
    normalized_text = F.array_join(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated = substrings.remove_repeated_passages(
        read(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = rf"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest(list_transform(
        range(1, len(words) - 18), lambda first: array_to_string(words[first:first + 19], ' '))) AS phrase
    FROM texts
), judged AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
