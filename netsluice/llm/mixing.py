"""Mix sources to target weights with pivotal sampling (Deville and Tillé, 1998), using only built-in functions.

Every document in a source has the same expected number of copies. The integer part is always included.
The fractional part is rounded pairwise: sampling mass moves randomly between two documents until one is
selected or rejected for an extra copy. This preserves the pair's total mass and both inclusion probabilities.
The undecided document is carried forward in a tree reduction, so the rounding error is less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsluice.llm.corpus import (
    with_document_key,
    with_row_number,
    join_results,
    unnest_row,
)
from netsluice.llm.tokens import WORD_PATTERN
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class MixConfig:
    """Word budget and sampling settings for a source mix.

    The total budget is `budget` times the corpus word count. Each source is capped at `max_epochs` times its
    own word count, and any shortfall is redistributed by weight. `fan_in` is the tree reduction's group size.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0 or self.fan_in < 2:
            raise ValueError(
                "budget and max_epochs must not be negative, and fan_in must be at least 2"
            )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(),
        [F.asc_nulls_last("source")],
        ScratchSpace(docs.sparkSession),
    )
    weight = F.lit(list(map(float, pattern)))[F.col("number") % len(pattern)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count so that sources contribute words in proportion to `weights`.

    Adds `size` (word count), `source_size`, `target` (per source), `copies` and `taken` (words across all
    copies). The last undecided document in each source is rounded to the nearest whole copy, so a source
    deviates from its target by at most half its largest document.

    Results are deterministic for a given seed, regardless of partitioning. Null is treated as a regular
    source. Sources without a positive weight contribute nothing, and duplicate weight entries are summed.
    Texts with no words are sampled at the same rate but add no words. Duplicate rows are sampled separately.
    """
    columns = {name: name for name in ("size", "source_size", "target", "copies")}
    return unnest_row(
        _build_mix_plan(docs, weights, config),
        **columns,
        taken=F.col("size") * F.col("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document unchanged, repeated according to its copy count from `plan_mix`."""
    planned = _build_mix_plan(docs, weights, config)
    return unnest_row(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    keyed_docs = with_document_key(docs)
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(
            keyed_docs.select(
                "key", _source_join_key("row.source"), word_count.alias("size")
            )
        )
        weights = weights.groupBy(_source_join_key("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            doc_sizes.groupBy("pool")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "pool", "left")
        )
        sources = scratch.table(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        candidates = with_row_number(
            doc_sizes, ["pool", F.xxhash64("key", F.lit(config.seed)), "key"], scratch
        )
        candidates = join_lookup_table(
            candidates, _allocate_source_targets(sources, config), ["pool"], "inner"
        ).withColumn("rate", rate)
        selected = _round_fractions(
            candidates, doc_sizes.count(), scratch, config
        ).withColumn("extra", F.lit(1))
        copies = (
            (F.floor("rate") + F.coalesce("extra", F.lit(0)))
            .cast("int")
            .alias("copies")
        )
        plan = materialize(
            candidates.join(selected, "key", "left").select(
                "key", "size", "source_size", "target", copies
            )
        )
    return join_results(keyed_docs, plan)


def _source_join_key(source_col: str) -> Column:
    """Encode the source name as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("")
    ).alias("pool")


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (config.budget * total_words - config.max_epochs * (capped_words or 0))
            / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "pool",
                "source_size",
                F.least(cap, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _round_fractions(
    candidates: DataFrame, num_candidates: int, scratch: ScratchSpace, config: MixConfig
) -> DataFrame:
    """Return the keys of documents selected for an extra copy. Each tree level shrinks by a factor of `fan_in`."""
    probability = F.col("rate") % 1
    seed = config.seed
    fan_in = config.fan_in
    selected_dfs = [
        candidates.filter(
            (F.col("size") == 0)
            & (_hash_to_uniform(F.col("key"), F.lit(seed)) < probability)
        ).select("key")
    ]
    doc = _sampling_candidate(
        F.col("key"), F.col("size"), probability * F.col("size")
    ).alias("doc")
    undecided = candidates.filter((F.col("size") > 0) & (probability > 0)).select(
        "pool", "number", doc
    )
    while num_candidates > 1:
        groups = undecided.groupBy(
            "pool", F.expr(f"number div {fan_in}").alias("number")
        )
        groups = groups.agg(
            F.sort_array(F.collect_list(F.struct("number", "doc"))).doc.alias("docs")
        )
        initial_state = F.struct(
            F.col("docs")[0].alias("doc"), F.array().cast("array<long>").alias("won")
        )
        outcome = F.aggregate(
            F.slice("docs", 2, fan_in),
            initial_state,
            lambda acc, x: _pivotal_sampling_step(acc, x, seed),
        )
        level_results = scratch.table(
            groups.select("pool", "number", outcome.alias("outcome"))
        )
        selected_dfs.append(level_results.select(F.explode("outcome.won").alias("key")))
        undecided = level_results.select("pool", "number", "outcome.doc")
        num_candidates = -(-num_candidates // fan_in)
    selected_dfs.append(undecided.filter("2 * doc.mass >= doc.size").select("doc.key"))
    return reduce(DataFrame.union, selected_dfs)


def _pivotal_sampling_step(state: Column, candidate: Column, seed: int) -> Column:
    """Move mass between the pivot and a candidate until one is selected or rejected, preserving both expectations."""
    pivot = state.doc
    total_mass = pivot.mass + candidate.mass
    max_mass = F.least(pivot["size"], total_mass)
    min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
    pivot_gains_mass = (
        _hash_to_uniform(pivot.key, candidate.key, F.lit(seed)) * (max_mass - min_mass)
        < pivot.mass - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            _sampling_candidate(
                donor.key, donor["size"], total_mass - recipient["size"]
            ).alias("doc"),
            F.array_append(state.won, recipient.key).alias("won"),
        )
        donor_rejected = F.struct(
            _sampling_candidate(recipient.key, recipient["size"], total_mass).alias(
                "doc"
            ),
            state.won.alias("won"),
        )
        return F.when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _sampling_candidate(key: Column, size: Column, mass: Column) -> Column:
    """Build the struct for a document of `size` words whose probability of an extra copy is `mass / size`."""
    return F.struct(key.alias("key"), size.alias("size"), mass.alias("mass"))


def _hash_to_uniform(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *cols), 11) / 2**53
