"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic text and one on ordinary text.

Tokens are lowercased words. Longer words are preceded by a four-byte stem token, so inflected forms share
statistics. Each class has a bigram model that backs off to its own unigram model, and both unigram models
back off to a shared model. As in Kneser and Ney (1995), a lower-order model counts only the mass discounted
by the model above it, which favours tokens seen in many contexts over tokens frequent in just one. An n-gram
too rare or too evenly distributed to separate the classes passes its entire count to the backoff model, so
it has the same weight in both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.arrays import counts_to_offsets, group_start_mask, expand_counts
from netsluice.llm.corpus import nest_row, unnest_row
from netsluice.llm.near_duplicates import SHINGLE_WORDS, build_shingle_bags
from netsluice.llm.tokens import ALPHANUMERIC_TABLE, TokenizedTexts, iter_text_chunks
from netsluice.sources.scratch import ScratchSpace

register_pickle_by_value(__name__)

MAX_TRAINING_DOCS = 50_000
MAX_TRAINING_BYTES = 256 * 2**20

_CLASSES = ("toxic", "ordinary")
_DISCOUNT = 0.75

# G-test critical value (p = 0.001) above which an n-gram keeps its per-class counts.
_SIGNIFICANCE_THRESHOLD = 10.83

_STEM_BYTES = 4
_TOKEN_ID_SPACE = 2**32


@dataclass(frozen=True)
class LookupTable:
    """Numeric rows keyed by sorted id. The last row is the default for missing ids."""

    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, default_row: list[float]) -> LookupTable:
        ids, *columns = (
            column.to_numpy() for column in df.toArrow().sort_by("id").columns
        )
        return cls(ids, np.vstack([np.stack(columns, axis=1), default_row]))

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.ids, ids)
        found = self.ids.take(positions, mode="clip") == ids if len(self.ids) else False
        return self.rows[np.where(found, positions, -1)]


@dataclass(frozen=True)
class ToxicityModel:
    """Interpolated bigram model with one column per class.

    P(token | context) = bigrams[bigram] + backoffs[context] * tokens[token]
    """

    bigrams: LookupTable
    backoffs: LookupTable
    tokens: LookupTable
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return per-class probabilities for bigrams packed as context (high 32 bits) and token (low 32 bits)."""
        backoffs = _map_distinct_values(self.backoffs.__getitem__, bigrams >> 32)
        return self.bigrams[bigrams] + backoffs * _map_distinct_values(
            self.tokens.__getitem__, bigrams % _TOKEN_ID_SPACE
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and its mean log-likelihood per token under each class."""
        doc_idx, bigrams = _bigrams(texts)
        log_probs = _map_distinct_values(
            lambda distinct: np.log(self.probabilities(distinct)), bigrams
        )
        lengths = np.bincount(doc_idx, minlength=len(texts))
        toxic, ordinary = (
            np.bincount(doc_idx, column, len(texts)) / np.maximum(lengths, 1)
            for column in log_probs.T
        )
        score = np.where(
            lengths > 0, _sigmoid(self.slope * (toxic - ordinary) + self.intercept), 0.0
        )
        return pa.StructArray.from_arrays(
            [score, toxic, ordinary], ["score", *_CLASSES]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on the full text of documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is broadcast to every executor, so its size is bounded by training on a hash-based sample of
    at most `max_docs` documents and `max_bytes` of text. Each group of near duplicates counts once. Null
    labels and ids are ignored, and a document with conflicting labels is treated as toxic. Without examples
    of both classes, every text gets the same score: the smoothed fraction of toxic examples.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("int") > 0).alias("label")
    ).withColumn("draw", F.xxhash64("doc_id"))
    examples = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels.orderBy("draw").limit(max_docs)), "doc_id"
    )
    minhash = F.arrow_udf(_compute_minhash, "long")
    with ScratchSpace(docs.sparkSession) as scratch:
        metadata = {
            "family": minhash("text"),
            "size": F.octet_length("text"),
            "example": F.monotonically_increasing_id(),
        }
        examples = scratch.table(examples.filter("text != ''").withColumns(metadata))
        deduped = examples.groupBy("family", "label").agg(
            F.min(F.struct("draw", "size", "example")).alias("first")
        )
        deduped = deduped.select("first.*").orderBy("draw", "size").limit(max_docs)
        cumulative_bytes = F.sum("size").over(Window.orderBy("draw", "size"))
        sample = deduped.withColumn("spent", cumulative_bytes).filter(
            F.col("spent") <= max_bytes
        )
        examples = examples.join(
            F.broadcast(scratch.table(sample)), "example", "semi"
        ).select("text", "label")

        model = _fit_bigram_model(examples, scratch)
        log_ratio = F.col("toxic_likelihood") - F.col("ordinary_likelihood")
        calibration_data = (
            score_toxicity(examples, model).select("label", log_ratio).toArrow()
        )
    slope, intercept = _calibrate(
        calibration_data[1].to_numpy(), calibration_data[0].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 to 1, and the mean log-likelihoods `toxic_likelihood` and `ordinary_likelihood`.

    Scores depend only on the text, so duplicate rows get the same score. A text that is null or has no words scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            yield pa.concat_arrays(
                [local_model.judge(chunk) for chunk in _iter_text_arrays(texts)]
            )

    score_udf = F.arrow_udf(
        score_batches, "score double, toxic double, ordinary double"
    ).asNondeterministic()
    scored = nest_row(docs, score_udf("text").alias("verdict"))
    return unnest_row(
        scored,
        score="verdict.score",
        **{f"{name}_likelihood": f"verdict.{name}" for name in _CLASSES},
    )


def _fit_bigram_model(examples: DataFrame, scratch: ScratchSpace) -> ToxicityModel:
    counts = examples.mapInArrow(_count_bigrams, "id long, toxic int, ordinary int")
    bigrams = _discount_counts(
        scratch.table(
            counts.groupBy("id").agg(*(F.sum(name).alias(name) for name in _CLASSES))
        )
    )
    bigrams = bigrams.withColumn("context", F.shiftright("id", 32))
    contexts = (
        bigrams.groupBy("context")
        .agg(F.max("telling").alias("varies"), *_count_aggregates())
        .filter("varies")
    )
    backoff_sums = (F.sum(f"{name}_down").alias(name) for name in _CLASSES)
    tokens = _discount_counts(
        scratch.table(
            bigrams.groupBy(F.pmod("id", F.lit(_TOKEN_ID_SPACE)).alias("id")).agg(
                *backoff_sums
            )
        )
    )
    totals = tokens.select(F.count("*").alias("types"), *_count_aggregates()).first()

    # The shared model pools both classes' backoff mass, and is itself discounted to reserve mass for unseen tokens.
    shared_mass = totals.toxic_down + totals.ordinary_down + 1
    unseen_prob = (_DISCOUNT * totals.types + 1) / shared_mass / _TOKEN_ID_SPACE
    shared_prob = (
        F.col("toxic_down") + F.col("ordinary_down") - _DISCOUNT
    ) / shared_mass + unseen_prob
    weights = {
        name: totals[f"{name}_down"] / totals[name] if totals[name] else 1.0
        for name in _CLASSES
    }
    discounted = {name: F.col(name) - F.col(f"{name}_down") for name in _CLASSES}
    likelihoods = (
        discounted[name] / (totals[name] or 1) + weights[name] * shared_prob
        for name in _CLASSES
    )

    context_table = LookupTable.collect(
        contexts.drop("varies").withColumnRenamed("context", "id"), [0.0] * 4
    )
    context_totals, backoff_mass = np.hsplit(
        np.where(context_table.rows > 0, context_table.rows, 1.0), 2
    )
    bigram_table = LookupTable.collect(
        bigrams.filter("telling").select("id", *discounted.values()), [0.0, 0.0]
    )
    bigram_table.rows[:-1] /= LookupTable(context_table.ids, context_totals)[
        bigram_table.ids >> 32
    ]
    token_table = LookupTable.collect(
        tokens.select("id", *likelihoods),
        [weight * unseen_prob for weight in weights.values()],
    )
    return ToxicityModel(
        bigram_table,
        LookupTable(context_table.ids, backoff_mass / context_totals),
        token_table,
    )


def _count_aggregates() -> list[Column]:
    names = [*_CLASSES, *(f"{name}_down" for name in _CLASSES)]
    return [
        F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name) for name in names
    ]


def _discount_counts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's G-test significance flag (`telling`) and per-class backoff mass (`<class>_down`)."""
    totals = [total or 0 for total in counts.select(*map(F.sum, _CLASSES)).first()]
    g_statistic = F.lit(0.0)
    for name, total in zip(_CLASSES, totals):
        expected = (F.col("toxic") + F.col("ordinary")) * (total / (sum(totals) or 1))
        g_statistic += F.when(
            F.col(name) > 0, 2 * F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0.0)
    max_discount = F.when(F.col("telling"), _DISCOUNT)
    backoff_mass = {f"{name}_down": F.least(name, max_discount) for name in _CLASSES}
    return counts.withColumn(
        "telling", g_statistic > _SIGNIFICANCE_THRESHOLD
    ).withColumns(backoff_mass)


def _calibrate(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with a weak prior, and return its slope and intercept.

    Extreme log-likelihood ratios are clipped so that a few mislabelled examples cannot flatten the curve.
    """
    features, weights = np.stack(
        [log_ratios.clip(-1, 1), np.ones(len(log_ratios))], axis=1
    ), np.zeros(2)
    penalty = np.diag([1e-3, 1e-1])
    prior_mean = np.array([0.0, -2.0])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + (coefs - prior_mean) @ penalty @ (coefs - prior_mean) / 2
        )

    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ (weights - prior_mean)
        )
        weights = min(
            (weights - step / 4**n_backtracks for n_backtracks in range(5)), key=loss
        )
    return float(weights[0]), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _map_distinct_values(
    func: Callable[[np.ndarray], np.ndarray], values: np.ndarray
) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return func(encoded.dictionary.to_numpy()).take(encoded.indices.to_numpy(), axis=0)


def _iter_text_arrays(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in iter_text_chunks([pa.record_batch({"text": texts.fill_null("")})])
    )


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's document index and packed (context, token) id. The context is 0 at the start of a text."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    is_long = words.ends - words.starts > _STEM_BYTES
    token_offsets = counts_to_offsets(1 + is_long)
    tokens = np.repeat(words.hashes() >> np.uint64(32), 1 + is_long)
    tokens[token_offsets[:-1][is_long]] = words.stems(_STEM_BYTES)[is_long]
    doc_idx, positions = expand_counts(np.diff(token_offsets[words.bounds]))
    return doc_idx, (
        np.roll(tokens, 1) * (positions > 0) << np.uint64(32) | tokens
    ).view(np.int64)


def _count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bigram's document frequency per class, so repetition within a text cannot bias the model."""
    for chunk in iter_text_chunks(batches):
        doc_idx, bigrams = _bigrams(chunk["text"])
        encoded = pa.array(bigrams).dictionary_encode()
        pairs = np.sort(doc_idx << 32 | encoded.indices.to_numpy())
        pairs = pairs[group_start_mask(pairs)]
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[pairs >> 32]
        codes, distinct = pairs % _TOKEN_ID_SPACE, encoded.dictionary
        counts = (
            np.bincount(codes[mask], minlength=len(distinct)).astype(np.int32)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([distinct, *counts], ["id", *_CLASSES])


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return a single MinHash value per text, which most of its near duplicates share."""
    bags = (
        build_shingle_bags(chunk, SHINGLE_WORDS) for chunk in _iter_text_arrays(texts)
    )
    return pa.array(
        np.concatenate([shingles[bounds[:-1]] for shingles, _, bounds in bags]).view(
            np.int64
        )
    )
