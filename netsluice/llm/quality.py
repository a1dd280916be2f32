"""Filter documents by their distance from per-language reference distributions, using only built-in functions.

Prose in a given language has a stable distribution of character classes and common words. Markup, all-caps
text, numeric dumps and keyword lists deviate from it. The references are computed from the corpus itself,
and all other operations are row-local, so no document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsluice.llm.corpus import nest_row, unnest_row
from netsluice.llm.tokens import WORD_PATTERN
from netsluice.operators.skew import join_lookup_table
from netsluice.sources.scratch import materialize

# Character classes: whitespace, lowercase or caseless letters, the marked classes (uppercase, digits, sentence punctuation), other.
_PLAIN_TEXT_PATTERN = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?!'"()\p{Pd}\p{Pi}\p{Pf}""")
_NUM_CHAR_CLASSES = len(_MARKED_CLASSES) + 3

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = ("base_failed", "kept", "char_distance", "word_distance")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are Jensen-Shannon distances, from 0 to 1.

    Short texts deviate from the reference through sampling noise alone, so each distance threshold is relaxed
    by `noise` times the expected divergence of a random sample of the same length. A language gets a reference,
    with its top `common_words` words, if it has `min_reference_docs` documents long enough for `min_words` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    noise: float = 3.0
    common_words: int = 16
    min_reference_docs: int = 5


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each document. Words are split on ASCII whitespace.

    Adds `n_words`, `word_chars`, `n_symbols` (count of `#*$%&|<>`), `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in a repeated trigram), `base_failed` (too short or
    too repetitive), `kept`, `char_distance` and `word_distance`. `references` is a precomputed result of
    `build_language_references`; by default it is computed from `docs`.

    Null or empty texts have no words and fail. If `lang` is null or has no reference, the document falls back
    to the corpus-wide character distribution and has no word distance. A distance that cannot be computed
    is null and passes its check. Duplicate rows get the same result.
    """
    return unnest_row(
        _evaluate_rules(docs, rules, references),
        **{name: name for name in (*_METRIC_COLUMNS, *_RESULT_COLUMNS)},
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that `apply_quality_rules` marks as `kept`, unchanged."""
    return unnest_row(_evaluate_rules(docs, rules, references).filter("kept"))


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    references = (
        materialize(build_language_references(docs, rules))
        if references is None
        else references
    )
    corpus_char_shares = (
        references.filter("lang IS NULL").select(F.first("char_shares")).scalar()
    )
    df = join_lookup_table(
        _prepare_texts(docs), references.filter("lang IS NOT NULL"), ["lang"]
    )
    df = _with_columns_evaluated_once(
        _with_repeat_words(_with_columns_evaluated_once(df, words=_split_words())),
        n_words=F.coalesce(F.array_size("word1"), F.lit(0)).cast("long"),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        char_shares=F.coalesce("char_shares", corpus_char_shares),
        word_counts=F.transform(
            "common", lambda word: _count_occurrences(F.col("word1"), word)
        ),
    )
    n_words = F.col("n_words")
    word_counts = F.array_append(
        "word_counts", n_words - _array_sum("word_counts").cast("long")
    )
    df = _with_columns_evaluated_once(
        _with_char_stats(df),
        n_symbols=_count_marked(r"#*$%&|<>"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        base_failed=(n_words < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
        char_distance=js_distance(
            F.col("char_counts"), F.col("n_chars"), F.col("char_shares")
        ),
        word_distance=js_distance(word_counts, n_words, F.col("word_shares")),
    )

    def is_within_threshold(
        distance_col: str, threshold: float, num_bins: int, sample_size_col: str
    ) -> Column:
        expected_divergence = F.try_divide(
            F.lit((num_bins - 1) / (8 * math.log(2))), sample_size_col
        )
        return F.coalesce(
            F.col(distance_col)
            <= F.sqrt(threshold**2 + rules.noise * expected_divergence),
            F.lit(True),
        )

    passes_char_check = is_within_threshold(
        "char_distance", rules.max_char_distance, _NUM_CHAR_CLASSES, "n_chars"
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    return df.withColumn(
        "kept", ~F.col("base_failed") & passes_char_check & passes_word_check
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `char_shares`, `common` words and `word_shares` (with a final bin for all other words) per `lang`.

    Character shares are medians across documents, making them robust to outliers. The row with a null
    `lang` holds the corpus-wide character shares. Ties in word frequency are broken alphabetically.
    """
    texts = _prepare_texts(docs).drop("row")
    return _build_char_references(texts, rules).join(
        _build_word_references(texts, rules.common_words), "lang", "left"
    )


def _build_char_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    meets_min_length = (F.col("word_chars") > 0) & (
        F.col("n_chars") - F.col("word_chars") + 1 >= rules.min_words
    )
    # Round so that the exact median buffers at most 1,001 distinct values.
    rounded_shares = (
        F.round(F.col("char_counts")[index] / F.col("n_chars"), 3)
        for index in range(_NUM_CHAR_CLASSES)
    )
    return (
        _with_char_stats(texts)
        .filter(meets_min_length)
        .withColumn("lang", F.explode(F.array_distinct(F.array("lang", F.lit(None)))))
        .groupBy("lang")
        .agg(
            F.array(*map(F.median, rounded_shares)).alias("medians"),
            F.count("*").alias("docs"),
        )
        .filter(F.col("docs") >= rules.min_reference_docs)
        .select(
            "lang",
            F.transform(
                "medians", lambda share: F.try_divide(share, _array_sum("medians"))
            ).alias("char_shares"),
        )
    )


def _build_word_references(texts: DataFrame, top_k: int) -> DataFrame:
    # The empty string is a sentinel that carries the language's total word count, so it ranks first.
    word_counts = (
        _with_columns_evaluated_once(
            texts.filter("lang IS NOT NULL"), words=_split_words()
        )
        .select(
            "lang",
            F.size("words").alias("n_words"),
            F.array_prepend("words", "").alias("entries"),
        )
        .select("lang", "n_words", F.explode_outer("entries").alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.sum(F.when(F.col("word") == "", F.col("n_words")).otherwise(1)).alias(
                "uses"
            )
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    ranked = word_counts.withColumn("place", rank).filter(F.col("place") <= top_k + 1)
    top_words = F.slice(
        F.sort_array(F.collect_list(F.struct("place", "word", "uses"))), 2, top_k
    )
    bin_counts = F.array_append(
        "top.uses", F.col("total") - _array_sum("top.uses").cast("long")
    )
    shares = F.transform(bin_counts, lambda count: F.try_divide(count, "total"))
    languages = ranked.groupBy("lang").agg(
        top_words.alias("top"), F.max("uses").alias("total")
    )
    return languages.select(
        "lang", F.col("top.word").alias("common"), shares.alias("word_shares")
    )


def js_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between `counts` (summing to `total`) and `shares` (summing to 1)."""

    def compute_divergence(count: Column, expected: Column) -> Column:
        observed = F.try_divide(count, total)
        mixture = (observed + expected) / 2
        return (
            sum(
                F.when(p == 0, 0.0).otherwise(p * F.log2(p / mixture))
                for p in (observed, expected)
            )
            / 2
        )

    return F.sqrt(F.abs(_array_sum(F.zip_with(counts, shares, compute_divergence))))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, in generated code.

    The optimizer would inline a plain alias into every lambda and filter that references it. Making the
    expression depend on the partition id prevents that.
    """
    return df.withColumns(
        {
            name: F.when(F.spark_partition_id() >= 0, expr)
            for name, expr in columns.items()
        }
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return nest_row(
        docs,
        F.col("lang").cast("string").alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _with_char_stats(df: DataFrame) -> DataFrame:
    """Add `n_chars`, `word_chars`, `char_counts` and `marked` (the text minus whitespace and lowercase or caseless letters)."""
    # Strip most of the text with a cheap regex first, so the expensive patterns have less to scan.
    df = _with_columns_evaluated_once(
        df,
        rest=F.regexp_replace("text", "[a-z ]+", ""),
        n_chars=F.length("text").cast("long"),
    )
    space_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    whitespace_count = space_count + F.regexp_count("rest", F.lit(r"\s"))
    df = _with_columns_evaluated_once(
        df,
        word_chars=F.col("n_chars") - whitespace_count,
        marked=F.regexp_replace("rest", _PLAIN_TEXT_PATTERN, ""),
    )
    plain_counts = [
        F.col("n_chars") - F.col("word_chars"),
        F.col("word_chars") - F.length("marked"),
    ]
    other_count = F.length(
        F.regexp_replace("marked", f"[{''.join(_MARKED_CLASSES)}]+", "")
    )
    return _with_columns_evaluated_once(
        df,
        char_counts=F.array(
            *plain_counts, *map(_count_marked, _MARKED_CLASSES), other_count
        ),
    )


def _split_words() -> Column:
    return F.array_remove(F.split("text", r"\s"), "")


def _count_occurrences(sorted_array: Column, value: Column) -> Column:
    """Count the occurrences of a value in a sorted array using two binary searches."""

    def binary_search(predicate: Callable[[Column], Column]) -> Column:
        def advance(count: Column, exponent: Column) -> Column:
            next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                predicate(F.get(sorted_array, next_count - 1)), next_count
            ).otherwise(count)

        return F.aggregate(
            F.sequence(F.length(F.bin(F.array_size(sorted_array))) - 1, F.lit(0)),
            F.lit(0),
            advance,
        )

    return binary_search(lambda x: x <= value) - binary_search(lambda x: x < value)


def _count_marked(char_class: str) -> Column:
    return F.length(F.regexp_replace("marked", f"[^{char_class}]+", "")).cast("long")


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, and the sorted words as `word1`. Sorting the trigrams makes duplicates adjacent."""
    n_words = F.size("words")
    word_cols = ("word1", "word2", "word3")
    shifted = [
        F.slice("words", start, n_words).alias(name)
        for start, name in enumerate(word_cols, 1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_words).alias("at"))
    )
    df = _with_columns_evaluated_once(df, triples=F.when(n_words > 0, trigrams))
    df = _with_columns_evaluated_once(
        df, **{name: F.col(f"triples.{name}") for name in (*word_cols, "at")}
    )

    def matches_previous(index: Column) -> Column:
        return reduce(
            and_,
            (
                F.get(name, index) == F.get(name, index - 1)
                for name in reversed(word_cols)
            ),
        )

    def get_pair_word_positions(index: Column) -> Column:
        return F.array(
            *(
                F.col("at")[index - lag] + offset
                for lag in (0, 1)
                for offset in range(len(word_cols))
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.array_size("at")), matches_previous
    )
    repeated_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
    )
    return _with_columns_evaluated_once(
        df,
        n_repeat_words=F.coalesce(F.array_size(repeated_positions), F.lit(0)).cast(
            "long"
        ),
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
