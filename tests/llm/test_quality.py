import math
import re
from collections import Counter
from random import Random

import pytest

from netsluice.llm.quality import (
    QualityRules,
    apply_quality_rules,
    build_language_references,
)
from tests.llm.corpora import (
    documents,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        "a a a a",
        "a b",
        "x\n\n \n \nx\nx\r\n<#|😀>",
    ]
    rows = (
        documents([*texts, " ".join(Random(1).choices("abcdef", k=200))])
        + edge_case_rows()
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result = collect_rows(
        apply_quality_rules(make_documents_df(spark, rows)).select(*columns, "kept")
    )
    assert_same_rows(
        [row[:-1] for row in result],
        [expected_quality_metrics(*row[:2]) for row in rows],
    )
    assert all(
        kept is (not failed)
        for doc_id, *_, failed, kept in result
        if doc_id != len(texts)
    )


def test_filters_low_quality_text_and_keeps_prose_in_any_language(spark, as_if_large):
    clean = [
        (generate_text(n, 50 + 7 * n, lang), lang)
        for n in range(30)
        for lang in ("en", "de")
    ]
    clean += [
        (generate_text(50, 400, "de"), None),
        (generate_text(51, 400, "de"), "rare"),
    ]
    words = generate_text("junk", 1_000).split()
    low_quality = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(map(str, range(500))),
        " ".join(w for w in words if len(w) > 4),
    ]
    rows = [
        (doc_id, *pair, "web")
        for doc_id, pair in enumerate(clean + [(text, "en") for text in low_quality])
    ]
    kept_ids = collect_rows(
        apply_quality_rules(make_documents_df(spark, rows))
        .filter("kept")
        .select("doc_id")
    )
    assert sorted(kept_ids) == [(doc_id,) for doc_id in range(len(clean))]


def test_computes_distances_to_precomputed_reference(spark):
    rules = QualityRules(min_words=1, common_words=2, min_reference_docs=1)
    references_df = build_language_references(
        make_documents_df(spark, documents(["a a b c "])), rules
    )
    english = references_df.filter("lang = 'en'").first()
    assert (english.common, english.word_shares) == (["a", "b"], [0.5, 0.25, 0.25])
    assert english.char_shares == [0.5, 0.5, 0, 0, 0, 0]
    result_df = apply_quality_rules(
        make_documents_df(spark, documents(["c b a a ", "a", "123", None])),
        rules,
        references_df,
    )
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    quarter_overlap_distance = math.sqrt(0.125 + 0.625 * math.log2(1.6))
    distances = collect_rows(
        result_df.orderBy("doc_id").select("char_distance", "word_distance")
    )
    expected = [
        (0, 0),
        (half_overlap_distance, half_overlap_distance),
        (1, quarter_overlap_distance),
        (None, None),
    ]
    assert distances == list(map(pytest.approx, expected))
