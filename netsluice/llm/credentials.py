"""Detect credentials in text using pattern matching and proximity to other credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. A username, high-entropy
string or hostname is weak evidence on its own, so it is reported only if a complementary part occurs
nearby in the same scope. Identifiers and endpoints need a secret; secrets need an identifier or endpoint.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.corpus import with_document_key, join_results, unnest_row
from netsluice.llm.tokens import CHUNK_BYTES, iter_text_chunks
from netsluice.sources.scratch import ScratchSpace, materialize

register_pickle_by_value(__name__)

MAX_PAIR_DISTANCE = 200


class CredentialRule(NamedTuple):
    """Detection rule for one kind of span. The pattern must be valid in both Python and RE2."""

    kind: str
    part: str
    strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    text = match[0]
    entropy = -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
    return entropy >= 3.5 and all(
        any(map(predicate, text))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

RULES = (
    CredentialRule(
        "assign",
        "secret",
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    CredentialRule("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", "secret", True, r"[0-9a-f]{24,}"),
    CredentialRule(
        "identifier",
        "identifier",
        False,
        rf"\bASIA[A-Z0-9]{{16}}\b|(?i:user(?:_?name)?|login|(?:client|key|app|account)_?s?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}",
    ),
    CredentialRule(
        "random", "secret", False, r"[A-Za-z0-9+/_-]{20,}={0,2}", _has_high_entropy
    ),
    CredentialRule(
        "passphrase",
        "secret",
        False,
        rf"""(?i:\bpass|_pass|pwd|(?:access|private|secret)_?key){_ASSIGNMENT_PATTERN}[^\s"';,]{{6,}}""",
    ),
    CredentialRule("userinfo", "secret", False, r"://[\w.%+-]+:[^\s/@]+@"),
    CredentialRule(
        "endpoint",
        "endpoint",
        False,
        rf"\b[a-z][a-z0-9+]{{1,15}}://(?:[^\s/@]+@)?[\w.-]*\w(?::\d+)?|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}"
        r"[\w-]+\.[\w.-]*\w(?::\d+)?|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b",
    ),
)

KINDS = [rule.kind for rule in RULES]

# A scope ends at a blank line or an INI-style section header.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\])")

_CANDIDATE_TYPE = pa.struct(
    {"key": pa.int64(), **dict.fromkeys(("scope", "start", "end", "rule"), pa.int32())}
)


def find_credentials(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add `credentials`, an array of (`kind`, `start`, `end`) spans sorted by start, then by order in `RULES`.

    Offsets are in code points and `end` is exclusive. Each kind is matched left to right without overlap,
    but spans of different kinds may overlap. `reach` is the maximum number of characters between two paired
    parts. Null and empty texts have no spans, and duplicate rows get identical results.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    keyed_df = with_document_key(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.table(
            keyed_df.select("key", "text").mapInArrow(
                _find_candidates, from_arrow_type(_CANDIDATE_TYPE)
            )
        )
        is_strong = F.lit([rule.strong for rule in RULES])[F.col("rule")]
        spans = candidates.where(is_strong).union(
            _confirm_weak_candidates(candidates.where(~is_strong), candidates, reach)
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        results = materialize(spans.groupBy("key").agg(sorted_spans.alias("spans")))

    def format_span(span: Column) -> Column:
        return F.struct(
            F.lit(KINDS)[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return unnest_row(
        join_results(keyed_df, results),
        credentials=F.coalesce(F.transform("spans", format_span), F.array()),
    )


def _confirm_weak_candidates(
    weak_candidates: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Return the weak candidates that have a complementary part within `reach`. May contain duplicates.

    The range join runs as an equi-join on the bins of `reach` characters that each span overlaps. Each bin
    contains few spans, so the cost stays linear even for a text made up entirely of credentials.
    """

    def explode_bins(spans: DataFrame, margin: int) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - margin) / reach),
            F.floor((F.col("end") + margin) / reach),
        )
        is_secret = F.lit([rule.part == "secret" for rule in RULES])[F.col("rule")]
        return spans.withColumns({"block": F.explode(bins), "is_secret": is_secret})

    join_condition = F.expr(
        f"""weak.key = part.key AND weak.scope = part.scope AND weak.block = part.block
        AND weak.is_secret != part.is_secret AND greatest(part.start - weak.end, weak.start - part.end) <= {reach}"""
    )
    confirmed = (
        explode_bins(weak_candidates, reach)
        .alias("weak")
        .join(explode_bins(candidates, 0).alias("part"), join_condition, "semi")
    )
    return confirmed.select(*weak_candidates.columns)


def _find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the matches of every rule, prefiltering with RE2 so Python scans only the few matching texts."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in RULES)
    for chunk in iter_text_chunks(batches, 8 * CHUNK_BYTES):
        chunk = chunk.filter(pc.match_substring_regex(chunk["text"], combined_pattern))
        keys, texts, candidates = (
            chunk["key"].to_pylist(),
            chunk["text"].to_pylist(),
            [],
        )
        scope_breaks = [
            [match.start() for match in _SCOPE_BREAK.finditer(text)] for text in texts
        ]
        for rule_idx, rule in enumerate(RULES):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(chunk["text"], rule.pattern)
            ).to_pylist():
                matches = filter(
                    rule.accepts, re.finditer(rule.pattern, texts[row], re.ASCII)
                )
                candidates += [
                    (
                        keys[row],
                        bisect(scope_breaks[row], match.start()),
                        *match.span(),
                        rule_idx,
                    )
                    for match in matches
                ]
        yield pa.RecordBatch.from_struct_array(pa.array(candidates, _CANDIDATE_TYPE))
