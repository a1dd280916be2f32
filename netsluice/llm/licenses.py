"""Detect license notices using compression-based similarity to license templates.

Blocks of text around license keywords are compressed once without a dictionary and once with each template as
a raw Zstandard dictionary. The bytes saved, relative to the saving on the template itself, estimate how much of
the template the block contains. Every template whose required (`decisive`) phrases occur in the block is then
compared word by word, in descending order of saving. There is no minimum saving, because a single word that
distinguishes two licenses barely affects compressed size, and a short notice's saving can be lost in noise.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from netsluice.functions.batches import register_pickle_by_value
from netsluice.llm.corpus import nest_row, unnest_row
from netsluice.llm.license_texts import TEMPLATES, LicenseTemplate

register_pickle_by_value(__name__)

MIN_SIMILARITY = 0.75

# Every template contains at least one of these keywords. The pattern must be valid in both Python and RE2.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|permi[st]|distribut|rights\W+reserved|public\W+domain|released\W+under"

_WORD = re.compile(r"[^\W_]+")

# Zstandard stores very short inputs uncompressed. Padding makes the saving measurable even for three words.
_PADDING = bytes(64)

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "saving": pa.float64(),
            "similarity": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `licenses` (sorted license identifiers) and `notices` (the location and details of each match).

    Each notice has `start` and `end` offsets in code points, its `license`, the template's compression
    `saving` and word `similarity`, and the phrases `missing` or `added` relative to the template (both empty
    for an exact match). Case, punctuation, line breaks and comment markers are ignored. Overlapping matches
    are resolved by matching words minus differing words, then by saving, then by template order. Null and
    empty texts have no notices, and duplicate rows get identical results. No shuffle is required.
    """
    if not templates or not all(
        re.search(keyword_pattern, template.text) for template in templates
    ):
        raise ValueError("there must be templates, and each must hold one of the cues")
    template_tuples = [tuple(template) for template in templates]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(
            [_CompiledTemplate(*fields) for fields in template_tuples],
            keyword_pattern,
            min_similarity,
        )
        for texts in batches:
            notices: list[list[tuple]] = [[]] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, keyword_pattern)
            ).to_pylist():
                notices[row] = scanner.notices(texts[row].as_py())
            yield pa.array(notices, _NOTICES_TYPE)

    scan_udf = F.arrow_udf(scan, from_arrow_type(_NOTICES_TYPE)).asNondeterministic()
    nested_df = nest_row(docs, scan_udf("text").alias("notices"))
    return unnest_row(
        nested_df,
        licenses=F.sort_array(F.array_distinct("notices.license")),
        notices="notices",
    )


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=3, dict_data=raw_dict)


class _TemplateMatch(NamedTuple):
    """A template match within a block. `merit` is its score: matching words minus differing words."""

    words: range
    merit: int
    similarity: float
    missing: list[str]
    added: list[str]


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word-level comparison."""

    def __init__(self, license: str, text: str, required_phrases: Sequence[str]):
        self.license = license
        self.words = _WORD.findall(text.lower())
        self._decisive = [
            _join_and_pad(_WORD.findall(phrase.lower())) for phrase in required_phrases
        ]
        template_bytes = _join_and_pad(self.words).encode()
        self._compressor = _compressor(template_bytes)
        baseline_size, size_with_dict = (
            len(compressor.compress(_PADDING + template_bytes))
            for compressor in (_compressor(), self._compressor)
        )
        self._full_saving = max(1, baseline_size - size_with_dict)

    def saving(self, block: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._full_saving

    def compare(self, words: list[str]) -> _TemplateMatch | None:
        """Return the best match of the template in `words`, or None if it lacks a required phrase."""
        if not self._is_decided(words):
            return None
        longest = self._aligned(words).find_longest_match()
        margin = len(self.words) // 4 + 1
        offset = max(longest.b - longest.a - margin, 0)
        candidate = words[offset : longest.b - longest.a + len(self.words) + margin]
        *runs, _ = self._aligned(candidate).get_matching_blocks()
        if not runs or not self._is_decided(
            candidate := candidate[runs[0].b : runs[-1].b + runs[-1].size]
        ):
            return None
        changes = [
            ranges
            for tag, *ranges in self._aligned(candidate).get_opcodes()
            if tag != "equal"
        ]
        common_count = sum(run.size for run in runs)
        total_count = len(candidate) + len(self.words)
        return _TemplateMatch(
            words=range(offset + runs[0].b, offset + runs[0].b + len(candidate)),
            merit=common_count - (total_count - 2 * common_count),
            similarity=2 * common_count / total_count,
            missing=[
                " ".join(self.words[start:end])
                for start, end, _, _ in changes
                if start < end
            ],
            added=[
                " ".join(candidate[start:end])
                for _, _, start, end in changes
                if start < end
            ],
        )

    def _aligned(self, words: list[str]) -> SequenceMatcher:
        return SequenceMatcher(None, self.words, words, autojunk=False)

    def _is_decided(self, words: list[str]) -> bool:
        text = _join_and_pad(words)
        return all(phrase in text for phrase in self._decisive)


class _LicenseScanner:
    def __init__(
        self,
        templates: list[_CompiledTemplate],
        keyword_pattern: str,
        min_similarity: float,
    ):
        self._wordings = templates
        self._cues = re.compile(keyword_pattern)
        self._min_similarity = min_similarity
        self._plain = _compressor()
        self._longest = max(len(template.words) for template in templates) * 3 // 2
        self._margin = (
            max(self._furthest_from_cue(template.words) for template in templates)
            * 5
            // 4
            + 1
        )

    def notices(self, text: str) -> list[tuple]:
        """Find notices greedily by extracting and masking the best match in each block until none remain."""
        word_matches = list(_WORD.finditer(text))
        words = [word[0].lower() for word in word_matches]
        notices = []
        for block_start, next_block_start, block_end in self._blocks(words):
            block = words[block_start:block_end]
            while self._cues.search(" ".join(block)) and (best := self._best(block)):
                license, saving, match = best
                block[match.words.start : match.words.stop] = blanks = [""] * len(
                    match.words
                )
                start = block_start + match.words.start
                stop = block_start + match.words.stop
                if start < next_block_start:
                    words[start:stop] = blanks
                    span = word_matches[start].start(), word_matches[stop - 1].end()
                    notices.append(
                        (
                            *span,
                            license,
                            saving,
                            match.similarity,
                            match.missing,
                            match.added,
                        )
                    )
        return sorted(notices)

    def _cue_places(self, words: list[str]) -> list[int]:
        word_ends = list(accumulate(len(word) + 1 for word in words))
        return [
            bisect(word_ends, match.start())
            for match in self._cues.finditer(" ".join(words))
        ]

    def _furthest_from_cue(self, words: list[str]) -> int:
        keyword_positions = self._cue_places(words)
        return max(
            min(abs(pos - keyword_pos) for keyword_pos in keyword_positions)
            for pos in range(len(words))
        )

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, next block start, end) word offsets for overlapping blocks around the keywords.

        A notice that begins at or after the next block's start belongs to that block.
        """
        regions: list[list[int]] = []
        for keyword_pos in self._cue_places(words):
            if not regions or keyword_pos - self._margin > regions[-1][1]:
                regions.append([max(keyword_pos - self._margin, 0), keyword_pos])
            regions[-1][1] = keyword_pos + self._margin + 1
        for start, end in regions:
            for block_start in range(start, end, self._longest):
                yield block_start, block_start + self._longest, min(
                    block_start + 2 * self._longest, end
                )

    def _best(self, words: list[str]) -> tuple[str, float, _TemplateMatch] | None:
        """Return (license, saving, match) for the highest-scoring notice in a block, or None if none qualifies."""
        block = _PADDING + _join_and_pad(words).encode()
        baseline_size = len(self._plain.compress(block))
        savings = Counter(
            {
                template: template.saving(block, baseline_size)
                for template in self._wordings
            }
        )
        best, best_score = None, 0
        for template, saving in savings.most_common():
            match = len(template.words) > best_score and template.compare(words)
            if (
                match
                and match.similarity >= self._min_similarity
                and match.merit > best_score
            ):
                best = (template.license, saving, match)
                best_score = match.merit
        return best
