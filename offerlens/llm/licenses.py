"""Detect license notices using conditional compression.

The sentences around a cue word form a candidate block, which is compressed with each template as a Zstandard raw
dictionary. The more of a template the block contains, the more bytes that dictionary saves. The templates with the
largest savings are then diffed against the block word by word, to distinguish variants that compress similarly.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from offerlens.llm.columns import sanitize_utf8
from offerlens.llm.license_templates import (
    CUE_PATTERN,
    DECISIVE_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from offerlens.llm.workers import ship_library

MIN_COMPRESSION_SAVING = 0.4
MAX_DIFFERENCE = 0.1

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<!\b[vV])[.!?]\s|\n\s*\n")
# Maximum context on either side of a cue, and maximum gap between sentences that are merged into one block.
_MAX_CONTEXT_CHARS = 400
_MAX_GAP_CHARS = 200

_NOTICE_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("saving", pa.float64()),
        ("n_differences", pa.int32()),
        (
            "differences",
            pa.list_(pa.struct([("expected", pa.string()), ("found", pa.string())])),
        ),
    ]
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
    max_difference: float = MAX_DIFFERENCE,
) -> DataFrame:
    """Add ``notices``, an array of all license notices in ``text`` in order of appearance. Requires no shuffle.

    Each notice has a ``license``, ``start`` and ``end`` offsets in code points, a compression ``saving`` relative
    to that of the template's own text, and word-level ``differences`` from the template. Differences are limited to
    the fraction ``max_difference`` of the template and may not involve a version number or a word such as "not".
    If two templates match the same passage, the one matching more words is chosen, with ties going to the first.
    ``cues`` is a regex that must match the lowercased text of every template.

    Null and empty texts have no notices. Texts are never truncated. Rows are scanned independently, so null ids
    and duplicate rows pass through. Other columns are preserved, except that an existing ``notices`` is
    overwritten. Empty input returns an empty DataFrame.
    """
    templates = tuple(templates)
    for template in templates:
        if not re.search(cues, template.text.lower()):
            raise ValueError(f"No cue would lead to a template of {template.license}.")
    ship_library(docs_df.sparkSession)

    @arrow_udf(from_arrow_type(pa.list_(_NOTICE_TYPE)))
    def find_notices_udf(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(templates, cues, max_difference)
        cue_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        notices = [
            scanner.notices(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    return docs_df.withColumn("notices", find_notices_udf(sanitize_utf8()))


class _Match(NamedTuple):
    """A confirmed template match covering the word range [``first``, ``last``) of a block."""

    license: str
    first: int
    last: int
    saving: float
    n_differences: int
    differences: list[tuple[str, str]]
    score: int


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that finds matches as short as a word, using small tables so that it resets quickly."""
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
    )
    raw_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _to_padded_bytes(words: Sequence[str]) -> bytes:
    """Encode words for compression, with padding because Zstandard doesn't search for matches at either end."""
    return f"^ {' '.join(words)} ".encode() + bytes(range(1, 9))


class _CompiledTemplate:
    """A tokenized template with a prebuilt dictionary compressor for matching against blocks."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.compressor = _build_compressor(
            f" {' '.join(self.words)} ".encode() + bytes(8)
        )
        encoded = _to_padded_bytes(self.words)
        self.full_saving = max(
            1,
            len(baseline_compressor.compress(encoded))
            - len(self.compressor.compress(encoded)),
        )

    def confirm(
        self, words: Sequence[str], saving: float, max_difference: float
    ) -> _Match | None:
        """Return the template's span and diff in ``words``, or None if the diff is too large or changes the license."""
        max_edits = int(max_difference * len(self.words))
        anchor = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        offset = max(0, anchor.b - anchor.a - max_edits)
        passage = words[offset : anchor.b - anchor.a + len(self.words) + max_edits]
        opcodes = SequenceMatcher(
            None, self.words, passage, autojunk=False
        ).get_opcodes()
        matching_spans = [
            (start, end) for tag, _, _, start, end in opcodes if tag == "equal"
        ]
        if not matching_spans:
            return None

        first = matching_spans[0][0]
        last = matching_spans[-1][1]
        edits = [
            (
                self.words[template_start:template_end],
                passage[max(start, first) : min(end, last)],
            )
            for tag, template_start, template_end, start, end in opcodes
            if tag != "equal"
        ]
        n_differences = sum(max(map(len, edit)) for edit in edits)
        changes_license = any(
            DECISIVE_WORDS.intersection([*expected, *found])
            or any(word[0].isdigit() for word in expected)
            for expected, found in edits
        )
        if changes_license or n_differences > max_edits:
            return None
        differences = [
            (" ".join(expected), " ".join(found))
            for expected, found in edits
            if expected or found
        ]
        score = len(self.words) - 2 * n_differences
        return _Match(
            self.license,
            offset + first,
            offset + last,
            saving,
            n_differences,
            differences,
            score,
        )


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, max_difference: float
    ):
        self._unaided = _build_compressor(bytes(8))
        self._wordings = [
            _CompiledTemplate(template, self._unaided) for template in templates
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._max_difference = max_difference
        self._stride = 2 * max(
            (len(template.words) for template in self._wordings), default=1
        )
        # Cache matches because the same few notices account for most blocks in a corpus.
        self._best_match = lru_cache(maxsize=1024)(self._rank_and_confirm)

    def notices(self, text: str) -> list[tuple]:
        """Return one row per license notice in ``text``."""
        rows = []
        for start, end in self._blocks(text):
            tokens = list(_WORD_PATTERN.finditer(text, start, end))
            for match in self._matches(
                tuple(_normalize_word(token[0]) for token in tokens)
            ):
                span = tokens[match.first].start(), tokens[match.last - 1].end()
                rows.append(
                    (
                        match.license,
                        *span,
                        match.saving,
                        match.n_differences,
                        match.differences,
                    )
                )
        return rows

    def _blocks(self, text: str) -> list[list[int]]:
        blocks: list[list[int]] = []
        for cue in self._cues.finditer(text):
            min_start, max_end = (
                max(0, cue.start() - _MAX_CONTEXT_CHARS),
                cue.end() + _MAX_CONTEXT_CHARS,
            )
            start = max(
                (
                    end.end()
                    for end in _SENTENCE_END_PATTERN.finditer(
                        text, min_start, cue.start()
                    )
                ),
                default=min_start,
            )
            next_boundary = _SENTENCE_END_PATTERN.search(text, cue.end(), max_end)
            end = next_boundary.start() if next_boundary else max_end
            if blocks and start <= blocks[-1][1] + _MAX_GAP_CHARS:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def _matches(self, words: tuple[str, ...]) -> Iterator[_Match]:
        """Scan a block with a sliding window large enough to contain any notice that starts in its first half."""
        start = 0
        while start < len(words):
            next_start = start + self._stride
            for match in self._matches_between(
                words, start, min(start + 2 * self._stride, len(words))
            ):
                if match.first < start + self._stride:
                    next_start = max(next_start, match.last)
                    yield match
            start = next_start

    def _matches_between(
        self, words: tuple[str, ...], start: int, end: int
    ) -> Iterator[_Match]:
        """Yield matches in text order by finding the best match in the range and recursing on both sides of it."""
        best_match = self._best_match(words[start:end]) if start < end else None
        if best_match:
            yield from self._matches_between(words, start, start + best_match.first)
            yield best_match._replace(
                first=start + best_match.first, last=start + best_match.last
            )
            yield from self._matches_between(words, start + best_match.last, end)

    def _rank_and_confirm(self, words: tuple[str, ...]) -> _Match | None:
        block = _to_padded_bytes(words)
        baseline_size = len(self._unaided.compress(block))
        candidates = [
            (baseline_size - len(template.compressor.compress(block)), template)
            for template in self._wordings
        ]
        best_match = None
        for bytes_saved, template in sorted(
            candidates, key=lambda candidate: -candidate[0]
        ):
            saving = min(1.0, bytes_saved / template.full_saving)
            if saving >= MIN_COMPRESSION_SAVING and (
                best_match is None or len(template.words) > best_match.score
            ):
                match = template.confirm(words, saving, self._max_difference)
                if match and (best_match is None or match.score > best_match.score):
                    best_match = match
        return best_match


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple[LicenseTemplate, ...], cues: str, max_difference: float
) -> _LicenseScanner:
    return _LicenseScanner(templates, cues, max_difference)
