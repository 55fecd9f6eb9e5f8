"""Document quality filtering with a cascade of rules that short-circuits on the first failure.

Rules are profiled on a sample and ordered by rejections per second, so most low-quality documents skip the
expensive ones. Rule order affects the cost and which rule is reported, but never whether a document is kept.
"""

import operator
import string
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, isnull, xxhash64

from offerlens.llm.columns import WHITE_SPACE, is_sampled, utf8
from offerlens.llm.workers import ship_library

SAMPLE_SIZE = 2000
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Quality metrics for a UTF-8 text, each computed lazily on first access."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(self.data) - self.count(WHITE_SPACE.encode() + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters typical of markup and tables."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of duplicate lines, excluding first occurrences."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """The number of bytes in duplicate lines, excluding first occurrences."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_doubled_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by 8-grams that occur more than once, compared by 64-bit hash."""
        ngrams = zip(
            *(islice(self.words, offset, None) for offset in range(REPEAT_WINDOW))
        )
        hashes = np.fromiter(map(hash, ngrams), np.int64)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# Based on the heuristics in Rae et al., "Scaling Language Models" (2021), excluding the English-specific ones.
RULES = (
    QualityRule("too_short", lambda metrics: metrics.n_words < 20),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words,
    ),
    QualityRule(
        "doubled_words",
        lambda metrics: 100 * metrics.n_doubled_words > 30 * metrics.n_words,
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 100 * metrics.dup_line_bytes > 30 * len(metrics.data),
    ),
    QualityRule(
        "symbols", lambda metrics: 100 * metrics.n_symbols > 4 * metrics.word_chars
    ),
    QualityRule(
        "word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 15 * metrics.n_words,
    ),
    QualityRule(
        "capitals",
        lambda metrics: 100 * metrics.count(string.ascii_uppercase.encode())
        > 50 * metrics.word_chars,
    ),
    QualityRule(
        "punctuation",
        lambda metrics: 100 * metrics.count(string.punctuation.encode())
        > 40 * metrics.word_chars,
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` flag, ``rejected_by`` rule, and the requested ``TextMetrics`` values.

    Metrics named in ``measures`` are computed for every document; others only until a rule rejects it.

    Null and empty texts have no words and are rejected as too short. Texts are never truncated, and a value exactly
    at a threshold passes. Rows are evaluated independently, so null ids and duplicate rows are preserved. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    evaluated_df = docs.select(
        "doc_id",
        _evaluate_rules(order_rules(docs, rules, sample_size), measures).alias(
            "verdict"
        ),
    )
    return evaluated_df.select(
        "doc_id", isnull("verdict.rejected_by").alias("kept"), "verdict.*"
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_rules`` keeps, preserving all columns. Documents are not shuffled."""
    return docs.filter(
        _evaluate_rules(order_rules(docs, rules, sample_size), ())[
            "rejected_by"
        ].isNull()
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[QualityRule]:
    """Order the rules by descending rejections per second, measured on about ``sample_size`` documents.

    Each rule is chosen greedily on the documents that passed the earlier rules, so two rules that reject the same
    documents don't both rank high. Rules with no additional rejections come last, cheapest first.
    """
    stats = _profile_rules(docs, rules, sample_size)
    remaining = list(range(len(rules)))
    ordered_rules = []

    def score_rule(index: int) -> tuple[float, float]:
        seconds = sum(row.seconds[index] for row in stats) or 1e-9
        return (
            sum(row.documents for row in stats if row.rejects[index]) / seconds,
            -seconds,
        )

    while remaining:
        best_index = max(remaining, key=score_rule)
        remaining.remove(best_index)
        ordered_rules.append(rules[best_index])
        stats = [row for row in stats if not row.rejects[best_index]]
    return ordered_rules


def _profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int
) -> list:
    """Return the document count and per-rule CPU seconds for each combination of rule results in a sample."""
    ship_library(docs.sparkSession)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                [_time_rule(rule, text.as_py()) for rule in rules]
                for text in batch["text"]
            ]
            rejects = pa.array(
                [[rejected for rejected, _ in row] for row in results],
                pa.list_(pa.bool_()),
            )
            seconds = pa.array(
                [[elapsed for _, elapsed in row] for row in results],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({"rejects": rejects, "seconds": seconds})

    sample_df = docs.filter(
        is_sampled(xxhash64("doc_id"), sample_size, docs.count())
    ).select(utf8().alias("text"))
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    profile_df = sample_df.mapInArrow(
        profile_batches, "rejects array<boolean>, seconds array<double>"
    )
    return (
        profile_df.groupBy("rejects")
        .agg(F.count("*").alias("documents"), seconds.alias("seconds"))
        .collect()
    )


def _time_rule(rule: QualityRule, data: bytes) -> tuple[bool, float]:
    start_time = time.thread_time()
    return bool(rule.rejects(TextMetrics(data))), time.thread_time() - start_time


def _evaluate_rules(
    ordered_rules: Sequence[QualityRule], measures: Sequence[str]
) -> Column:
    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in measures)]
    )

    def evaluate_text(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
        )
        return rejected_by, *(getattr(metrics, name) for name in measures)

    @arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} long" for name in measures)])
    )
    def evaluate_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(text.as_py())) for text in texts], result_type
        )

    return evaluate_udf(utf8())
