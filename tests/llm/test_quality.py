"""Test quality metrics against a reference implementation, plus rule ordering and short-circuiting."""

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import jobs, quality
from offerlens.llm.quality import QualityRule
from tests.builders import read_rows
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    get_executed_plan,
    random_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "a\n", "a ", "é# ", " ", "\v", "\n", "\x1c"]),
        max_size=80,
    )
)
def test_metrics_match_reference(parts):
    metrics = quality.TextMetrics("".join(parts).encode())
    assert tuple(
        getattr(metrics, name) for name in METRIC_COLUMNS
    ) == compute_expected_metrics("".join(parts))


def test_computes_metrics_for_edge_case_and_long_texts_without_truncation():
    texts = [*EDGE_CASE_TEXTS, random_text(1, 150_000) + " " + random_text(1, 9)]
    result_df = quality.apply_rules(documents(texts), measures=METRIC_COLUMNS)
    expected = [
        (i, text is texts[-1], *compute_expected_metrics(text))
        for i, text in enumerate(texts)
    ]
    assert collect_sorted(result_df, "doc_id", "kept", *METRIC_COLUMNS) == expected


def test_each_rule_rejects_violations_and_accepts_boundary_values():
    boundary_text = f"{random_text(1, 15)} {random_text(2, 70)} {random_text(1, 15)}"
    violations = {
        "too_short": random_text(1, 19),
        "repeated_passages": f"{random_text(1, 15)} {random_text(2, 69)} {random_text(1, 15)}",
        "doubled_words": " ".join(
            f"{word} {word}" for word in random_text(1, 20).split()
        ),
        "repeated_lines": "\n".join(
            f"{random_text(seed, 2)}\n{random_text(0, 4)}" for seed in range(1, 20)
        ),
        "symbols": random_text(1, 40).replace(" ", " | "),
        "word_length": " ".join(random_text(1, 40)),
        "capitals": random_text(1, 40).upper(),
        "punctuation": random_text(1, 40).replace(" ", "?!?!? "),
    }
    for rule in quality.RULES:
        assert rule.rejects(quality.TextMetrics(violations[rule.name].encode()))
        assert not any(
            rule.rejects(quality.TextMetrics(text.encode()))
            for text in [random_text(1, 20), boundary_text]
        )


def test_rule_results_agree_with_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, sample_dir).collect()
    }
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    for expected_quality in (0, 1):
        predictions = [
            results_by_id[label["doc_id"]].kept
            for label in labels
            if label["quality"] == expected_quality
        ]
        assert predictions.count(bool(expected_quality)) >= 0.97 * len(predictions) > 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_predicate(cost, rejects):
        return lambda metrics: sum(range(cost)) > 0 and rejects(int(metrics.data))

    rules = [
        QualityRule("useless", make_predicate(2_000, lambda number: False)),
        QualityRule("dear", make_predicate(200_000, lambda number: number < 90)),
        QualityRule("redundant", make_predicate(20_000, lambda number: number < 30)),
        QualityRule("cheap", make_predicate(2_000, lambda number: number < 40)),
    ]
    docs = documents([str(number) for number in range(100)])
    assert [rule.name for rule in quality.order_rules(docs, rules)] == [
        "cheap",
        "dear",
        "useless",
        "redundant",
    ]
    rejection_counts = Counter(
        row.rejected_by for row in quality.apply_rules(docs, rules).collect()
    )
    assert rejection_counts == {"cheap": 40, "dear": 50, None: 10}


def test_rules_short_circuit_on_first_rejection():
    rules = [
        QualityRule("all", lambda metrics: True),
        QualityRule("raises", lambda metrics: 1 / 0),
    ]
    assert collect_sorted(
        quality.apply_rules(documents(["a"]), rules, sample_size=0)
    ) == [(0, False, "all")]


def test_filters_edge_case_rows_without_shuffle():
    docs = make_edge_case_documents()
    filtered_df = quality.drop_rejected(docs)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter("text IS NOT NULL")
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert quality.apply_rules(docs).count() == 6


def test_empty_input_returns_no_rows():
    assert quality.apply_rules(documents([]), measures=METRIC_COLUMNS).collect() == []
