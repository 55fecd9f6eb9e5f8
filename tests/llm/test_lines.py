"""Tests for line deduplication against hand-computed results and the reference SQL."""

import duckdb
import pyarrow.parquet as pq

from offerlens.llm import jobs, jobs_sql
from offerlens.llm.lines import dedup_lines, drop_common_lines
from tests.comparison import assert_same_table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our news"


def test_job_matches_reference_sql(spark, sample_dir):
    table = duckdb.from_arrow(pq.read_table(f"{sample_dir}/documents.parquet"))
    expected = table.query("documents", jobs_sql.LINE_DEDUP).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    result = jobs.line_dedup(spark, sample_dir)
    assert_same_table(result, expected)
    assert "Python" not in get_executed_plan(result)


def test_keeps_common_line_only_in_last_document():
    texts = [
        f"a\n\v{FOOTER.upper()} \r\nb\n{FOOTER}\n",
        FOOTER,
        f"{FOOTER}\nc\n{FOOTER}",
    ]
    assert collect_sorted(dedup_lines(documents(texts))) == [
        (0, "a\nb\n", 5, 2),
        (1, "", 1, 1),
        (2, texts[2], 3, 0),
    ]


def test_length_and_document_count_thresholds_with_ascii_only_normalization():
    def get_dropped_counts(*texts):
        return [
            count
            for _, count in collect_sorted(
                dedup_lines(documents(list(texts))), "doc_id", "n_dropped"
            )
        ]

    texts = [
        *["🦩" * 19 + "  "] * 3,
        *["🦩" * 20] * 3,
        *[f"É{FOOTER}", f"é{FOOTER}", f"é{FOOTER}"],
        *[f"ü{FOOTER.upper()}", f"ü{FOOTER}", f"ü{FOOTER}"],
        *[f"{FOOTER}\n{FOOTER}\n{FOOTER}", f" {FOOTER}", FOOTER],
    ]
    assert get_dropped_counts(*texts) == [0, 0, 0, 1, 1, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0]


def test_preserves_line_order_in_long_text():
    unique_lines = [random_text(seed, 6) for seed in range(40_000)]
    texts = [f"\n{FOOTER}\n".join(unique_lines), FOOTER, FOOTER]
    assert collect_sorted(dedup_lines(documents(texts)))[0] == (
        0,
        "\n".join(unique_lines),
        79_999,
        39_999,
    )


def test_edge_case_texts_pass_through_unchanged():
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(dedup_lines(documents(EDGE_CASE_TEXTS))) == expected
    assert dedup_lines(documents([])).collect() == []


def test_counts_duplicate_and_null_ids_once_and_preserves_other_columns():
    rare = "A line that two documents hold"
    texts = [
        f"{FOOTER}\n{rare}",
        f"{FOOTER}\n{rare}",
        f"x\n{FOOTER}",
        f"{rare}\n{FOOTER}",
        FOOTER,
        None,
    ]
    docs = with_conflicting_columns(documents(texts, doc_id=[1, 1, 1, None, 2, 3]))
    cleaned = drop_common_lines(docs)
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (None, rare),
        (1, rare),
        (1, rare),
        (1, "x"),
        (2, FOOTER),
        (3, None),
    ]
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned.drop("text")) == collect_sorted(docs.drop("text"))
