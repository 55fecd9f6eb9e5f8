"""Test the corpus pipeline end to end on synthetic documents, and each stage on edge-case tables."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from offerlens.cli import main
from offerlens.llm import jobs
from offerlens.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    shared_passage = random_text(100, 55)
    clean_texts = [random_text(seed, 128) for seed in range(12)]
    low_quality_texts = ["too short", random_text(20, 60).replace(" ", " ### "), None]
    duplicates = [clean_texts[3], replace_words(clean_texts[4], [50])]
    texts = [
        *(f"{text}\n{shared_passage}" for text in clean_texts[:3]),
        *clean_texts[3:],
        *low_quality_texts,
        *duplicates,
    ]
    documents(texts, source=["a"] * 5 + ["b"] * 12).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    digests = [
        sha256(text.encode()).hexdigest()
        for text in [*clean_texts[:2], texts[2], *clean_texts[3:]]
    ]
    assert {row.doc_id: row.decoded_sha256 for row in rows} == dict(enumerate(digests))
    assert all(row.ids[-1] == 2 and row.n_tokens == len(row.ids) for row in rows)
    doc_counts = Counter(row.doc_id for row in rows)
    assert [doc_counts[doc_id] for doc_id in range(5)] == [2] * 5
    assert sum(doc_counts[doc_id] for doc_id in range(5, 12)) == pytest.approx(8, abs=1)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_tables(spark, name, apply):
    texts = [*EDGE_CASE_TEXTS, random_text(9, 50_000)]
    docs = make_edge_case_documents().union(
        with_conflicting_columns(documents(texts, doc_id=range(10, 10 + len(texts))))
    )
    result_df = materialize(apply(spark, docs, ""), name)
    assert 9 + len(texts) in {
        row.doc_id for row in result_df.select("doc_id").collect()
    }
    assert result_df.dtypes == docs.dtypes or apply is corpus_pipeline.encode
    assert apply(spark, docs.limit(0), "").collect() == []


def test_remove_common_lines_updates_character_count(spark):
    footer = random_text(1, 10)
    docs = documents([f"é\n{footer}", footer, footer], n_chars=[0, 0, 0])
    cleaned_df = corpus_pipeline.remove_common_lines(spark, docs, "").orderBy("doc_id")
    assert [row.n_chars for row in cleaned_df.collect()] == [1, 0, len(footer)]


def test_corpus_job_runs_from_cli(tmp_path, capsys):
    documents(["one two three"]).write.parquet(f"{tmp_path}/documents.parquet")
    assert main(["token_counts", "--data", str(tmp_path), "--limit", "2"], [jobs]) == 0
    assert "true" in capsys.readouterr().out
