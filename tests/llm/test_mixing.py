"""Test source mixing against reference implementations of target redistribution and block allocation."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from offerlens.llm import jobs, mixing
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    get_executed_plan,
    random_text,
)


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_default_mix_meets_token_targets(spark, tiny_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(tiny_dir, "documents")}
    rows = jobs.source_mix(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        assert (
            0
            <= row.taken
            <= 2 * row.size
            == 2 * len(docs_by_id[row.doc_id]["text"].encode().split())
        )
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_mix_targets(
        sizes,
        {source: [3, 1, 2][i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_tokens[row.source] - row.target) <= mixing.BLOCK_TOKENS


@pytest.mark.parametrize(
    "targets",
    [[5300.0, 2400.0, 2300.0], [100.0] * 7, [90000.0, 3.0, 14.0, 15.0, 16.0, 500.5]],
)
def test_quotas_match_sainte_lague_allocation(targets):
    sources = [
        {"source": f"s{i}", "target": target} for i, target in enumerate(targets)
    ]
    quotas = mixing.allocate_block_quotas(
        make_df("source STRING, target DOUBLE", sources), block_tokens=10, n_shards=4
    )
    total_blocks = round(sum(targets) / 10)
    allocated = [0] * len(targets)
    expected = []
    for shard in range(4):
        offsets = list(allocated)
        while sum(allocated) < total_blocks * (shard + 1) // 4:
            allocated[
                max(
                    range(len(targets)),
                    key=lambda i: targets[i] / (2 * allocated[i] + 1),
                )
            ] += 1
        expected += [
            (f"s{i}", shard, offsets[i], allocated[i] - offsets[i])
            for i in range(len(targets))
        ]
    assert collect_sorted(quotas) == sorted(expected)


def test_shards_meet_quotas_and_tokens_repeat_only_after_full_epoch():
    lengths = [30, 0, 7, 120, 55, 200_000, 40, 9]
    texts = ["word " * length for length in lengths]
    docs = documents(
        texts,
        source=["small", "small", "small", "small", None, "huge", "huge", "unwanted"],
    )
    weight = mixing.weights_by_source({"small": 2, "huge": 3, None: 0.2})
    options = {"budget": 0.003, "max_epochs": 2, "block_tokens": 4, "n_shards": 3}
    mix = mixing.mix_sources(docs, weight, **options)

    token_usage, shard_tokens = Counter(), Counter()
    for span in mix.spans.collect():
        token_usage.update(
            (span.doc_id, span.first_token + offset) for offset in range(span.n_tokens)
        )
        shard_tokens[span.source, span.shard] += span.n_tokens
    assert shard_tokens == {
        (quota.source, quota.shard): 4 * quota.blocks for quota in mix.quotas.collect()
    }
    assert {
        token_usage[doc_id, token]
        for doc_id in range(4)
        for token in range(lengths[doc_id])
    } == {1, 2}
    assert all(token < lengths[doc_id] and doc_id != 7 for doc_id, token in token_usage)

    assert collect_sorted(
        mixing.mix_sources(docs.repartition(5), weight, **options).spans
    ) == collect_sorted(mix.spans)
    assert collect_sorted(
        mixing.mix_sources(docs, weight, **options, seed=1).spans
    ) != collect_sorted(mix.spans)


def test_mixes_edge_case_rows_without_post_join_shuffle_and_preserves_columns(
    configure,
):
    docs = make_edge_case_documents()
    mix = mixing.mix_sources(
        docs, lit(1), budget=5, max_epochs=2, block_tokens=1, n_shards=2
    )
    assert collect_sorted(mix.documents, "doc_id", "taken") == [
        (None, 0),
        (None, 120),
        *[(1, 120)] * 2,
        *[(2, 120)] * 2,
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mixed_df = mixing.mix_documents(docs, mix)
    assert "Exchange" not in get_executed_plan(mixed_df).partition("Join")[0]
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * docs.filter("text IS NOT NULL").collect()
    )


def test_document_mix_approximates_targets_with_null_source_ordered_last():
    docs = documents(
        [random_text(seed, 50) for seed in range(90)], source=["é", None, "Z"] * 30
    )
    mix = mixing.mix_sources(
        docs, mixing.round_robin_weights([3, 1, 2]), max_epochs=2, block_tokens=10
    )
    counts = dict(mixing.mix_documents(docs, mix).groupBy("source").count().collect())
    assert counts == pytest.approx({"Z": 45, "é": 15, None: 30}, abs=1)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_corpus_without_words_returns_empty_mix(texts):
    mix = jobs.training_mix(documents(texts))
    assert collect_sorted(mix.documents, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(texts)
