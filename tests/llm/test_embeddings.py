"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from offerlens.llm import embeddings
from offerlens.llm.embeddings import EmbeddingDedupConfig, cluster_embeddings
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    connected_components,
    count_tile_rows,
    with_conflicting_columns,
)


def table(vectors: list, ids: list | None = None, number: str = "FLOAT"):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return make_df(f"vec_id BIGINT, embedding ARRAY<{number}>", rows)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_duplicates(matrix: np.ndarray) -> list[tuple]:
    normalized = l2_normalize(matrix.astype(np.float32).astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)
    component_ids = connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


@pytest.mark.parametrize("block_vectors", [1024, 48])
def test_exhaustive_search_counts_each_edge_once(block_vectors):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 6))
    dense_cluster = base[0] + rng.normal(size=(150, 6)) * 0.15
    diffuse_cluster = l2_normalize(base)[2] + rng.normal(size=(700, 6)) * rng.uniform(
        0, 0.15, size=(700, 1)
    )
    matrix = np.concatenate(
        [
            base,
            dense_cluster,
            base[[1] * 200],
            base[:20] * 3,
            diffuse_cluster,
            diffuse_cluster[:50],
        ]
    )
    config = EmbeddingDedupConfig(
        reach=math.inf, max_block_bytes=block_vectors * matrix[0].nbytes
    )
    assert collect_sorted(
        cluster_embeddings(table(matrix.tolist()), config)
    ) == brute_force_duplicates(matrix)


def test_large_dense_cluster_does_not_cause_row_explosion(monkeypatch):
    tile_row_counts = count_tile_rows(monkeypatch, embeddings)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(3000, 64))
    matrix = np.concatenate([base, base[0] + rng.normal(size=(1500, 64)) * 0.05])
    assert collect_sorted(
        cluster_embeddings(
            table(matrix.tolist()), EmbeddingDedupConfig(block_vectors=16)
        )
    ) == brute_force_duplicates(matrix)
    assert tile_row_counts[0] < 3 * len(matrix)


def test_recall_for_pairs_just_above_threshold():
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9501, 0.9499], [1500, 500])[:, None]
    matrix = np.concatenate(
        [base, base * cosines + orthogonal * np.sqrt(1 - cosines**2)]
    )
    actual = collect_sorted(cluster_embeddings(table(matrix.tolist())))
    expected = brute_force_duplicates(matrix)
    assert all(
        row == expected_row or row[1] == 0
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.98 * sum(row[1] for row in expected)
        == 0.98 * 3000
    )


def test_invalid_vectors_have_no_neighbors():
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1e-300, 0.0],
        [1e300, 1e-5],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 0.0],
    ]
    singletons = [(i, 0, i, True) for i in range(12)]
    expected_valid = [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 0, 14, True),
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    assert (
        collect_sorted(cluster_embeddings(table(invalid + valid, number="DOUBLE")))
        == singletons + expected_valid
    )
    assert collect_sorted(cluster_embeddings(table(invalid))) == singletons


def test_similarity_threshold_is_inclusive():
    result = cluster_embeddings(
        table([[1.0, 0.0], [4.0, 3.0]]), EmbeddingDedupConfig(threshold=0.8)
    )
    assert collect_sorted(result) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns():
    vectors = with_conflicting_columns(
        table([[1.0, 0.0]] * 2 + [[1.0, 0.01], [0.0, 1.0]], [5, 5, None, None])
    )
    expected = [
        (None, 0, None, True),
        (None, 2, 5, False),
        (5, 2, 5, True),
        (5, 2, 5, True),
    ]
    assert collect_sorted(cluster_embeddings(vectors)) == expected


def test_empty_input_returns_no_rows():
    assert cluster_embeddings(table([])).collect() == []
