"""Test sketch and alignment properties, and check clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import near_duplicates, shingles
from offerlens.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.builders import read_rows
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    connected_components,
    count_tile_rows,
    documents,
    replace_words,
    random_text,
)


def lcs_length(left, right) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    for left_item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(
                dp_row[1:],
                dp_row[:-1] + [left_item == right_item for right_item in right],
            )
        )
    return dp_row[-1]


def brute_force_clusters(texts: list) -> dict:
    word_lists = [(text or "").lower().encode().split() for text in texts]
    ngrams = [
        [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        for words in word_lists
    ]
    ngram_sets = list(map(set, ngrams))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 4 * len(ngram_sets[a] & ngram_sets[b]) >= len(ngram_sets[a])
        and 5 * lcs_length(ngrams[a], ngrams[b])
        >= 2 * (len(ngrams[a]) + len(ngrams[b]))
    ]
    return connected_components(range(len(texts)), edges)


def get_class_ids(texts: list, options: NearDedupConfig = NearDedupConfig()) -> dict:
    rows = cluster_near_duplicates(documents(texts), options).collect()
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.class_id) for row in rows
    )
    return {row.doc_id: row.class_id for row in rows}


def compute_sketches(text: str) -> np.ndarray:
    labelled_shingles = shingles.label_occurrences(
        shingles.hash_shingles(shingles.hash_words(text), 5)
    )
    return shingles.compute_order_sketches(labelled_shingles, 1000, 4)


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 500), st.integers(2, 50), st.integers(0, 90), st.randoms())
def test_banded_alignment_matches_full_lcs_at_threshold(
    length, alphabet_size, shift, rng
):
    numpy_rng = np.random.default_rng(rng.getrandbits(32))
    left = numpy_rng.integers(alphabet_size, size=length)
    right = np.roll(left, shift)[numpy_rng.random(length) < 0.95]
    right = np.append(right, numpy_rng.integers(alphabet_size, size=1 + shift // 3))
    similarity = 2 * lcs_length(left, right) / (len(left) + len(right))
    assert shingles.are_similar(left, right, similarity)
    assert not shingles.are_similar(left, right, similarity + 1e-4)


def test_sketch_match_rate_reflects_shingle_overlap_order_and_frequency():
    parts = [random_text(seed, 300) for seed in range(6)]
    text = " ".join(parts)

    def compute_match_rate(other_text):
        return np.mean(compute_sketches(text) == compute_sketches(other_text))

    assert compute_match_rate(text.upper().replace(" ", " \n")) == 1
    assert compute_match_rate(
        replace_words(text, list(range(10, 1800, 25)))
    ) == pytest.approx((2 / 3) ** 4, abs=0.05)
    assert compute_match_rate(" ".join(reversed(parts))) < 0.05
    assert compute_match_rate(f"{text} {text}") < 0.12


def test_sample_clusters_match_brute_force(tiny_dir):
    texts = [row["text"] for row in read_rows(tiny_dir, "documents")]
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) < len(set(texts))
    assert get_class_ids(texts) == expected


@pytest.mark.parametrize(
    "options",
    [
        NearDedupConfig(),
        NearDedupConfig(sketches=6, sketch_length=1, block_documents=8),
    ],
)
def test_finds_all_duplicates_in_skewed_buckets(options):
    rng = random.Random(1)
    base_text = random_text(0, 150)
    boilerplate = random_text(1, 80)
    texts = [
        replace_words(base_text, list(range(3, 150, 18)), "stranger"),
        *(
            replace_words(
                base_text, rng.sample(range(150), rng.randint(3, 8)), f"copy{i}"
            )
            for i in range(50)
        ),
        *(f"{boilerplate} {random_text(100 + i // 2, 40)} {i}" for i in range(30)),
        *[random_text(2, 40)] * 40,
    ]
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected.values())) < 60
    assert get_class_ids(texts, options) == expected


def test_shared_boilerplate_below_threshold_skips_pairwise_comparison(monkeypatch):
    tile_rows = count_tile_rows(monkeypatch, near_duplicates)
    texts = [
        f"{random_text(0, 150)} {random_text(1 + i, 45 + i % 10)}" for i in range(600)
    ]
    assert get_class_ids(texts) == {i: i for i in range(600)}
    assert tile_rows == [0]


def test_short_text_transitively_links_texts_with_borderline_boilerplate_overlap():
    texts = [
        f"{random_text(0, 104)} {random_text(1 + i, suffix_length)}"
        for i, suffix_length in enumerate([49, 42, 41, 40, 39, 30, 10])
    ]
    assert (
        get_class_ids(texts)
        == brute_force_clusters(texts)
        == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3}
    )


def test_links_pair_when_neither_document_is_first_in_bucket():
    text = random_text(1, 4000)
    texts = [replace_words(text, [1000, 3000]), text, f"{text} more"]
    assert get_class_ids(texts, NearDedupConfig(threshold=0.999, sketches=2)) == {
        0: 0,
        1: 1,
        2: 1,
    }


def test_threshold_is_inclusive_and_reordered_text_is_not_duplicate():
    text = random_text(1, 104)
    halves = (random_text(2, 100), random_text(3, 100))
    texts = [
        text,
        replace_words(text, [10, 30, 50, 70]),
        replace_words(text, [0, 20, 40, 60, 80], "x"),
    ]
    assert get_class_ids([*texts, " ".join(halves), " ".join(halves[::-1])]) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
    }


def test_clusters_edge_case_and_long_texts():
    long_text = random_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\n",
        long_text,
        replace_words(long_text, [5, 60_000]),
        f"{long_text[:550_000]} {random_text(2, 28_000)}",
    ]
    texts += ["word " * 50_000, "word " * 49_000]
    assert list(dict(sorted(get_class_ids(texts).items())).values()) == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        3,
        10,
        10,
        12,
        13,
        13,
    ]


def test_keeps_one_row_per_id_and_all_rows_with_null_id():
    docs = make_edge_case_documents()
    assert collect_sorted(cluster_near_duplicates(docs)) == [
        (None, None, True),
        (1, 1, True),
        (2, 2, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "root") == [
        (None, "root"),
        (None, "root"),
        (1, "root"),
        (2, "root"),
    ]


def test_empty_input_returns_no_rows():
    assert get_class_ids([]) == {}
