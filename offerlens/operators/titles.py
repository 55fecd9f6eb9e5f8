"""Find near-duplicate titles by the Jaccard similarity of their character trigrams.

MinHash LSH banding generates candidate pairs, a trigram bitmap filter prunes most of them before the
shuffle, and the rest are scored exactly. Banding is the only step that can produce false negatives.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pandas_udf,
    regexp_extract_all,
    size,
    xxhash64,
)

from offerlens.functions.expressions import materialize_column
from offerlens.functions.text import lower_case, normalize_whitespace
from offerlens.operators.pairs import TILE_SIZE, self_join_within_groups
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

# False negative rate for pairs exactly at the threshold; it is much lower for more similar pairs.
MISS_RATE = 0.004

# With n titles, a pair at the threshold matches on a given band with probability 1 / n ** 0.1. Larger
# inputs therefore use more and longer bands, which keeps random collisions per title from growing.
_BAND_GROWTH = 0.1

_BITMAP_WORDS = [f"bitmap_{index}" for index in range(4)]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def similar_titles(offers: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Return pairs of normalized, lowercase titles that meet ``threshold``, with their exact similarity."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    normalized = (
        offers.select("product_name")
        .distinct()
        .select(lower_case(normalize_whitespace("product_name")).alias("title"))
    )
    titles = materialize(
        normalized.distinct().withColumn("id", xxhash64("title")), "titles"
    ).where(length("title") >= 3)
    sketch_udf = _make_sketch_udf(threshold, titles.count())
    sketched = titles.select(
        "id",
        (length("title") - 2).alias("most_grams"),
        sketch_udf("title").alias("sketch"),
    )
    sketches = materialize(
        sketched.select("id", "most_grams", "sketch.*"), "title-sketches"
    )

    candidates = _find_candidate_pairs(sketches, threshold)
    for side in "ab":
        candidates = join_summary(
            candidates, titles.toDF(f"title_{side}", f"id_{side}"), [f"id_{side}"]
        )
    overlaps = candidates.withColumns(
        {"a": _trigrams("title_a"), "b": _trigrams("title_b")}
    ).withColumn("shared", materialize_column(size(array_intersect("a", "b"))))
    return overlaps.select(
        least("title_a", "title_b").alias("title_a"),
        greatest("title_a", "title_b").alias("title_b"),
        (col("shared") / (size("a") + size("b") - col("shared"))).alias("similarity"),
    ).where(col("similarity") >= threshold)


def _trigrams(title_col: str) -> Column:
    return array_distinct(regexp_extract_all(title_col, lit(r"(?s)(?=(...))."), 1))


def _find_candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return title ID pairs that share a band and whose bitmap-based similarity upper bound meets the threshold."""
    member_cols = ["id", "most_grams", *_BITMAP_WORDS]
    banded = sketches.select(*member_cols, explode("bands").alias("band"))
    large_bands = materialize(
        banded.groupBy("band").count().where(col("count") > TILE_SIZE), "large-bands"
    )
    with_band_counts = join_summary(banded, large_bands, ["band"], "left").fillna(
        {"count": TILE_SIZE}
    )

    # Each differing bit implies at least one trigram that occurs in only one of the two titles.
    hamming_distance = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}")))
        for word in _BITMAP_WORDS
    )
    total_trigrams = col("a.most_grams") + col("b.most_grams")
    return (
        self_join_within_groups(with_band_counts, "band", "count", member_cols)
        .where(
            (total_trigrams - hamming_distance) / (total_trigrams + hamming_distance)
            >= threshold
        )
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )


def _make_sketch_udf(threshold: float, title_count: int) -> Callable[[str], Column]:
    """Build a pandas UDF that computes MinHash ``bands`` and trigram bitmaps for titles of three or more characters.

    The UDF is a closure over plain values, so executors can run it without having this package installed.
    """
    rows_per_band = max(
        1, round(_BAND_GROWTH * math.log(title_count + 1) / -math.log(threshold))
    )
    band_count = math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**rows_per_band))
    permutations = (
        np.random.default_rng(0).integers(
            2**32, size=(band_count, rows_per_band), dtype=np.uint32
        )
        | 1
    )

    def hash_trigrams(titles: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit hash and source title index of every trigram."""
        codepoints = np.frombuffer(
            "".join(titles).encode("utf-32-le"), dtype=np.uint32
        ).astype(np.uint64)
        title_indices = np.repeat(np.arange(len(titles)), titles.str.len())
        same_title = title_indices[:-2] == title_indices[2:]
        hashes = (
            codepoints[:-2] << np.uint64(42)
            | codepoints[1:-1] << np.uint64(21)
            | codepoints[2:]
        )[same_title] * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(32)).astype(np.uint32), title_indices[:-2][
            same_title
        ]

    @pandas_udf(
        f"bands ARRAY<BIGINT>, {', '.join(f'{word} BIGINT' for word in _BITMAP_WORDS)}"
    )
    def compute_sketches(titles: pd.Series) -> pd.DataFrame:
        trigram_hashes, title_indices = hash_trigrams(titles)
        title_offsets = np.searchsorted(title_indices, np.arange(len(titles)))
        bands = np.zeros((band_count, len(titles)), dtype=np.uint64)
        for band, multipliers in zip(bands, permutations, strict=True):
            for multiplier in multipliers:
                band[:] = band * _HASH_MULTIPLIER + np.minimum.reduceat(
                    trigram_hashes * multiplier, title_offsets
                )

        bits = np.zeros((len(titles), 64 * len(_BITMAP_WORDS)), dtype=bool)
        bits[title_indices, trigram_hashes % bits.shape[1]] = True
        bitmaps = pd.DataFrame(
            np.packbits(bits, axis=1).view(np.int64), columns=_BITMAP_WORDS
        )
        return bitmaps.assign(bands=list(bands.T.astype(np.int64, order="C")))

    return compute_sketches
