"""Near-duplicate document clustering using Order MinHash and banded alignment.

1. Compute sketches for every text and merge exact duplicates. Among documents that share a sketch, the one with
   the smallest id is the pivot, and all sketches with the same pivot form one bucket.
2. Align each bucket's pivot with the other members. This costs one alignment per member and links most of any
   group of near duplicates, however large.
3. Run an exact search on buckets that still span multiple groups. A document is pruned if it shares too few
   shingles with other groups to match any member of the bucket, which eliminates buckets caused by shared
   boilerplate. The rest are partitioned into tiles of bounded size, where only cross-group pairs are compared.

Every similar pair that shares a sketch therefore ends up in one group, without enumerating a bucket's pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from offerlens.llm import shingles
from offerlens.llm.columns import fingerprint, sanitize_utf8, pack_row
from offerlens.llm.layout import into_tiles, deduplicate_by_key
from offerlens.llm.workers import ship_library
from offerlens.operators.components import connected_components
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search parameters for near-duplicate detection.

    The similarity of two texts is the edit similarity of their shingle sequences:
    1 - (insertions + deletions) / (sum of both lengths). With the defaults, a pair at the threshold shares a
    sketch with probability 0.999 if its common shingles are in the same order.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    sketch_length: int = 4
    block_documents: int = 256
    block_words: int = 2**20


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its cluster, and a ``kept`` flag.

    Texts are tokenized on ASCII whitespace and lowercased. A text shorter than one shingle matches only texts with
    the same words, so null, empty and blank texts form one cluster. Texts are never truncated, and the threshold
    is inclusive. Rows with the same id count as one document, which can match through any of their texts. The
    null id matches nothing and is kept. Other columns are ignored, and empty input produces empty output.
    """
    clusters = (
        docs.select("doc_id")
        .distinct()
        .join(_find_duplicates(docs, settings), "doc_id", "left")
    )
    return clusters.select(
        "doc_id",
        coalesce("root", "doc_id").alias("class_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster from ``cluster_near_duplicates``, preserving all columns.

    Keeps the row with the smallest id, breaking ties by the text that sorts first. All rows with a null id
    are kept.
    """
    packed_rows = docs.filter(col("doc_id").isNotNull()).select("doc_id", pack_row())
    deduplicated = deduplicate_by_key(
        packed_rows.join(_find_duplicates(docs, settings), "doc_id", "left_anti"),
        "doc_id",
        col("row.text"),
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _find_duplicates(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``root``, the smallest id in its cluster. Roots themselves are omitted."""
    ship_library(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").alias("node"), sanitize_utf8().alias("text")
    )
    doc_sketches = materialize(
        texts.select(
            "node", fingerprint("text").alias("digest"), _compute_sketches(settings)
        ),
        "sketches",
    )
    exact_duplicate_roots = materialize(
        doc_sketches.groupBy("digest")
        .agg(F.min("node").alias("root"), count("*").alias("rows"))
        .filter("rows > 1"),
        "originals",
    )
    docs_with_roots = join_summary(
        doc_sketches, exact_duplicate_roots, ["digest"], "left"
    ).withColumn("root", coalesce("root", "node"))
    members = materialize(
        _find_candidate_buckets(docs_with_roots.filter("node = root")), "buckets"
    )
    # The id set grows with the corpus, so it isn't broadcast. A shuffle hash join avoids sorting the texts.
    candidates = texts.join(
        members.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
    ).distinct()
    words = materialize(candidates.select("node", _hashed_words()), "candidate_words")

    groups = connected_components(_link_to_pivots(members, words, settings))
    cross_group_links = _find_cross_group_links(members, groups, words, settings)
    links = groups.union(cross_group_links).union(
        docs_with_roots.select("node", "root")
    )
    return connected_components(links).withColumnRenamed("node", "doc_id")


def _to_shingle_sequence(words: pa.Scalar, settings: NearDedupConfig) -> np.ndarray:
    return shingles.hash_shingles(
        np.frombuffer(words.as_py(), np.uint32), settings.shingle_words
    )


def _n_shingles(words: str, settings: NearDedupConfig) -> Column:
    return greatest(length(words) / 4 - settings.shingle_words + 1, lit(1)).cast("long")


def _compute_sketches(settings: NearDedupConfig) -> Column:
    def sketch_text(text: str) -> np.ndarray:
        sequence = shingles.hash_shingles(
            shingles.hash_words(text), settings.shingle_words
        )
        return shingles.compute_order_sketches(
            shingles.label_occurrences(sequence),
            settings.sketches,
            settings.sketch_length,
        )

    @arrow_udf("array<long>")
    def sketch_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketch_text(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    return sketch_texts_udf("text").alias("sketches")


def _hashed_words() -> Column:
    @arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.hash_words(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    return hash_words_udf("text").alias("words")


def _find_candidate_buckets(doc_sketches: DataFrame) -> DataFrame:
    """Return the distinct (``pivot``, ``node``) pairs for documents that share a sketch.

    Near duplicates share most sketches, so bucketing by pivot instead of by sketch limits repeated comparisons.
    """
    exploded = doc_sketches.select("node", explode("sketches").alias("sketch"))
    pivots = exploded.groupBy("sketch").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_sketches = materialize(
        pivots.filter("pivot < last").drop("last"), "shared_sketches"
    )
    return (
        join_summary(exploded, shared_sketches, ["sketch"])
        .select("pivot", "node")
        .distinct()
    )


def _link_to_pivots(
    members: DataFrame, words: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar_udf(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        pairs = (
            (
                _to_shingle_sequence(left, settings),
                _to_shingle_sequence(right, settings),
            )
            for left, right in zip(left_words, right_words)
        )
        return pa.array(
            [shingles.are_similar(*pair, settings.threshold) for pair in pairs],
            pa.bool_(),
        )

    non_pivot_members = members.filter("node != pivot").join(words, "node")
    pairs = join_summary(
        non_pivot_members, words.toDF("pivot", "pivot_words"), ["pivot"]
    )
    return pairs.filter(are_similar_udf("words", "pivot_words")).select("node", "pivot")


def _find_cross_group_links(
    members: DataFrame, groups: DataFrame, words: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return links connecting all groups that have similar documents in the same bucket."""
    members_with_roots = members.join(groups, "node", "left").select(
        "pivot", "node", coalesce("root", "node").alias("root")
    )
    has_unresolved_pair = (F.min("root") < F.max("root")) & (count("*") > 2)
    unresolved_buckets = (
        members_with_roots.groupBy("pivot")
        .agg(has_unresolved_pair.alias("open"))
        .filter("open")
        .select("pivot")
    )
    unresolved_members = materialize(
        join_summary(members_with_roots, unresolved_buckets, ["pivot"]), "unsettled"
    )
    texts = words.join(unresolved_members.select("node", "root").distinct(), "node")
    candidates = materialize(
        unresolved_members.join(_filter_by_shared_shingles(texts, settings), "node"),
        "able_to_link",
    )
    remaining_candidates = materialize(
        _prune_bucket_members(candidates, settings.threshold), "hopeful"
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, settings)

    tiles = (
        _assign_tiles(remaining_candidates, settings)
        .join(words, "node")
        .groupBy("pivot", "low_block", "high_block")
    )
    return tiles.applyInArrow(link_tile, groups.schema)


def _filter_by_shared_shingles(
    texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return each ``node`` with enough cross-group overlap to match, with its ``n_shared`` and ``n_shingles``.

    The best possible match contains only the shared shingles, so the shared fraction must be at least
    threshold / (2 - threshold).
    """

    @arrow_udf("array<long>")
    def label_shingles_udf(words: pa.Array) -> pa.Array:
        labelled_shingles = [
            shingles.label_occurrences(_to_shingle_sequence(doc_words, settings)).view(
                np.int64
            )
            for doc_words in words
        ]
        return pa.array(labelled_shingles, pa.list_(pa.int64()))

    # Compute the length before the explode to avoid copying all of a text's words for each of its shingles.
    texts_with_lengths = texts.withColumn("n_shingles", _n_shingles("words", settings))
    doc_shingles = texts_with_lengths.select(
        "node",
        "root",
        "n_shingles",
        explode_outer(label_shingles_udf("words")).alias("shingle"),
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("shared"))
        .filter("shared")
    )
    counts = (
        join_summary(doc_shingles, shared_shingles, ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
    )
    has_min_overlap = (
        col("count") * (2 - settings.threshold)
        >= col("n_shingles") * settings.threshold - 1e-6
    )
    return counts.filter(has_min_overlap).withColumnRenamed("count", "n_shared")


def _prune_bucket_members(members: DataFrame, threshold: float) -> DataFrame:
    """Keep only the members that could match another text in their bucket.

    A pair's overlap is at most either text's ``n_shared``, and must reach ``threshold`` times their mean length.
    A text must therefore meet that bound when paired with the bucket's shortest text. Its margin,
    ``n_shared - threshold * n_shingles``, may be negative only if another member's margin offsets it.
    """
    margin = col("n_shared") - threshold * col("n_shingles")
    bucket_bounds = members.groupBy("pivot").agg(
        F.min("n_shingles").alias("shortest"), F.max(margin).alias("most_spare")
    )
    margin_vs_shortest = (
        col("n_shared") - threshold * (col("n_shingles") + col("shortest")) / 2
    )
    can_match = least(margin_vs_shortest, margin + col("most_spare")) > -1e-6
    return (
        join_summary(members, bucket_bounds, ["pivot"])
        .filter(can_match)
        .select(members.columns)
    )


def _assign_tiles(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Split each bucket into tiles so that every cross-group pair of members shares a tile.

    The bucket's largest group (``core``) gets dedicated blocks, which are not compared with each other.
    """
    word_load = least(col("n_shingles") / settings.block_words, lit(1))
    load = greatest(lit(1 / settings.block_documents), word_load)
    group_loads = members.groupBy("pivot", "root").agg(F.sum(load).alias("load"))
    tile_plan = group_loads.groupBy("pivot").agg(
        count("*").alias("groups"),
        max_by("root", "load").alias("core"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        floor(F.max("load")).alias("core_blocks"),
    )
    members_with_plan = join_summary(
        members, materialize(tile_plan.filter("groups > 1"), "tile_plan"), ["pivot"]
    )
    in_core = (col("root") == col("core")) & (col("core_blocks") > 0)
    node_hash = xxhash64("node")
    outer_blocks = col("outer_blocks")
    block = when(in_core, outer_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, outer_blocks)
    )
    tiled = into_tiles(
        members_with_plan,
        block,
        outer_blocks + when(in_core, 0).otherwise(col("core_blocks")),
    )
    return tiled.select("pivot", "low_block", "high_block", "block", "node", "root")


def _link_tile(tile: pa.Table, settings: NearDedupConfig) -> pa.Table:
    """Align the tile's pairs that have enough shingle overlap, returning at most one link per group."""
    sequences = [_to_shingle_sequence(words, settings) for words in tile["words"]]
    lengths = np.array([len(sequence) for sequence in sequences])
    group_ids = (
        tile["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    block_ids = tile["block"].to_numpy()

    margin = (
        _count_pairwise_overlaps(sequences)
        - settings.threshold * (lengths[:, None] + lengths) / 2
    )
    pair_in_tile = (block_ids[:, None] != block_ids) | (
        tile["low_block"][0] == tile["high_block"][0]
    )
    links = []
    for i, j in np.argwhere(
        np.triu((margin > -1e-6) & pair_in_tile & (group_ids[:, None] != group_ids))
    ):
        if group_ids[i] != group_ids[j] and shingles.are_similar(
            sequences[i], sequences[j], settings.threshold
        ):
            group_ids[group_ids == group_ids[j]] = group_ids[i]
            links.append((i, j))
    left_indices, right_indices = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "node": tile["root"].take(left_indices),
            "root": tile["root"].take(right_indices),
        }
    )


def _count_pairwise_overlaps(sequences: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sequences, an upper bound on matches in any alignment."""
    labelled_shingles = np.concatenate(
        [shingles.label_occurrences(sequence) for sequence in sequences]
    )
    row_indices = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    _, shingle_ids, counts = np.unique(
        labelled_shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(counts > 1)[shingle_ids[is_shared]] - 1

    overlaps = np.zeros((len(sequences), len(sequences)))
    n_shared = np.count_nonzero(counts > 1)
    for start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        in_batch = (
            col_indices // _SHINGLES_PER_PRODUCT == start // _SHINGLES_PER_PRODUCT
        )
        incidence = np.zeros(
            (len(sequences), min(_SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
