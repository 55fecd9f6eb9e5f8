"""Near-duplicate embedding clustering using spherical k-means cells and blockwise cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to the cell of its nearest centroid (its
primary cell) and replicated to cells with a nearby boundary, so that boundaries rarely separate near duplicates.
A cell's primary members are compared with all of its vectors, in tiles of bounded size. Each tile emits link counts
and a spanning forest instead of pairs, so a large cluster costs matrix multiplications but causes no row explosion.

Primary members within half the threshold angle of their centroid form the cell's core. By the triangle inequality
they are all linked to each other, so they are counted without pairwise comparison and a dense cluster takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from offerlens.llm.columns import fingerprint, is_sampled
from offerlens.llm.layout import into_tiles
from offerlens.llm.workers import ship_library
from offerlens.operators.components import connected_components
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

_SCORES_AT_ONCE = 2**21
_PRODUCT_SIDE = 512
# Tolerance that exceeds the rounding error of centroid cosine similarities, which are computed in float32.
_ROUNDING = 1e-4
# Centroid sums use fixed-point integers at this scale, so that they don't depend on summation order.
_SUM_SCALE = 2**24

_CORE, _RIM, _VISITORS = range(3)
_LOCATION = pa.struct([("cells", pa.list_(pa.int32())), ("in_core", pa.bool_())])


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for embedding deduplication.

    There are √n cells for n distinct vectors, capped by ``max_centroid_bytes`` because every task holds the
    centroids in memory. Centroids are fitted on about ``sample_per_cell`` vectors per cell.

    For a pair at the threshold distance d, the component normal to a cell boundary is typically d / √dimensions.
    ``reach`` is the search width as a multiple of that value. ``math.inf`` covers all of d and guarantees full recall.

    Cells are split into blocks of twice the median cell size or ``block_vectors``, whichever is larger, capped at
    ``max_block_bytes`` of doubles. Each task holds two blocks. Block size affects performance but not the result.
    """

    threshold: float = 0.95
    reach: float = 2.5
    sample_per_cell: int = 64
    iterations: int = 4
    max_centroid_bytes: int = 64 * 2**20
    block_vectors: int = 1024
    max_block_bytes: int = 32 * 2**20


def cluster_embeddings(
    vectors: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding`` values, in double precision, is at least
    the threshold. ``component_id`` is the smallest id in the row's connected component.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    lengths are never linked. Each row counts as a separate vector, so duplicate rows link to each other. Rows with
    a null id are linked as usual, but ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    ship_library(vectors.sparkSession)
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    hashed = vectors.select(
        "vec_id", "embedding", when(is_valid, fingerprint("embedding")).alias("digest")
    )
    grouped = hashed.where(col("digest").isNotNull()).groupBy("digest", "embedding")
    points = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    points = materialize(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, config.threshold)

    assignments = materialize(_assign_cells(points, config), "cells")
    tiles = _assign_tiles(points, assignments, config).groupBy(
        "cell", "low_block", "high_block"
    )
    tile_links = tiles.applyInArrow(compare_tile, "node long, root long, links long")
    all_links = materialize(tile_links.union(_core_links(assignments)), "vector_links")
    linked = (
        points.drop("embedding")
        .join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(all_links.select("node", "root")), "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": zeroifnull("links") + col("copies") - 1,
            }
        )
        .where("n_links > 0")
    )
    linked = materialize(
        linked.select("digest", "first_id", "root", "n_links"), "linked_points"
    )
    labeled = join_summary(
        linked,
        linked.groupBy("root").agg(F.min("first_id").alias("smallest_id")),
        ["root"],
    )
    component_id = coalesce("smallest_id", "vec_id")
    return join_summary(hashed.drop("embedding"), labeled, ["digest"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so products can't overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _iter_centroid_similarities(
    embeddings: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unit vectors and their cosine similarities to all centroids, in batches of bounded size."""
    batch_size = max(1, _SCORES_AT_ONCE // max(centroids.shape))
    for start in range(0, len(embeddings), batch_size):
        unit_vectors = _l2_normalize(
            _to_scaled_matrix(embeddings[start : start + batch_size])
        )
        yield unit_vectors, unit_vectors @ centroids.T


def fit_centroids(
    points: DataFrame, n_points: int, dimensions: int, config: EmbeddingDedupConfig
) -> np.ndarray:
    """Fit spherical k-means centroids on a bounded sample of ``points``, selected deterministically by ``digest``."""
    n_cells = max(
        1, min(math.isqrt(n_points), config.max_centroid_bytes // (4 * dimensions))
    )
    in_sample = is_sampled(
        col("digest.high"), n_cells * config.sample_per_cell, n_points
    )
    sample = materialize(
        points.where(in_sample).select("digest", "embedding").hint("rebalance"),
        "centroid_sample",
    )
    seeds = (
        sample.orderBy("digest.low")
        .limit(n_cells)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _l2_normalize(
        _to_scaled_matrix(seeds) if len(seeds) else np.ones((1, dimensions))
    )
    for _ in range(config.iterations):
        centroids = _update_centroids(
            sample, _deduplicate_centroids(centroids, config.threshold)
        )
    return centroids


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Update each centroid to the mean direction of its assigned vectors, leaving it unchanged if their sum is zero."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for unit_vectors, scores in _iter_centroid_similarities(
                batch["embedding"], centroids
            ):
                np.add.at(
                    sums,
                    scores.argmax(axis=1),
                    (unit_vectors * _SUM_SCALE).astype(np.int64),
                )
        yield pa.record_batch({"entry": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = sample.select("embedding").mapInArrow(
        compute_partial_sums, "entry long, part long"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros(centroids.shape)
    sums.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return _l2_normalize(np.where(sums.any(axis=1, keepdims=True), sums, centroids))


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are near duplicates of an earlier one, so that cell boundaries don't split dense clusters."""
    batch_size = max(1, _SCORES_AT_ONCE // len(centroids))
    batches = (
        centroids[start : start + batch_size]
        for start in range(0, len(centroids), batch_size)
    )
    first_matches = [
        (batch @ centroids.T >= threshold - _ROUNDING).argmax(axis=1)
        for batch in batches
    ]
    return centroids[np.concatenate(first_matches) == np.arange(len(centroids))]


def _find_cells(
    embeddings: pa.Array, centroids: np.ndarray, margin: float, core_cosine: float
) -> pa.Array:
    """Return each vector's cells (primary first, then neighbors with a boundary within ``margin``) and core flag."""
    assignments = [pa.array([], _LOCATION)]
    for _, scores in _iter_centroid_similarities(embeddings, centroids):
        primary_cell = scores.argmax(axis=1)
        best_score = scores.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[primary_cell] @ centroids.T, 0)
        )
        vector_idx, cell_idx = np.nonzero(
            best_score[:, None] - scores <= margin * centroid_distances + _ROUNDING
        )
        sorted_cells = cell_idx[
            np.lexsort((cell_idx != primary_cell[vector_idx], vector_idx))
        ].astype(np.int32)
        offsets = np.searchsorted(vector_idx, np.arange(len(scores) + 1)).astype(
            np.int32
        )
        fields = [
            pa.ListArray.from_arrays(offsets, sorted_cells),
            best_score >= core_cosine + _ROUNDING,
        ]
        assignments.append(pa.StructArray.from_arrays(fields, fields=list(_LOCATION)))
    return pa.concat_arrays(assignments)


def _assign_cells(points: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Assign points to cells, returning ``node``, ``copies``, ``cells`` and ``in_core``.

    Vectors that don't have the most common length are grouped into one cell per length.
    """
    length = size("embedding")
    most_common = (
        points.groupBy(length.alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions, n_points = most_common or (1, 0)
    common_length_points = points.where(length == dimensions)
    centroids = fit_centroids(common_length_points, n_points, dimensions, config)
    # If a boundary separates two vectors, one is no further from it than half their distance along its normal.
    margin = (
        math.sqrt(2 - 2 * config.threshold)
        * min(1.0, config.reach / math.sqrt(dimensions))
        / 2
    )
    core_cosine = math.cos(math.acos(config.threshold) / 2)

    @arrow_udf(from_arrow_type(_LOCATION))
    def find_cells_udf(embeddings: pa.Array) -> pa.Array:
        return _find_cells(embeddings, centroids, margin, core_cosine)

    assignments = common_length_points.withColumn(
        "location", find_cells_udf("embedding")
    ).select("node", "copies", "location.*")
    return assignments.union(
        points.where(length != dimensions).select(
            "node", "copies", array(-length), lit(False)
        )
    )


def _core_links(assignments: DataFrame) -> DataFrame:
    """Return each core ``node`` with the core's shared ``root`` and its number of ``links`` to other core members."""
    members = assignments.where("in_core").withColumn("cell", col("cells")[0])
    cores = members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return join_summary(members, cores, ["cell"]).select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    )


def _explode_cells(assignments: DataFrame) -> DataFrame:
    """Explode to one row per assigned ``cell``, with the membership type (core, rim or replica) in ``ring``."""
    ring = (
        when(col("cell") != col("cells")[0], _VISITORS)
        .when(col("in_core"), _CORE)
        .otherwise(_RIM)
    )
    return assignments.withColumn("cell", explode("cells")).withColumn("ring", ring)


def _assign_tiles(
    points: DataFrame, assignments: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Replicate each point to its comparison tiles in each of its cells. A cell that fits in one block is one tile.

    Larger cells use separate blocks for the core, the rim (other primary members) and replicas (``_VISITORS``),
    numbered in that order. Core-core and replica-replica block pairs are skipped.
    """
    rings = _CORE, _RIM, _VISITORS
    ring_sizes = array(*(count_if(col("ring") == ring) for ring in rings)).alias(
        "ring_sizes"
    )
    sizes = materialize(
        _explode_cells(assignments)
        .groupBy("cell")
        .agg(count("*").alias("members"), ring_sizes),
        "cell_sizes",
    )
    median_cell_size = sizes.agg(percentile_approx("members", 0.5)).first()[0] or 0
    max_block_size = ceil(config.max_block_bytes / 8 / size("embedding"))
    block_size = least(
        lit(max(config.block_vectors, 2 * median_cell_size)), max_block_size
    )

    is_single_block = col("members") <= block_size
    required_blocks = [ceil(col("ring_sizes")[ring] / block_size) for ring in rings]
    block_counts = [
        when(is_single_block, int(ring == _RIM)).otherwise(required_blocks[ring])
        for ring in rings
    ]
    members = join_summary(
        _explode_cells(points.select("node", "embedding").join(assignments, "node")),
        sizes,
        ["cell"],
    )
    members = members.withColumns(
        {
            "edges": array(lit(0), *accumulate(block_counts)),
            "ring": when(is_single_block, _RIM).otherwise(col("ring")),
        }
    )
    offsets, ring = col("edges"), col("ring")
    block = offsets[ring] + pmod(xxhash64("node"), offsets[ring + 1] - offsets[ring])
    start = when(ring == _CORE, offsets[_RIM]).otherwise(0)
    end = when(ring == _VISITORS, offsets[_VISITORS]).otherwise(offsets[len(rings)])
    return into_tiles(members.where(start < end), block, end, start).drop(
        "members", "ring_sizes", "edges", "ring"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked ``node`` with its number of ``links`` within the tile and its component's ``root``."""
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low_block", "high_block")
    )
    block, node, copies, in_core = (
        tile[name].to_numpy() for name in ("block", "node", "copies", "in_core")
    )
    cells = tile["cells"].combine_chunks()
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    primary_cell = pc.list_element(cells, 0).to_numpy()
    membership_keys = np.sort(
        (pc.list_parent_indices(cells).to_numpy() << 32) + cells.flatten().to_numpy()
    )

    def is_redundant_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_self_or_reversed = (low_block == high_block) & (left >= right)
        # Vectors replicated to each other's primary cell are compared twice; count the pair in the lower-numbered cell.
        key = (left << 32) + primary_cell[right]
        in_lower_cell = (primary_cell[right] < cell) & (
            membership_keys.take(np.searchsorted(membership_keys, key), mode="clip")
            == key
        )
        return np.where(
            primary_cell[right] == cell,
            is_self_or_reversed | (in_core[left] & in_core[right]),
            in_lower_cell,
        )

    left_idx = np.flatnonzero((block == low_block) & (primary_cell == cell))
    right_idx = np.flatnonzero(block == high_block)
    link_counts = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    for pairs in _iter_similar_pairs(matrix, left_idx, right_idx, threshold):
        left, right = pairs[:, ~is_redundant_pair(*pairs)]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        root = _merge_components(root, left, right)
    return pa.table({"node": node, "root": node[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_similar_pairs(
    matrix: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (left, right) index pairs whose cosine similarity meets the threshold, one batch per matrix product."""
    norms = np.linalg.norm(matrix, axis=1)
    batches = (
        np.split(idx, range(_PRODUCT_SIDE, len(idx), _PRODUCT_SIDE))
        for idx in (left_idx, right_idx)
    )
    for rows, columns in product(*batches):
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        row, column = np.nonzero(cosines >= threshold)
        yield np.stack([rows[row], columns[column]])


def _merge_components(
    root: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair using union-find with path compression, and return each node's ``root``."""
    while (roots_differ := root[one] != root[other]).any():
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]
    return root
