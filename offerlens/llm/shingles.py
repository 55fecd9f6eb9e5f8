"""Word shingling, Order MinHash sketches, and longest common subsequence (LCS) similarity.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019), and for the alignment Hyyrö,
"Bit-parallel LCS-length computation revisited" (2004).
"""

import math
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_BATCH = 2**22
_STRIP_ROWS = 128
_INITIAL_BAND_WIDTH = 32


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each lowercased word in the text."""
    return np.fromiter(map(xxh32_intdigest, text.lower().encode().split()), np.uint32)


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into an order-sensitive 64-bit hash state."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ state >> np.uint64(29)


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of ``shingle_size`` consecutive words. Shorter or empty input yields a single shingle."""
    count = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = np.ones(count, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        shingles = _update_hash(shingles, word_hashes[offset : offset + count])
    return shingles


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that duplicates get distinct values."""
    sort_order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[sort_order]
    occurrence_index = np.empty(len(shingles), np.uint64)
    occurrence_index[sort_order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _update_hash(shingles, occurrence_index)


@cache
def _permutation_multipliers(count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"", seed) % 2**32 | 1 for seed in range(count)], np.uint32
    )


def compute_order_sketches(
    labelled_shingles: np.ndarray, count: int, sketch_length: int
) -> np.ndarray:
    """For each of ``count`` permutations, hash the ``sketch_length`` smallest labelled shingles in text order.

    Two texts share a sketch only if they have the same smallest shingles in the same order.
    """
    keys = (labelled_shingles >> np.uint64(32)).astype(np.uint32)
    selected_indices = np.empty((count, min(sketch_length, len(keys))), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(keys))
    for start in range(0, count, batch_size):
        ranks = _permutation_multipliers(count)[start : start + batch_size, None] * keys
        for i in range(selected_indices.shape[1]):
            selected_indices[start : start + batch_size, i] = min_indices = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
    sketches = np.arange(count, dtype=np.uint64)
    for indices in np.sort(selected_indices, axis=1).T:
        sketches = _update_hash(sketches, labelled_shingles[indices])
    return sketches.view(np.int64)


def min_required_matches(total_length: float, threshold: float) -> int:
    """Return the LCS length two sequences of combined ``total_length`` need to reach the similarity ``threshold``."""
    return math.ceil(threshold * total_length / 2 - 1e-9)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the indel similarity, 1 - (insertions + deletions) / total length, is at least ``threshold``.

    The threshold bounds the alignment's distance from the diagonal. The band starts narrow and widens up to that
    bound only while too few matches are found, so near-duplicates are compared in linear time.
    """
    shorter, longer = sorted((left, right), key=len)
    min_matches = min_required_matches(len(left) + len(right), threshold)
    max_band_width = len(shorter) - min_matches
    if max_band_width < 0 or np.count_nonzero(np.isin(shorter, longer)) < min_matches:
        return False
    band_width = min(_INITIAL_BAND_WIDTH, max_band_width)
    while banded_lcs_length(shorter, longer, band_width) < min_matches:
        if band_width == max_band_width:
            return False
        band_width = min(8 * band_width, max_band_width)
    return True


def banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, band_width: int) -> int:
    """Return a lower bound on the LCS length, exact if the LCS skips at most ``band_width`` elements of ``shorter``.

    Each row of the dynamic programming table is a bit vector with a zero wherever the LCS length increases. It
    covers only the columns in the band and is shifted after each strip of rows.
    """
    prefix_matches = col_start = width = row = 0
    for row_start in range(0, len(shorter), _STRIP_ROWS):
        shift = max(row_start - band_width, 0) - col_start
        prefix_matches += shift - (row & (1 << shift) - 1).bit_count()
        col_start = col_start + shift
        overlap = width - shift
        columns = longer[
            col_start : row_start
            + _STRIP_ROWS
            + band_width
            + len(longer)
            - len(shorter)
        ]
        width = len(columns)
        band_mask = (1 << width) - 1
        row = row >> shift | band_mask >> overlap << overlap
        for match_mask in np.packbits(
            shorter[row_start : row_start + _STRIP_ROWS, None] == columns,
            axis=1,
            bitorder="little",
        ):
            match_bits = row & int.from_bytes(match_mask, "little")
            row = (row + match_bits | row - match_bits) & band_mask
    return prefix_matches + width - row.bit_count()
