"""Corpus sharding that minimizes the size of the largest shard, using only built-in Spark functions.

Groups of rows that must share a shard are ordered by hash. A binary search finds the minimum shard capacity
at which a greedy pass fits them into the requested number of shards.

There are too many groups to search individually, so the search runs on a histogram: the total sizes of about
a thousand hash ranges. It assumes a range with multiple groups can be split anywhere, which gives a lower bound
on the capacity. Spark then refines only the ranges near the shard boundaries, and the search repeats until
every boundary falls between two groups. That solution is feasible and therefore the exact optimum. The histogram
grows with the number of shards and the logarithm of the number of groups.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from offerlens.llm.columns import text_or_empty, utf8, pack_row
from offerlens.llm.layout import with_offsets
from offerlens.workspace import materialize

ROW_OVERHEAD = 16
FAN_OUT_BITS = 10

# Boundaries shift slightly between passes, so ranges within this many average-sized rows of one are also refined.
_MARGIN_ROWS = 64
_SLOT_ORDER = ("draw", "doc_id", "group_key")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``group_key``, and zero-based ``shard`` and ``slot``.

    Rows with the same ``group`` (the text by default) share a shard, and shards are range-partitioned by
    ``group_key``. ``size`` defaults to the text's UTF-8 byte length plus 16 and is clamped to at least 1. A group
    that exceeds the capacity gets its own shard, so a very long or heavily duplicated text doesn't inflate the
    other shards. If several splits fit the capacity, the most balanced is used. ``slot`` is the row's index within
    its shard; slots are contiguous and assigned in seeded random order.

    Null text is treated as empty. Every row gets its own slot, including duplicates and rows with null ids. If there
    are too few groups, the last shards are empty. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    metadata_df = docs.select(
        "doc_id",
        _row_size(size),
        crc32(utf8()).alias("text_crc32"),
        _group_key(group, seed),
    )
    sizes_df = materialize(metadata_df, "shard_sizes")
    boundary_keys, n_rows = _find_shard_boundaries(sizes_df, n_shards, fan_out_bits)
    assigned_df = with_offsets(
        _with_shards(sizes_df, boundary_keys),
        "shard",
        lit(n_rows / n_shards),
        lit(1),
        _SLOT_ORDER,
    )
    return assigned_df.select(*sizes_df.columns, "shard", col("offset").alias("slot"))


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> None:
    """Write ``docs`` as Parquet to a new ``output_dir``, in ``shard=N`` partitions matching ``assign_shards``.

    A large shard is written by multiple tasks; reading its files in name order yields the rows in slot order.
    All columns are written, except that an existing ``shard`` column is replaced.
    """
    sizes_df = materialize(
        docs.select(_row_size(size), _group_key(group, seed)), "shard_sizes"
    )
    boundary_keys, _ = _find_shard_boundaries(sizes_df, n_shards, FAN_OUT_BITS)
    sharded_df = _with_shards(
        docs.select(pack_row(), "doc_id", _group_key(group, seed)), boundary_keys
    )
    columns = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "shard"
    ]
    sharded_df.orderBy("shard", *_SLOT_ORDER).select(
        *columns, "shard"
    ).write.partitionBy("shard").parquet(output_dir)


def _row_size(size: Column | None) -> Column:
    size = octet_length(utf8()) + ROW_OVERHEAD if size is None else size
    return greatest(size.cast("long"), lit(1)).alias("size")


def _group_key(group: Column | None, seed: int) -> Column:
    return xxhash64(lit(seed), text_or_empty() if group is None else group).alias(
        "group_key"
    )


def _with_shards(df: DataFrame, boundary_keys: Sequence[int]) -> DataFrame:
    shard = _bisect_right(boundary_keys, col("group_key"))
    return df.withColumns({"shard": shard, "draw": xxhash64("group_key", "doc_id")})


class _KeyRange(NamedTuple):
    """Statistics for rows sharing a key prefix of length ``bits``. ``atomic`` means they form a single group."""

    first_key: int
    bits: int
    size: int
    rows: int
    atomic: bool


class _KeyHistogram:
    """A size histogram over consecutive key ranges. An offset is the cumulative size up to that point."""

    def __init__(self, ranges: Sequence[_KeyRange]):
        self.ranges = ranges
        self.edges = [0, *accumulate(key_range.size for key_range in ranges)]
        self.total = self.edges[-1]

    def index_at(self, offset: int) -> int:
        """Return the index of the range containing ``offset``, or the number of ranges at or past the end."""
        return bisect_right(self.edges, offset) - 1

    def around(self, offset: int) -> tuple[int, int]:
        """Return the last candidate boundary at or before ``offset`` and the first one after it."""
        if offset >= self.total:
            return self.total, self.total
        i = self.index_at(offset)
        return (
            (self.edges[i], self.edges[i + 1])
            if self.ranges[i].atomic
            else (offset, offset + 1)
        )

    def fill(self, start: int, capacity: int) -> int:
        """Return the end offset of a shard filled from ``start`` up to ``capacity``, taking at least one group."""
        return max(self.around(start + capacity)[0], self.around(start)[1])

    def greedy_ends(self, n_shards: int, capacity: int) -> list[int]:
        """Return the end offsets after greedily filling 0 through ``n_shards`` shards."""
        return list(accumulate([capacity] * n_shards, self.fill, initial=0))

    def smallest_capacity(self, n_shards: int) -> int:
        """Binary search for the minimum capacity at which the greedy pass covers all ranges."""
        low, high = 0, self.total
        while low < high:
            mid = (low + high) // 2
            low, high = (
                (low, mid)
                if self.greedy_ends(n_shards, mid)[-1] == self.total
                else (mid + 1, high)
            )
        return low

    def cuts(self, n_shards: int) -> list[int]:
        """Return the start offset of each shard after the first, as balanced as the minimum capacity allows."""
        capacity = self.smallest_capacity(n_shards)
        reverse_ends = _KeyHistogram(self.ranges[::-1]).greedy_ends(n_shards, capacity)
        boundaries, start = [], 0
        for n_remaining in range(n_shards, 1, -1):
            target = start + (self.total - start) // n_remaining
            nearest = min(self.around(target), key=lambda offset: abs(offset - target))
            lower_bound = max(
                self.total - reverse_ends[n_remaining - 1], self.fill(start, 0)
            )
            start = min(max(nearest, lower_bound), self.fill(start, capacity))
            boundaries.append(start)
        return boundaries


def _find_shard_boundaries(
    df: DataFrame, n_shards: int, fan_out_bits: int
) -> tuple[list[int], int]:
    """Return the start key of each non-empty shard after the first, and the total row count."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    ranges = _summarize_ranges(df, lit(fan_out_bits))
    n_rows = sum(key_range.rows for key_range in ranges)
    while True:
        histogram = _KeyHistogram(sorted(ranges))
        boundaries = [
            offset for offset in histogram.cuts(n_shards) if offset < histogram.total
        ]
        if all(
            histogram.edges[histogram.index_at(offset)] == offset
            for offset in boundaries
        ):
            return [
                histogram.ranges[histogram.index_at(offset)].first_key
                for offset in boundaries
            ], n_rows

        margin = _MARGIN_ROWS * histogram.total // n_rows
        windows = (
            slice(
                histogram.index_at(max(offset - margin, 0)),
                histogram.index_at(offset + margin) + 1,
            )
            for offset in boundaries
        )
        to_refine = {
            key_range
            for window in windows
            for key_range in histogram.ranges[window]
            if not key_range.atomic
        }
        ranges = [
            key_range for key_range in ranges if key_range not in to_refine
        ] + _summarize_ranges(df, _refine_prefix_bits(to_refine, fan_out_bits))


def _refine_prefix_bits(ranges: set[_KeyRange], fan_out_bits: int) -> Column:
    """Return the longer prefix length used to subdivide ``ranges``, or null for rows outside them."""
    prefixes: dict[int, list[str]] = {}
    for key_range in sorted(ranges):
        prefixes.setdefault(key_range.bits, []).append(
            f"{key_range.first_key >> 64 - key_range.bits}L"
        )
    cases = (
        f"WHEN shiftright(group_key, {64 - bits}) IN ({', '.join(values)}) THEN {min(bits + fan_out_bits, 64)}"
        for bits, values in prefixes.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def _summarize_ranges(df: DataFrame, prefix_bits: Column) -> list[_KeyRange]:
    stats_df = (
        df.withColumn("bits", prefix_bits)
        .filter(col("bits").isNotNull())
        .groupBy("bits", expr("shiftright(group_key, 64 - bits)"))
        .agg(
            F.min("group_key").alias("first_key"),
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            (F.min("group_key") == F.max("group_key")).alias("atomic"),
        )
    )
    return [_KeyRange(*row) for row in stats_df.select(*_KeyRange._fields).collect()]


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to ``key`` using binary search."""
    values = expr(
        f"cast(array({', '.join(f'{value}L' for value in sorted_values)}) AS array<long>)"
    )
    strides = lit(
        [1 << power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(get(values, count + stride - 1) <= key, count + stride).otherwise(
            count
        )

    return aggregate(strides, lit(0), advance)
