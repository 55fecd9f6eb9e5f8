"""Joins, rankings and running aggregates that stay parallel under data skew.

A popular search can account for a third of all offers, and a plain window would sort them in one task.
Operators use plain windows only on rows that are aggregated to one per time slot or seller, capped
at a fixed count by retention, or restricted to keys that ``hot_keys`` has found to be small.
All other cases use this module.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from offerlens.functions.expressions import ColumnOrName, as_column
from offerlens.functions.times import time_bucket_index
from offerlens.workspace import materialize

_TIME_BLOCK_SECONDS = 600
_PRICE_BLOCK_WIDTH = 0.005
_COPIES_PER_RUN = 16


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary``, which has few rows per key, to the potentially skewed ``rows``.

    Null join keys match each other. The null-safe condition also forces a separate shuffle of ``summary``
    even if it was just aggregated by these keys, which adaptive query execution needs in order to split
    a skewed partition. Spark broadcasts ``summary`` instead if it is small enough.
    """
    aliases = {key: f"_summary_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    The limit is applied within each input partition first, so a hot key is never shuffled in full to one task.
    Spark applies this optimization automatically unless the limit exceeds ``windowGroupLimitThreshold``.
    """

    def apply_limit(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked.filter(col(rank_col) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = apply_limit(rows, *keys, spark_partition_id())
    return apply_limit(rows, *keys)


def top_n_overall(
    rows: DataFrame, order: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows overall by ``order``, numbered from 1 in ``rank_col``."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def sort_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], run_length: int = _COPIES_PER_RUN
) -> DataFrame:
    """Sort rows deterministically by ``order``, breaking ties with a row hash.

    A sort reads its input twice, first to sample it, so the rows are materialized eagerly. A plain sort would
    send all duplicates of a row to one task. Salting by row index in the staged files splits them into runs of
    ``run_length``, which can go to adjacent partitions. Negative zero is normalized to zero.
    """
    normalized_floats = {
        name: col(name) + 0
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    staged = materialize(rows.withColumns(normalized_floats), "unsorted")
    salted = staged.withColumn("_run", floor(col("_metadata.row_index") / run_length))
    return salted.orderBy(*order, xxhash64(*rows.columns), "_run").select(rows.columns)


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    run_id: Column | None = None,
) -> DataFrame:
    """Add zero-based row numbers per key, following the existing sort or file order within partitions.

    ``run_id`` identifies and orders runs of contiguous rows, and defaults to the partition ID. The window
    that computes the offsets sees only one row per key and run.
    """
    run_id = spark_partition_id() if run_id is None else run_id
    indexed = materialize(
        rows.select(
            "*", run_id.alias("_run"), monotonically_increasing_id().alias("_row")
        ),
        "numbered",
    )
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed.groupBy(*keys, "_run")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *keys,
            "_run",
            (zeroifnull(F.sum("_rows").over(preceding_runs)) - col("_first")).alias(
                "_shift"
            ),
        )
    )
    row_number = col("_row") + col("_shift")
    return join_summary(indexed, offsets, [*keys, "_run"]).select(
        *rows.columns, row_number.alias(row_number_col)
    )


def with_descending_rank(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, defined as 1 plus the number of rows with a higher ``value_col``.

    Only the distinct values are sorted in a single task. This suits low-cardinality columns such as scores
    (1001 possible values) and counts (at most sqrt(2n) distinct values if they sum to n).
    """
    preceding_values = Window.orderBy(desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        rows.groupBy(value_col)
        .count()
        .select(
            value_col,
            (zeroifnull(F.sum("count").over(preceding_values)) + 1).alias(rank_col),
        )
    )
    return join_summary(rows, ranks, [value_col])


def time_block(timestamp: ColumnOrName) -> Column:
    """Bucket timestamps into ten-minute blocks for ``with_running_aggregates`` ordered by time."""
    return time_bucket_index(timestamp, _TIME_BLOCK_SECONDS)


def price_block(price: ColumnOrName) -> Column:
    """Bucket positive prices into blocks 0.5% wide for ``with_running_aggregates`` ordered by price."""
    return floor(log(price) / _PRICE_BLOCK_WIDTH)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate specification for ``with_running_aggregates``.

    ``merge`` combines the aggregate of preceding blocks with the aggregate of preceding rows in the current
    block. If it is ``None``, the aggregate covers all rows with the same key.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    merge: Callable[[Column, Column], Column] | None


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the preceding rows with the same key, which is 0 for the first row."""
    return RunningAggregate(
        F.sum,
        as_column(value),
        lambda prefix_sum, local_sum: zeroifnull(prefix_sum) + zeroifnull(local_sum),
    )


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Define a minimum over the preceding rows with the same key, ignoring nulls."""
    return RunningAggregate(F.min, as_column(value), least)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Define a maximum over the preceding rows with the same key, ignoring nulls.

    For a struct whose leading fields are the ordering columns, this is the nearest preceding non-null value.
    """
    return RunningAggregate(F.max, as_column(value), greatest)


def sum_per_key(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over all rows with the same key."""
    return RunningAggregate(F.sum, as_column(value), None)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key without shuffling all of a key's rows to one partition.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in that order. This is a
    parallel prefix scan: aggregate each block independently, scan the block totals using only the first
    row of each block, then propagate each prefix to the rest of its block. A window partition holds either
    one block of a key or one row per block, and the input is read once.
    """
    block_window = Window.partitionBy(*keys, "_block")
    ordered_block_window = block_window.orderBy(*order)
    preceding_rows = ordered_block_window.rowsBetween(Window.unboundedPreceding, -1)
    # The first rows of a key's blocks share a window partition (null _lane); other rows stay partitioned by block.
    cross_block_window = Window.partitionBy(*keys, "_lane")
    preceding_blocks = cross_block_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    local_cols = {
        "_lane": when(F.row_number().over(ordered_block_window) > 1, col("_block"))
    }
    cross_block_cols, result_cols = {}, {}
    for name, spec in columns.items():
        total_col = f"_total_{name}"
        running_col = f"_own_{name}"
        local_cols[total_col] = spec.aggregate(spec.value).over(block_window)
        cross_block_agg = spec.aggregate(col(total_col)).over(
            preceding_blocks if spec.merge else cross_block_window
        )
        cross_block_cols[name] = when(col("_lane").isNull(), cross_block_agg)
        result_cols[name] = F.max(name).over(block_window)
        if spec.merge:
            local_cols[running_col] = spec.aggregate(spec.value).over(preceding_rows)
            result_cols[name] = spec.merge(result_cols[name], col(running_col))

    with_blocks = rows.withColumn("_block", block)
    return (
        with_blocks.withColumns(local_cols)
        .withColumns(cross_block_cols)
        .withColumns(result_cols)
        .drop("_block", *local_cols)
    )
