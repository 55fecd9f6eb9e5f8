"""Pairwise comparison within groups, using a self-join over tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

TILE_SIZE = 128

_PAIRS_PER_TASK = 50_000_000


def self_join_within_groups(
    df: DataFrame,
    group_column: str,
    size_column: str,
    member_columns: Sequence[str],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, for a downstream filter or aggregation.

    The first of ``member_columns`` identifies a row within its group and is smaller in ``a``. Each group is
    hashed into tiles of about ``tile_size`` rows, based on the group size in ``size_column``, and each tile
    pair gets its own join key. This distributes large groups across the cluster, and the row pairs are
    never shuffled: they exist only inside the task that consumes them. ``df`` is read twice.
    """
    id_column = member_columns[0]
    num_tiles = ceil(col(size_column) / tile_size).cast("int")
    tiled = (
        df.withColumn("tile", pmod(F.hash(id_column), num_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "first_tile": least("tile", "other_tile"),
                "second_tile": greatest("tile", "other_tile"),
            }
        )
    )
    join_keys = [group_column, "first_tile", "second_tile"]
    # Spark would size partitions by the join input, which is tiny compared with the pairs it produces.
    estimated_pairs = df.agg(zeroifnull(F.sum(size_column))).first()[0] // 2
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_pairs // _PAIRS_PER_TASK,
    )
    left, right = (
        tiled.select(*join_keys, "tile", *member_columns)
        .repartition(num_partitions, *join_keys)
        .alias(side)
        for side in "ab"
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col(f"a.{id_column}") < col(f"b.{id_column}"))
        .filter(
            (col("first_tile") == col("second_tile")) | (col("a.tile") != col("b.tile"))
        )
        .select(
            *(
                struct(*(f"{side}.{column}" for column in member_columns)).alias(side)
                for side in "ab"
            )
        )
    )
