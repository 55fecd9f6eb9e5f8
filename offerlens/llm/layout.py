"""Helpers for running totals and pairwise comparisons within a group, without processing it in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    zeroifnull,
)

from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize


def with_offsets(
    df: DataFrame,
    group_col: str,
    group_size: Column,
    length: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``offset``, the cumulative ``length`` of the preceding rows in each group.

    The first of ``order_cols`` must be a 64-bit hash. For a group of about ``group_size`` = n rows, the hash range
    is split into sqrt(n) buckets (``lane``), so one window covers a bucket's sqrt(n) rows and the other a group's
    sqrt(n) bucket totals. The offsets don't depend on the number of buckets. ``df`` is read twice.
    """
    preceding_frame = Window.unboundedPreceding, -1
    group_window = (
        Window.partitionBy(group_col).orderBy("lane").rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(group_col, "lane")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )

    bucketed_df = df.withColumn(
        "lane", floor(col(order_cols[0]) / 2.0**64 * sqrt(group_size))
    )
    totals_df = bucketed_df.groupBy(group_col, "lane").agg(F.sum(length).alias("total"))
    bucket_offsets_df = totals_df.select(
        group_col,
        "lane",
        zeroifnull(F.sum("total").over(group_window)).alias("lane_start"),
    )
    local_offsets_df = bucketed_df.withColumn(
        "offset", zeroifnull(F.sum(length).over(bucket_window))
    )
    return (
        join_summary(
            local_offsets_df,
            materialize(bucket_offsets_df, "lane_starts"),
            [group_col, "lane"],
        )
        .withColumn("offset", col("lane_start") + col("offset"))
        .drop("lane", "lane_start")
    )


def into_tiles(
    df: DataFrame, block: Column, end_block: Column, start_block: Column | int = 0
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with each block in [``start_block``, ``end_block``).

    The range must not be empty. Adds ``block``, plus ``low_block`` and ``high_block``, which together with the
    group key identify a tile. A tile contains the rows of at most two blocks, regardless of group size.
    """
    return (
        df.withColumn("block", block.cast("int"))
        .withColumn(
            "partner",
            explode(sequence(lit(start_block).cast("int"), end_block.cast("int") - 1)),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Column | None = None
) -> DataFrame:
    """Keep the first row per ``key``, sorted by ``order_by``. After a join on ``key`` this needs no shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(key if order_by is None else order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")
