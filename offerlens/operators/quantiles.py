"""Exact order statistics of prices for groups of any size.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in the memory of one task.
These operators keep each group's prices in a distributed cumulative frequency table instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    price_block,
    sum_before,
    sum_per_key,
)
from offerlens.workspace import materialize

# Maximum number of distinct prices per group that iterative operators collect into a single row.
MAX_STEPS_IN_ROW = 20_000


def price_steps(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``offers`` at each distinct ``price`` in each group."""
    return offers.groupBy(*keys, "price").agg(count("*").alias("offers"))


def price_ladder(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the running count of ``cheaper`` offers and the group ``total`` to the output of ``price_steps``."""
    return with_running_aggregates(
        price_counts,
        keys,
        ["price"],
        price_block("price"),
        cheaper=sum_before("offers"),
        total=sum_per_key("offers"),
    )


def price_at(position: Column) -> Column:
    """Return an aggregate over ``price_ladder`` rows for the price at a 0-based ``position`` in ascending order."""
    return F.max(when(col("cheaper") <= position, col("price")))


def price_distribution(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the offer count and the min, max, mean and exact median price for each group of priced offers."""
    median_index = (col("total") - 1) / 2
    return (
        price_ladder(price_steps(offers, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("offers").alias("offer_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            mean_price().alias("mean_price"),
            ((price_at(floor(median_index)) + price_at(ceil(median_index))) / 2).alias(
                "median_price"
            ),
        )
    )


def mean_price() -> Column:
    """Return an aggregate over ``price_steps`` rows for the mean price, weighted by offer count."""
    return F.sum(col("price") * col("offers")) / F.sum("offers")


def split_by_group_size(
    price_counts: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``price_counts`` into groups of at most ``max_group_size`` rows and larger groups (``None`` if absent)."""
    price_counts = materialize(price_counts, "price-steps")
    large_groups = (
        price_counts.groupBy(*keys)
        .count()
        .filter(col("count") > max_group_size)
        .select(*keys)
    )
    if large_groups.isEmpty():
        return price_counts, None
    return join_summary(price_counts, large_groups, keys, "left_anti"), join_summary(
        price_counts, large_groups, keys, "left_semi"
    )
