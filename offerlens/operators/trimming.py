"""Compute each search's price range after iteratively removing outliers with Tukey's fences.

Nearly every search has few enough distinct prices to be trimmed as an array in a single row, with no
shuffle between passes. Larger searches are trimmed by the same rule using distributed passes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from offerlens.functions.expressions import materialize_column, let
from offerlens.operators.deals import priced
from offerlens.operators.history import distinct_offers
from offerlens.operators.quantiles import (
    MAX_STEPS_IN_ROW,
    price_at,
    price_ladder,
    price_steps,
    split_by_group_size,
)
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

_SEARCH_KEYS = ["search_query"]
_IQR_MULTIPLIER = 1.5


def robust_price_range(
    offers: DataFrame, max_passes: int = 10, max_steps: int = MAX_STEPS_IN_ROW
) -> DataFrame:
    """Return the price range per search after removing outliers by the 1.5 * IQR rule until convergence.

    ``rounds`` counts the passes that removed at least one price, up to ``max_passes``.
    """
    price_counts = price_steps(
        distinct_offers(priced(offers), "search_query", "price"), _SEARCH_KEYS
    )
    small_groups, large_groups = split_by_group_size(
        price_counts, _SEARCH_KEYS, max_steps
    )
    trimmed = _trim_in_arrays(small_groups, max_passes)
    return (
        trimmed
        if large_groups is None
        else trimmed.unionByName(_trim_distributed(large_groups, max_passes))
    )


def _quartiles(retained_price_at: Callable[[Column], Column], count: Column) -> Column:
    """Compute ``q1`` and ``q3`` of ``count`` prices using linear interpolation."""

    def quantile(fraction: float) -> Column:
        position = (count - 1) * fraction
        lower = retained_price_at(floor(position))
        upper = retained_price_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return struct(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))


def _within_iqr_bounds(price: Column, quartiles: Column) -> Column:
    margin = _IQR_MULTIPLIER * (quartiles["q3"] - quartiles["q1"])
    return price.between(quartiles["q1"] - margin, quartiles["q3"] + margin)


def _trim_in_arrays(price_counts: DataFrame, max_passes: int) -> DataFrame:
    def count_offers(entries: Column) -> Column:
        last = element_at(entries, -1)
        return last["cheaper"] + last["offers"] - entries[0]["cheaper"]

    def trim_once(state: Column, pass_index: Column) -> Column:
        retained = state["kept"]

        def retained_price_at(position: Column) -> Column:
            return let(
                retained[0]["cheaper"] + position,
                lambda rank: element_at(
                    F.filter(retained, lambda entry: entry["cheaper"] <= rank), -1
                )["price"],
            )

        def next_state(remaining: Column) -> Column:
            any_dropped = (size(remaining) < size(retained)).cast("int")
            return struct(
                remaining.alias("kept"), (state["rounds"] + any_dropped).alias("rounds")
            )

        inliers = let(
            _quartiles(retained_price_at, count_offers(retained)),
            lambda quartiles: F.filter(
                retained, lambda entry: _within_iqr_bounds(entry["price"], quartiles)
            ),
        )
        return when(state["rounds"] < pass_index, state).otherwise(
            let(inliers, next_state)
        )

    price_window = Window.partitionBy(*_SEARCH_KEYS).orderBy("price")
    distributions = (
        price_counts.withColumn(
            "cheaper", F.sum("offers").over(price_window) - col("offers")
        )
        .groupBy(*_SEARCH_KEYS)
        .agg(
            sort_array(collect_list(struct("price", "offers", "cheaper"))).alias(
                "ladder"
            )
        )
    )
    initial_state = struct(col("ladder").alias("kept"), lit(0).alias("rounds"))
    trimmed = aggregate(
        lit(list(range(max_passes))).cast("array<int>"), initial_state, trim_once
    )
    return distributions.withColumn("trimmed", materialize_column(trimmed)).select(
        *_SEARCH_KEYS,
        count_offers(col("ladder")).alias("offer_count"),
        count_offers(col("trimmed.kept")).alias("kept_offers"),
        "trimmed.rounds",
        array_min("trimmed.kept.price").alias("low_price"),
        array_max("trimmed.kept.price").alias("high_price"),
    )


def _trim_distributed(price_counts: DataFrame, max_passes: int) -> DataFrame:
    def summarize_ranges(retained: DataFrame, rounds: Column) -> DataFrame:
        summary = retained.groupBy(*_SEARCH_KEYS).agg(
            F.max("total").alias("offer_count"),
            F.sum("offers").alias("kept_offers"),
            rounds.alias("rounds"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min("cheaper").alias("dropped_below"),
        )
        return materialize(summary, "trimmed-ranges")

    distribution = materialize(price_ladder(price_counts, _SEARCH_KEYS), "price-ladder")
    ranges = summarize_ranges(distribution, lit(0))
    for pass_index in range(max_passes):
        retained = join_summary(distribution, ranges, _SEARCH_KEYS).filter(
            col("price").between(col("low_price"), col("high_price"))
        )
        quartiles = retained.groupBy(*_SEARCH_KEYS, "kept_offers").agg(
            _quartiles(
                lambda position: price_at(col("dropped_below") + position),
                col("kept_offers"),
            ).alias("quartiles")
        )
        inliers = join_summary(
            retained, quartiles.drop("kept_offers"), _SEARCH_KEYS
        ).filter(_within_iqr_bounds(col("price"), col("quartiles")))
        ranges = summarize_ranges(
            inliers,
            F.max("rounds") + (F.sum("offers") < F.max("kept_offers")).cast("int"),
        )
        if ranges.filter(col("rounds") > pass_index).isEmpty():
            break
    return ranges.drop("dropped_below")
