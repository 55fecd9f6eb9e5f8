"""Assign budget, mid-range and premium price tiers per category using k-means on prices.

Clustering runs on distinct prices weighted by offer count. Categories with few enough distinct prices are
clustered in a single row using array functions; larger ones use one distributed aggregation per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from offerlens.functions.expressions import let
from offerlens.operators.catalog import catalog_by_key
from offerlens.operators.deals import priced
from offerlens.operators.history import distinct_offers, with_query_key
from offerlens.operators.quantiles import (
    MAX_STEPS_IN_ROW,
    mean_price,
    price_at,
    price_ladder,
    price_steps,
    split_by_group_size,
)
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

_CATEGORY = ["category"]
_TIERS = (1, 2, 3)


def price_tiers(
    offers: DataFrame,
    catalog: DataFrame,
    iterations: int = 20,
    max_steps: int = MAX_STEPS_IN_ROW,
) -> DataFrame:
    """Return the offer count and min, max and mean price per category and ``tier`` (1 is the cheapest)."""
    categories = catalog_by_key(catalog).select("query_key", "category").dropna()
    keyed_offers = with_query_key(
        distinct_offers(priced(offers), "search_query", "price")
    )
    distribution = price_ladder(
        price_steps(join_summary(keyed_offers, categories, ["query_key"]), _CATEGORY),
        _CATEGORY,
    )
    small_groups, large_groups = split_by_group_size(distribution, _CATEGORY, max_steps)

    # The last iteration only assigns tiers, so there is one fewer centroid update than iterations.
    tiers = _summarize_tiers(
        small_groups, _fit_centroids_in_arrays(small_groups, iterations - 1)
    )
    if large_groups is None:
        return tiers
    return tiers.unionByName(
        _summarize_tiers(
            large_groups, _fit_centroids_distributed(large_groups, iterations - 1)
        )
    )


def _initial_centroids() -> Column:
    """Build an aggregate over a cumulative price distribution that picks the middle price of each tertile."""
    midpoints = (
        floor(col("total") * (2 * tier - 1) / (2 * len(_TIERS))) for tier in _TIERS
    )
    return array(*map(price_at, midpoints)).alias("centres")


def _nearest_tier(price: Column, centroids: Column) -> Column:
    distances = [F.abs(price - centroids[tier - 1]) for tier in _TIERS]
    return array_position(array(*distances), least(*distances)).cast("int")


def _summarize_tiers(distribution: DataFrame, centroids: DataFrame) -> DataFrame:
    return (
        join_summary(distribution, centroids, _CATEGORY)
        .groupBy(*_CATEGORY, _nearest_tier(col("price"), col("centres")).alias("tier"))
        .agg(
            F.sum("offers").alias("offer_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            mean_price().alias("mean_price"),
        )
    )


def _fit_centroids_in_arrays(distribution: DataFrame, num_updates: int) -> DataFrame:
    def weighted_mean(price_counts: Column) -> Column:
        return try_divide(
            aggregate(
                price_counts,
                lit(0.0),
                lambda acc, entry: acc + entry["price"] * entry["offers"],
            ),
            aggregate(price_counts, lit(0.0), lambda acc, entry: acc + entry["offers"]),
        )

    def update_centroid(centroids: Column, tier: int) -> Column:
        members = F.filter(
            "steps", lambda entry: _nearest_tier(entry["price"], centroids) == tier
        )
        return coalesce(let(members, weighted_mean), centroids[tier - 1])

    final_centroids = aggregate(
        array_repeat(lit(0), num_updates),
        "centres",
        lambda acc, _: array(*(update_centroid(acc, t) for t in _TIERS)),
    )
    return (
        distribution.groupBy(*_CATEGORY)
        .agg(
            _initial_centroids(),
            sort_array(collect_list(struct("price", "offers"))).alias("steps"),
        )
        .select(*_CATEGORY, final_centroids.alias("centres"))
    )


def _fit_centroids_distributed(distribution: DataFrame, num_updates: int) -> DataFrame:
    def update_centroid(tier: int) -> Column:
        weight = when(col("tier") == tier, col("offers"))
        return coalesce(
            F.sum(col("price") * weight) / F.sum(weight), col("before")[tier - 1]
        )

    centroids = distribution.groupBy(*_CATEGORY).agg(_initial_centroids())
    for _ in range(num_updates):
        updated_centroids = (
            join_summary(
                distribution,
                centroids.select(*_CATEGORY, col("centres").alias("before")),
                _CATEGORY,
            )
            .withColumn("tier", _nearest_tier(col("price"), col("before")))
            .groupBy(*_CATEGORY, "before")
            .agg(array(*map(update_centroid, _TIERS)).alias("centres"))
        )
        centroids = materialize(updated_centroids, "tier-centres")
        if centroids.filter(col("centres") != col("before")).isEmpty():
            break
    return centroids.select(*_CATEGORY, "centres")
