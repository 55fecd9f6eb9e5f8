"""Seller comparison metrics aggregated across searches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    octet_length,
    percentile_approx,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from offerlens.functions.links import SEARCH_URL, is_listing_link
from offerlens.functions.numbers import is_finite
from offerlens.functions.prices import is_priced
from offerlens.functions.times import week_start
from offerlens.operators.deals import SELLER_KEY_COLUMNS, priced, seller_deals
from offerlens.operators.history import distinct_offers
from offerlens.operators.markets import MAX_RATING
from offerlens.operators.pairs import self_join_within_groups
from offerlens.operators.quantiles import price_distribution
from offerlens.operators.skew import join_summary, with_descending_rank
from offerlens.workspace import persisted, materialize

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Relative rank error is at most 1 / 2000; distinct count error is about 0.8% with 2 ** 14 HLL registers.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14

_PASSES_PER_STAGE = 5
_ROW_OVERHEAD_BYTES = 64


def _filter_priced_with_seller(offers: DataFrame) -> DataFrame:
    return priced(offers).filter(col("platform").isNotNull())


def _filter_multi_seller_searches(seller_prices: DataFrame) -> DataFrame:
    """Add a ``sellers`` count and keep searches with at least two. Expects one row per search and seller."""
    with_counts = seller_prices.withColumn(
        "sellers", count("*").over(Window.partitionBy("search_query"))
    )
    return with_counts.filter(col("sellers") > 1)


def _competing_seller_prices(offers: DataFrame) -> DataFrame:
    return _filter_multi_seller_searches(
        _filter_priced_with_seller(offers)
        .groupBy(*SELLER_KEY_COLUMNS)
        .agg(F.min("price").alias("price"))
    )


def _cube_level(first_label: str, second_label: str) -> Column:
    """Return an aggregate expression that labels each row's grouping level in a two-column cube."""
    return lit(["both", first_label, second_label, "total"])[
        grouping_id().cast("int")
    ].alias("grouped_by")


def leaderboard(offers: DataFrame) -> DataFrame:
    """Rank sellers by how often they have the lowest price in searches with multiple sellers."""
    search_window = Window.partitionBy("search_query")
    is_lowest = col("price") == col("lowest")
    seller_stats = (
        _competing_seller_prices(offers)
        .withColumn("lowest", F.min("price").over(search_window))
        .withColumn("winners", count_if(is_lowest).over(search_window))
        .groupBy("platform")
        .agg(
            count("*").alias("searches"),
            count_if(is_lowest).alias("wins"),
            count_if(is_lowest & (col("winners") == 1)).alias("sole_wins"),
            (count_if(is_lowest) / count("*")).alias("win_rate"),
            avg(col("price") / col("lowest")).alias("mean_price_ratio"),
        )
    )
    return with_descending_rank(
        materialize(seller_stats, "standings"), "wins", "win_rank"
    )


def head_to_head(offers: DataFrame) -> DataFrame:
    """Compare seller pairs over shared searches: how often each is cheaper and their geometric mean price ratio."""
    prices = materialize(_competing_seller_prices(offers), "contested-prices")
    seller_pairs = self_join_within_groups(
        prices, "search_query", "sellers", ["platform", "price"]
    )
    price_a = col("a.price")
    price_b = col("b.price")
    return seller_pairs.groupBy(
        col("a.platform").alias("platform_a"), col("b.platform").alias("platform_b")
    ).agg(
        count("*").alias("shared_searches"),
        count_if(price_a < price_b).alias("a_cheaper"),
        count_if(price_a > price_b).alias("b_cheaper"),
        count_if(price_a == price_b).alias("ties"),
        exp(avg(log(price_a) - log(price_b))).alias("price_ratio"),
    )


def recommendation_mix(offers: DataFrame) -> DataFrame:
    """Aggregate deal count, mean score and savings by seller and recommendation, with subtotals and a grand total."""
    return (
        seller_deals(offers)
        .cube("platform", "recommendation")
        .agg(
            _cube_level("platform", "recommendation"),
            count("*").alias("deals"),
            avg("deal_score").alias("mean_score"),
            F.sum("savings").alias("total_savings"),
        )
        .select(
            "grouped_by",
            "platform",
            "recommendation",
            "deals",
            "mean_score",
            "total_savings",
        )
    )


def price_levels(
    offers: DataFrame, num_iterations: int = 20, max_broadcast_bytes: int = 64 * 2**20
) -> DataFrame:
    """Estimate each seller's price level, controlling for product mix: 1.05 means 5% above the typical price.

    The log of a seller's median price for a search is modelled as a search effect plus a seller effect.
    The two fixed effects are fitted alternately, each as the mean residual after subtracting the other.
    """
    if num_iterations < 1:
        raise ValueError("Fitting takes at least one pass.")
    medians = price_distribution(
        distinct_offers(
            _filter_priced_with_seller(offers), *SELLER_KEY_COLUMNS, "price"
        ),
        SELLER_KEY_COLUMNS,
    )
    log_prices = materialize(
        _filter_multi_seller_searches(medians).select(
            *SELLER_KEY_COLUMNS, log("median_price").alias("log_price")
        ),
        "median-prices",
    )
    effects = log_prices.select("platform", lit(0.0).alias("effect")).distinct()
    (effect_bytes,) = effects.agg(
        zeroifnull(F.sum(octet_length("platform") + _ROW_OVERHEAD_BYTES))
    ).first()

    search_effect = avg(col("log_price") - col("effect")).over(
        Window.partitionBy("search_query")
    )
    premium = (col("log_price") - search_effect).alias("premium")
    seller_aggs = [count("*").alias("searches"), avg("premium").alias("effect")]

    # If the effects are small enough to broadcast, the log prices need no further shuffle in any iteration.
    partitioned = log_prices.repartition(
        max(1, len(log_prices.inputFiles())), "search_query"
    )
    with persisted(partitioned.sortWithinPartitions("search_query")) as cached_prices:
        for iteration in range(1, num_iterations + 1):
            current_effects = (
                broadcast(effects) if effect_bytes <= max_broadcast_bytes else effects
            )
            premiums = join_summary(
                cached_prices, current_effects, ["platform"]
            ).select("platform", premium)
            effects = premiums.groupBy("platform").agg(*seller_aggs)
            if iteration % _PASSES_PER_STAGE == 0 or iteration == num_iterations:
                effects = materialize(effects, "seller-effects")
    return effects.select("platform", "searches", exp("effect").alias("price_level"))


def price_quantiles(offers: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per seller and overall, using mergeable sketches."""
    return (
        priced(offers)
        .rollup("platform")
        .agg(
            when(grouping("platform") == 1, "all").otherwise("platform").alias("scope"),
            count("*").alias("offer_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            percentile_approx(
                "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            "scope",
            "platform",
            "offer_count",
            "min_price",
            "max_price",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def distinct_listings(offers: DataFrame) -> DataFrame:
    """Estimate distinct listing and search counts per seller and week, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    # Hash the inputs because sketches skip empty strings, and an empty search must still be counted.
    sketch_inputs = {
        "listings": when(is_listing_link(), xxhash64("link")),
        "searches": xxhash64("search_query"),
    }
    return (
        offers.groupBy("platform", week_start("fetched_at").alias("week_start"))
        .agg(
            count("*").alias("offer_count"),
            *(
                hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .cube("platform", "week_start")
        .agg(
            _cube_level("platform", "week"),
            F.sum("offer_count").alias("offer_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .select("grouped_by", "platform", "week_start", "offer_count", *sketch_inputs)
    )


def quality_report(offers: DataFrame, search_url: str = SEARCH_URL) -> DataFrame:
    """Count the stored rows with each type of data quality issue, per seller."""
    price, rating = col("price"), col("rating")
    issue_checks = {
        "null_prices": price.isNull(),
        "nonfinite_prices": ~is_finite(price),
        "nonpositive_prices": is_finite(price) & (price <= 0),
        "no_title": coalesce("product_name", lit("")) == "",
        "unrated": zeroifnull(rating) == 0,
        "bad_ratings": ~rating.between(0, MAX_RATING),
        "no_link": ~is_listing_link(),
        "fallback_links": col("link").startswith(search_url),
        "bad_dates": ~col("offer_date").eqNullSafe(to_date("fetched_at")),
    }
    checks = {**issue_checks, "usable": is_priced()}
    per_offer = offers.groupBy(
        "platform",
        "response_id",
        "pos",
        *(condition.alias(name) for name, condition in checks.items()),
    )

    def count_flagged_rows(flag_col: str) -> Column:
        return F.sum(when(col(flag_col), col("count")).otherwise(0))

    return (
        per_offer.count()
        .groupBy("platform")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("surplus_copies"),
            *(count_flagged_rows(name).alias(name) for name in issue_checks),
            (count_flagged_rows("usable") / F.sum("count")).alias("usable_share"),
        )
    )
