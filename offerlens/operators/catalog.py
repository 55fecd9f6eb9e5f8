"""Prepare the product catalog and compare offers and daily prices against it."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
)

from offerlens.functions.numbers import is_finite
from offerlens.functions.prices import (
    band_side,
    clamp_to_band,
    is_priced,
    valid_base_price_or_null,
)
from offerlens.functions.text import query_key
from offerlens.operators.deals import priced
from offerlens.operators.history import distinct_offers, with_query_key
from offerlens.operators.series import DAY, SERIES, lowest_daily_prices
from offerlens.operators.skew import join_summary

MAX_TRACKED_PLATFORMS = 10_000


def _deduplicate_catalog(catalog: DataFrame, key: Column) -> DataFrame:
    return catalog.groupBy(key).agg(
        F.min("base_price").alias("base_price"), F.min("category").alias("category")
    )


def catalog_by_key(catalog: DataFrame) -> DataFrame:
    """Deduplicate products by ``query_key``, keeping the lowest valid base price and the category that sorts first."""
    cleaned_catalog = catalog.withColumn("base_price", valid_base_price_or_null())
    return _deduplicate_catalog(
        cleaned_catalog, query_key("product_name").alias("query_key")
    )


def flatten_price_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode the price series of catalog products into one row per entry, with category and base price.

    The platform comes from the series because the entry-level value is unreliable.
    """
    return (
        join_summary(
            series, _deduplicate_catalog(catalog, col("product_name")), ["product_name"]
        )
        .select("*", posexplode("entries").alias("entry_pos", "entry"))
        .filter(col("entry").isNotNull())
        .select(
            "series_id",
            "entry_pos",
            "product_name",
            "category",
            "platform",
            "entry.price_date",
            "entry.price",
            "base_price",
            "entry.in_stock",
        )
    )


def date_spine(as_of: dt.date, days: int) -> Column:
    """Return an array of the ``days`` dates before ``as_of``."""
    return sequence(lit(as_of - dt.timedelta(days)), lit(as_of - dt.timedelta(1)))


def build_catalog_grid(
    catalog: DataFrame,
    platforms: DataFrame,
    daily_prices: DataFrame,
    as_of: dt.date,
    days: int = 90,
) -> DataFrame:
    """Summarize observations for every product, tracked platform and date in the ``days`` before ``as_of``.

    The platform table is small and fixed, so the cross join is done by exploding a literal array. Dates are
    exploded after the last shuffle, so the full grid is never shuffled.
    """
    tracked_platforms = [
        row.platform for row in platforms.head(MAX_TRACKED_PLATFORMS + 1)
    ]
    if len(tracked_platforms) > MAX_TRACKED_PLATFORMS:
        raise ValueError(
            f"A grid is laid out for {MAX_TRACKED_PLATFORMS} tracked platforms at most."
        )
    observations = (
        daily_prices.filter(
            col("price_date").between(
                as_of - dt.timedelta(days), as_of - dt.timedelta(1)
            )
        )
        .groupBy(*DAY)
        .agg(
            struct(
                count("*").alias("observations"),
                bool_or(is_priced()).alias("has_price"),
            ).alias("seen")
        )
        .groupBy(*SERIES)
        .agg(
            map_from_entries(collect_list(struct("price_date", "seen"))).alias(
                "seen_on"
            )
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small until the dates are exploded.
    num_partitions = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        catalog.select("product_name")
        .distinct()
        .withColumn("platform", explode(lit(tracked_platforms).cast("array<string>")))
        .repartition(num_partitions, *SERIES)
        .join(observations, list(SERIES), "left")
        .withColumn("price_date", explode(date_spine(as_of, days)))
        .withColumn("seen", try_element_at("seen_on", "price_date"))
        .select(*DAY, "seen.*")
        .fillna({"observations": 0, "has_price": False})
    )


def find_untracked_demand(
    demand: DataFrame, catalog: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Return the keys in ``demand`` that have no valid daily price, with an ``in_catalog`` flag."""

    def get_query_keys(products: DataFrame) -> DataFrame:
        return (
            products.select("product_name")
            .distinct()
            .select(query_key("product_name").alias("query_key"))
        )

    return (
        demand.join(get_query_keys(priced(daily_prices)), "query_key", "left_anti")
        .join(
            get_query_keys(catalog).distinct().withColumn("in_catalog", lit(True)),
            "query_key",
            "left",
        )
        .fillna({"in_catalog": False})
    )


def clamp_prices(daily_prices: DataFrame) -> DataFrame:
    """Add ``clamped_price``, limited to the base price's plausible band, and ``capped_at``, the bound applied."""
    price = col("price")
    base_price = col("base_price")
    is_comparable = is_finite(price) & (base_price > 0)
    return daily_prices.withColumns(
        {
            "clamped_price": when(is_comparable, clamp_to_band(price, base_price)),
            "capped_at": when(is_comparable, band_side(price, base_price)),
        }
    )


def compare_offers_to_catalog(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count offers outside the plausible band and find the best price within it, per catalog product and seller."""
    base_prices = catalog_by_key(catalog).select("query_key", "base_price").dropna()
    matched_offers = join_summary(
        with_query_key(priced(offers)), base_prices, ["query_key"]
    )
    side = band_side(col("price"), col("base_price"))
    return (
        distinct_offers(matched_offers, "query_key", "platform", "base_price", "price")
        .groupBy("query_key", "platform", "base_price")
        .agg(
            count("*").alias("offer_count"),
            count_if(side == "low").alias("under_band"),
            count_if(side == "high").alias("over_band"),
            F.min(when(side == "none", col("price"))).alias("best_price"),
        )
        .withColumn("price_ratio", col("best_price") / col("base_price"))
    )


def join_latest_daily_prices(
    offers: DataFrame, daily_prices: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Join offers for tracked products and platforms to the latest daily price at most ``max_age_days`` old.

    Each tracked price is exploded over its effective date range, which turns the as-of join
    into an equi-join on the day.
    """
    join_keys = ["query_key", "platform"]
    tracked_prices = lowest_daily_prices(
        daily_prices.withColumn("query_key", query_key("product_name")), join_keys
    )
    tracked_series = (
        priced(daily_prices)
        .select(*SERIES)
        .distinct()
        .withColumn("query_key", query_key("product_name"))
    )
    next_date = lead("price_date").over(
        Window.partitionBy(*join_keys).orderBy("price_date")
    )
    effective_prices = tracked_prices.withColumn(
        "last_day", least(date_add("price_date", max_age_days), date_sub(next_date, 1))
    ).select(
        *join_keys,
        explode(sequence("price_date", "last_day")).alias("day"),
        col("price_date").alias("tracked_date"),
        col("price").alias("tracked_price"),
    )

    dated_offers = with_query_key(priced(offers)).withColumn(
        "day", to_date("fetched_at")
    )
    tracked_offers = join_summary(dated_offers, tracked_series, join_keys, "left_semi")
    unique_offers = distinct_offers(tracked_offers, *join_keys, "day", "price")
    return join_summary(
        unique_offers, effective_prices, [*join_keys, "day"], "left"
    ).select(
        "response_id",
        "pos",
        "platform",
        "price",
        "tracked_date",
        "tracked_price",
        (col("price") / col("tracked_price")).alias("price_ratio"),
    )
