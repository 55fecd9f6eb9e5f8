"""Per-search price analytics: summary statistics, outliers, savings and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    dense_rank,
    desc,
    floor,
    lag,
    struct,
    to_date,
    when,
)

from offerlens.functions.scoring import savings
from offerlens.operators.deals import SELLER_KEY_COLUMNS, priced
from offerlens.operators.history import FETCH_KEY_COLUMNS, distinct_offers
from offerlens.operators.hot_keys import split_hot_keys
from offerlens.operators.quantiles import price_at, price_distribution
from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    top_n_overall,
    top_n_per_key,
    min_before,
    time_block,
)
from offerlens.workspace import materialize

MAX_RATING = 5


def search_price_summary(offers: DataFrame) -> DataFrame:
    """Return each search's offer and seller counts, price range, mean, exact median and cheapest seller."""
    offers = priced(offers)
    seller_stats = offers.groupBy(*SELLER_KEY_COLUMNS).agg(
        F.min("price").alias("price"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    cheapest_seller = F.min(struct("price", col("platform").isNull(), "platform"))
    search_stats = seller_stats.groupBy("search_query").agg(
        count("platform").alias("platform_count"),
        cheapest_seller["platform"].alias("cheapest_platform"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return search_stats.join(
        price_distribution(offers, ["search_query"]), "search_query"
    ).select(
        "search_query",
        "offer_count",
        "platform_count",
        "min_price",
        "max_price",
        "mean_price",
        "median_price",
        "cheapest_platform",
        "first_seen",
        "last_seen",
    )


def top_savings(offers: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` searches whose latest fetch has the widest price range, with that fetch's cheapest offer."""
    offers = priced(offers)
    fetch_ranges = offers.groupBy(*FETCH_KEY_COLUMNS).agg(
        F.min("price").alias("price"), F.max("price").alias("max_price")
    )
    latest_fetches = top_n_per_key(
        fetch_ranges,
        ["search_query"],
        [desc("fetched_at"), desc("response_id")],
        1,
        "recency",
    )
    top_searches = top_n_overall(
        latest_fetches.withColumn("savings", savings("price", "max_price")),
        [desc("savings"), "search_query"],
        top_n,
        "savings_rank",
    )
    cheapest_offers = top_n_per_key(
        join_summary(offers, top_searches, [*FETCH_KEY_COLUMNS, "price"]),
        ["savings_rank"],
        ["pos"],
        1,
        "place",
    )
    offer_columns = ["search_query", "product_name", "platform", "link", "price"]
    return cheapest_offers.select(
        "savings_rank", *offer_columns, "max_price", "savings", "fetched_at"
    )


def outdated_best_deals(offers: DataFrame) -> DataFrame:
    """Return sellers' lowest prices that are absent from the search's latest fetch, as ``gone`` or ``dearer``."""
    negated_price = (-col("price")).alias("cheapness")
    fetch_key = struct("fetched_at", "response_id").alias("fetch")
    seller_stats = (
        priced(offers)
        .groupBy(*SELLER_KEY_COLUMNS)
        .agg(
            F.max(struct(negated_price, "fetched_at")).alias("best"),
            F.max(struct(fetch_key, negated_price)).alias("last"),
        )
        .withColumn(
            "latest_fetch", F.max("last.fetch").over(Window.partitionBy("search_query"))
        )
    )
    best_price = -col("best.cheapness")
    current_price = when(
        col("last.fetch") == col("latest_fetch"), -col("last.cheapness")
    )
    return seller_stats.select(
        *SELLER_KEY_COLUMNS,
        best_price.alias("best_price"),
        col("best.fetched_at").alias("best_seen_at"),
        current_price.alias("current_price"),
        when(current_price.isNull(), "gone")
        .when(current_price > best_price, "dearer")
        .alias("status"),
        datediff("latest_fetch.fetched_at", "best.fetched_at").alias("age_days"),
    ).dropna(subset=["status"])


def _with_search_prices(offers: DataFrame) -> DataFrame:
    """Add ``offer_count``, price range and median using window functions, for searches that fit in one task.

    Duplicate offers share a dense rank, so they are counted once.
    """
    search_window = Window.partitionBy("search_query")
    ranked = offers.withColumn(
        "cheaper",
        dense_rank().over(search_window.orderBy("price", "response_id", "pos")) - 1,
    )
    with_stats = ranked.withColumns(
        {
            "offer_count": F.max("cheaper").over(search_window).cast("bigint") + 1,
            "min_price": F.min("price").over(search_window),
            "max_price": F.max("price").over(search_window),
        }
    )
    median_index = (col("offer_count") - 1) / 2
    lower_median = price_at(floor(median_index)).over(search_window)
    upper_median = price_at(ceil(median_index)).over(search_window)
    return with_stats.withColumn("median_price", (lower_median + upper_median) / 2)


def _filter_median_outliers(offers: DataFrame, factor: float) -> DataFrame:
    price = col("price")
    median = col("median_price")
    flagged = offers.select(
        "response_id",
        "pos",
        "search_query",
        "product_name",
        "platform",
        "price",
        "median_price",
        col("offer_count").alias("search_offers"),
        (price / median).alias("price_ratio"),
        when(price < median / factor, "low")
        .when(price > median * factor, "high")
        .alias("side"),
        ((price == col("min_price")) | (price == col("max_price"))).alias("sets_range"),
    )
    return flagged.dropna(subset=["side"]).distinct()


def price_outliers(offers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return offers priced below ``1 / factor`` or above ``factor`` times their search's median.

    ``sets_range`` flags outliers that are the search's minimum or maximum price and therefore affect all its scores.
    """
    regular_offers, hot_offers = split_hot_keys(priced(offers), "search_query")
    hot_stats = price_distribution(
        distinct_offers(hot_offers, "search_query", "price"), ["search_query"]
    )
    hot_with_stats = join_summary(
        hot_offers, materialize(hot_stats, "hot-markets"), ["search_query"]
    )
    return _filter_median_outliers(
        _with_search_prices(regular_offers), factor
    ).unionByName(_filter_median_outliers(hot_with_stats, factor))


def drop_outliers(offers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Remove the offers flagged by ``price_outliers``."""
    return join_summary(
        offers, price_outliers(offers, factor), ["response_id", "pos"], "left_anti"
    )


def compute_pareto_frontier(offers: DataFrame) -> DataFrame:
    """Return each search's price and rating combinations that no other offer dominates."""
    rated_offers = priced(offers).filter(
        (col("rating") > 0) & (col("rating") <= MAX_RATING)
    )
    combinations = (
        distinct_offers(
            rated_offers, "search_query", "price", "rating", "platform", "reviews"
        )
        .groupBy("search_query", "price", "rating")
        .agg(
            count("*").alias("offer_count"),
            F.min("platform").alias("platform"),
            F.max("reviews").alias("max_reviews"),
        )
    )
    # In descending rating order, a combination is non-dominated if it is cheaper than all preceding rows.
    with_running_min = with_running_aggregates(
        top_n_per_key(combinations, ["search_query", "rating"], ["price"], 1, "place"),
        ["search_query"],
        [desc("rating")],
        -floor(col("rating") * 1000),
        to_beat=min_before("price"),
    )
    return with_running_min.filter(
        col("to_beat").isNull() | (col("price") < col("to_beat"))
    ).select(combinations.columns)


def daily_search_prices(offers: DataFrame) -> DataFrame:
    """Return each search's daily open, high, low, close and previous close, using the lowest price per fetch."""
    fetch_prices = (
        priced(offers).groupBy(*FETCH_KEY_COLUMNS).agg(F.min("price").alias("price"))
    )
    timestamped_price = struct("fetched_at", "response_id", "price")
    date_window = Window.partitionBy("search_query").orderBy("price_date")
    return (
        fetch_prices.groupBy("search_query", to_date("fetched_at").alias("price_date"))
        .agg(
            count("*").alias("fetches"),
            F.min(timestamped_price)["price"].alias("open_price"),
            F.max(timestamped_price)["price"].alias("close_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .withColumns(
            {
                "previous_date": lag("price_date").over(date_window),
                "previous_close": lag("close_price").over(date_window),
            }
        )
    )


def record_lows(offers: DataFrame) -> DataFrame:
    """Return the timestamps at which a search reached a new all-time low price, with the offer that set it.

    Each search's first timestamp is included, with a null ``previous_low``.
    """
    cheapest_offers = (
        priced(offers)
        .groupBy("search_query", "fetched_at")
        .agg(F.min(struct("price", "response_id", "pos", "platform")).alias("cheapest"))
        .select("search_query", "fetched_at", "cheapest.*")
    )
    timeline = with_running_aggregates(
        cheapest_offers,
        ["search_query"],
        ["fetched_at"],
        time_block("fetched_at"),
        previous_low=min_before("price"),
    )
    return timeline.filter(
        col("previous_low").isNull() | (col("price") < col("previous_low"))
    )
