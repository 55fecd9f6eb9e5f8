"""Deal analysis: price statistics per seller, scores within each search, and each seller's best offers.

Searches and sellers are matched exactly, and null sellers form their own group. Rows are not deduplicated,
so tied and duplicate offers are all returned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    when,
    zeroifnull,
)

from offerlens import schemas
from offerlens.functions import scoring
from offerlens.functions.links import NO_LINK, is_listing_link
from offerlens.functions.prices import is_priced
from offerlens.operators.hot_keys import split_hot_keys
from offerlens.operators.membership import keep_keys
from offerlens.operators.quantiles import mean_price, price_steps
from offerlens.operators.skew import (
    with_running_aggregates,
    join_summary,
    price_block,
    sum_before,
)
from offerlens.workspace import materialize

SELLER_KEY_COLUMNS = ("search_query", "platform")
RESULT_COLUMNS = schemas.column_names(schemas.RESULTS)


def priced(offers: DataFrame) -> DataFrame:
    """Filter to offers with a finite, positive price. Only these are used in statistics."""
    return offers.filter(is_priced())


def filter_by_search(offers: DataFrame, search_query: str | None) -> DataFrame:
    """Return offers that match ``search_query`` exactly, or all offers if it is empty or None."""
    return (
        offers.filter(col("search_query") == search_query) if search_query else offers
    )


def filter_by_searches(offers: DataFrame, searches: DataFrame) -> DataFrame:
    """Return offers whose ``search_query`` occurs in ``searches``."""
    return keep_keys(offers, searches.select("search_query"))


def offer_counts(offers: DataFrame) -> DataFrame:
    """Count rows and priced offers per search. A search with an ``offer_count`` of 0 can't be analyzed."""
    return offers.groupBy("search_query").agg(
        count("*").alias("row_count"), count_if(is_priced()).alias("offer_count")
    )


def _with_search_range(sellers: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    search_window = Window.partitionBy(*search_keys)
    return sellers.withColumns(
        {
            "avg_price": F.round("avg_price"),
            "global_min": F.min("min_price").over(search_window),
            "global_max": F.max("max_price").over(search_window),
        }
    )


def _with_latest_offer_time(
    sellers: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    return sellers.withColumn(
        "newest_offer_at",
        F.max("newest_offer_at").over(Window.partitionBy(*search_keys)),
    )


def _seller_statistics() -> dict[str, Column]:
    return {
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "avg_price": avg("price"),
        "newest_offer_at": F.max("fetched_at"),
    }


def seller_prices(offers: DataFrame) -> DataFrame:
    """Compute ``min_price``, ``max_price`` and ``avg_price`` (rounded to whole rupees) per search and seller.

    ``global_min``, ``global_max`` and ``newest_offer_at`` are computed across all sellers in the search.
    """
    aggregations = [expr.alias(name) for name, expr in _seller_statistics().items()]
    seller_stats = priced(offers).groupBy(*SELLER_KEY_COLUMNS).agg(*aggregations)
    return _with_search_range(
        _with_latest_offer_time(seller_stats, ["search_query"]), ["search_query"]
    )


def with_scores(offers: DataFrame) -> DataFrame:
    """Add ``deal_score``, ``recommendation`` and ``savings`` from ``price`` and the search's price range."""
    return offers.withColumn(
        "deal_score", scoring.deal_score("price", "global_min", "global_max")
    ).withColumns(
        {
            "recommendation": scoring.recommendation("deal_score"),
            "savings": scoring.savings("price", "global_max"),
        }
    )


def seller_deals(offers: DataFrame) -> DataFrame:
    """Score the lowest ``price`` for each search and seller, returning one row per pair."""
    return with_scores(seller_prices(offers).withColumn("price", col("min_price")))


def _best_offers_windowed(offers: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Compute ``best_offers`` for priced offers using window functions. Each search must fit in one task."""
    seller_window = Window.partitionBy(*search_keys, "platform")
    statistics = {
        name: expr.over(seller_window) for name, expr in _seller_statistics().items()
    }
    cheapest_offers = offers.withColumns(statistics).filter(
        col("price") == col("min_price")
    )
    return with_scores(
        _with_search_range(
            _with_latest_offer_time(cheapest_offers, search_keys), search_keys
        )
    )


def best_offers(offers: DataFrame) -> DataFrame:
    """Return each seller's cheapest offers per search, with scores. Supports histories of any length.

    Hot searches use an aggregation and a join, so their offers are never shuffled into a single task. Their seller
    aggregates are materialized so that Spark knows their size and can broadcast them if they are small.
    """
    regular_offers, hot_offers = split_hot_keys(priced(offers), "search_query")
    best_hot_offers = join_summary(
        hot_offers,
        materialize(seller_deals(hot_offers), "hot-sellers"),
        [*SELLER_KEY_COLUMNS, "price"],
    )
    return _best_offers_windowed(regular_offers, ["search_query"]).unionByName(
        best_hot_offers
    )


def best_retained_offers(retained: DataFrame) -> DataFrame:
    """Compute ``best_offers`` for retention-limited histories, reusing their ``query_key`` partitioning."""
    return _best_offers_windowed(priced(retained), ["query_key", "search_query"])


def score_offers(offers: DataFrame) -> DataFrame:
    """Score every priced offer, adding its seller's statistics and its ``price_rank`` within that seller."""
    price_counts = price_steps(priced(offers), SELLER_KEY_COLUMNS)
    ranked = with_running_aggregates(
        price_counts,
        SELLER_KEY_COLUMNS,
        ["price"],
        price_block("price"),
        cheaper=sum_before("offers"),
    ).select(*SELLER_KEY_COLUMNS, "price", (col("cheaper") + 1).alias("price_rank"))
    seller_stats = price_counts.groupBy(*SELLER_KEY_COLUMNS).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_price().alias("avg_price"),
    )
    scored = with_scores(
        join_summary(
            ranked,
            _with_search_range(seller_stats, ["search_query"]),
            SELLER_KEY_COLUMNS,
        )
    )
    return join_summary(priced(offers), scored, [*SELLER_KEY_COLUMNS, "price"])


def best_prices(offers: DataFrame) -> DataFrame:
    """Return one row per search and seller with its lowest price, score and ``tied_offers`` count."""
    seller_stats = (
        price_steps(priced(offers), SELLER_KEY_COLUMNS)
        .groupBy(*SELLER_KEY_COLUMNS)
        .agg(
            F.min("price").alias("price"),
            min_by("offers", "price").alias("tied_offers"),
            F.max("price").alias("max_price"),
        )
    )
    search_window = Window.partitionBy("search_query")
    stats_with_range = seller_stats.withColumns(
        {
            "global_min": F.min("price").over(search_window),
            "global_max": F.max("max_price").over(search_window),
        }
    )
    return with_scores(stats_with_range).select(
        *SELLER_KEY_COLUMNS,
        "price",
        "tied_offers",
        "deal_score",
        "recommendation",
        "savings"
    )


def result_rows(deals: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, then the user-facing result columns with nulls replaced by defaults."""
    string_columns = [
        "product_name",
        "search_query",
        "platform",
        "thumbnail",
        "offer_date",
    ]
    filled_columns = {
        **{
            name: coalesce(col(name).cast("string"), lit("")) for name in string_columns
        },
        **{name: zeroifnull(name) for name in ("rating", "reviews")},
        "link": when(is_listing_link(), col("link")).otherwise(NO_LINK),
    }
    return deals.withColumns(filled_columns).select(*leading_columns, *RESULT_COLUMNS)


def deal_sort_order() -> list[Column]:
    """Return the display order for deals: highest score first, then lowest price, then search and seller."""
    return [desc("deal_score"), asc("price"), asc("search_query"), asc("platform")]
