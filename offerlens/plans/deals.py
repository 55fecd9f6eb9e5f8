"""Jobs that score offers and find the best deals. If ``store`` is set, they read its latest offer history."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.links import SEARCH_URL
from offerlens.operators import (
    deals,
    history,
    markets,
    products,
    replay,
    requests,
    seller_names,
)
from offerlens.operators.history import RETAINED_OFFERS
from offerlens.operators.membership import flag_matching_keys
from offerlens.operators.skew import join_summary, sort_rows
from offerlens.sources.store import Store
from offerlens.sources.tables import read_table, write_table
from offerlens.workspace import materialize

_VERDICT = ["deal_score", "recommendation", "savings"]


def _read_offers(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    if store is None:
        return read_table(spark, data_dir, "offers")
    return Store(spark, store, data_dir).history.read().drop("query_key")


def write_sorted_by_score(results: DataFrame, output: str | None) -> DataFrame:
    """Write results sorted by descending score. Reading the files in name order preserves the sort."""
    return write_table(
        sort_rows(results, deals.deal_sort_order()), output, "best-deals"
    )


def best_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str | None = None,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each seller's cheapest offers for every search, with price statistics, score and savings.

    Uses the full history, regardless of age. Skips the write if there are no priced offers.
    """
    offers = deals.priced(
        deals.filter_by_search(_read_offers(spark, data_dir, store), search)
    )
    results = deals.result_rows(deals.best_offers(offers))
    return results if offers.isEmpty() else write_sorted_by_score(results, output)


def refreshed_best_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    responses: str | None = None,
    store: str | None = None,
    output: str | None = None,
    limit: int = RETAINED_OFFERS,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Merge new responses into the store's history table, then write the best deals from the updated table.

    ``is_new`` flags offers added by this refresh. Skips writing results if there are no priced offers.
    """
    history_table = Store(spark, store, data_dir).history
    raw_responses = read_table(spark, data_dir, "search_responses", responses)
    refreshed = materialize(
        history.ingest_into_history(
            history_table.read(), raw_responses, limit, search_url
        ),
        "refreshed-histories",
    )
    if not refreshed.isEmpty():
        history_table.upsert(refreshed)

    offers = deals.priced(history_table.read())
    best_offers = deals.best_offers(
        flag_matching_keys(
            offers, refreshed.filter("is_new").select("response_id"), "is_new"
        )
    )
    results = deals.result_rows(best_offers, "response_id", "pos", "is_new")
    return results if offers.isEmpty() else write_sorted_by_score(results, output)


def best_deals_retained(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
    limit: int = RETAINED_OFFERS,
) -> DataFrame:
    """Write the best deals among the latest offers per query key. These are the deals shown to shoppers."""
    retained = history.retain_latest(
        history.with_query_key(_read_offers(spark, data_dir, store)), limit
    )
    results = deals.result_rows(
        deals.best_retained_offers(retained), "response_id", "pos"
    )
    return write_sorted_by_score(results, output).select(
        "response_id",
        "pos",
        "search_query",
        "platform",
        "price",
        "avg_price",
        "max_price",
        *_VERDICT,
    )


def comparable_best_deals(
    spark: SparkSession, data_dir: str, *, store: str | None = None, factor: float = 2.0
) -> DataFrame:
    """Score each seller's best price for the searched product, so a phone case can't be the best deal on a phone.

    Excludes accessories, other models, refurbished units and price outliers, and merges each seller's name
    variants and storefronts. ``product`` is the product that the search resolved to.
    """
    offers = deals.priced(_read_offers(spark, data_dir, store))
    name_mapping = seller_names.merge_platform_names(
        offers, read_table(spark, data_dir, "platforms")
    )
    comparable = products.filter_comparable_offers(
        offers, read_table(spark, data_dir, "product_catalog")
    )
    columns = [
        "response_id",
        "pos",
        "product_name",
        "search_query",
        "product",
        "platform",
        "price",
    ]
    comparable = materialize(
        seller_names.with_seller_names(comparable, name_mapping).select(columns),
        "like-offers",
    )
    best_prices = deals.best_prices(markets.drop_outliers(comparable, factor))
    return join_summary(
        best_prices,
        comparable.select("search_query", "product").distinct(),
        ["search_query"],
    )


def offer_count(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count priced offers per search to identify searches with too little data to analyze."""
    return deals.offer_counts(_read_offers(spark, data_dir, store))


def score_offers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return every priced offer with its seller and search statistics, rank, score, label and savings."""
    return deals.score_offers(_read_offers(spark, data_dir, store)).select(
        "response_id",
        "pos",
        "search_query",
        "platform",
        "price",
        "min_price",
        "max_price",
        "avg_price",
        "global_min",
        "global_max",
        "price_rank",
        *_VERDICT,
    )


def requested_best_deals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Score each seller's best price, restricted to valid searches in the request log."""
    searches = requests.filter_valid_searches(
        read_table(spark, data_dir, "search_requests")
    )
    return deals.best_prices(
        deals.filter_by_searches(_read_offers(spark, data_dir, store), searches)
    )


def replay_deal_scores(
    spark: SparkSession, data_dir: str, *, limit: int = RETAINED_OFFERS
) -> DataFrame:
    """Backfill the score of each fetch's cheapest offer as of its fetch time."""
    return replay.replay_deal_scores(read_table(spark, data_dir, "offers"), limit)
