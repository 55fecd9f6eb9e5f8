"""Jobs that analyze search demand and the cost of serving it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import catalog, requests, suggestions
from offerlens.sources.tables import read_table


def validate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each search query, flag it if it is too short, and derive its query key and display text."""
    return requests.deduplicate_requests(
        read_table(spark, data_dir, "search_requests")
    ).select("request_id", "search_query", "is_valid", "query_key", "display_query")


def trending_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = dt.date(2024, 4, 15),
    count: int = 100
) -> DataFrame:
    """Find the searches with the largest week-over-week increase in requests."""
    return requests.trending_searches(
        read_table(spark, data_dir, "search_requests"), as_of, count
    )


def approx_top_searches(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the searches with a large share of all requests, which are worth refreshing proactively."""
    return requests.top_searches(read_table(spark, data_dir, "search_requests"), share)


def suggest_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely corrections from known searches for queries that have no offers."""
    request_log = read_table(spark, data_dir, "search_requests")
    offers = read_table(spark, data_dir, "offers")
    return suggestions.suggest_searches(request_log, offers)


def untracked_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested searches without daily price tracking, to decide what to track next."""
    request_counts = requests.count_valid_requests(
        read_table(spark, data_dir, "search_requests")
    )
    products = read_table(spark, data_dir, "product_catalog")
    daily_prices = read_table(spark, data_dir, "daily_prices")
    return catalog.find_untracked_demand(request_counts, products, daily_prices)


def redundant_fetches(
    spark: SparkSession, data_dir: str, *, fresh_minutes: int = 60
) -> DataFrame:
    """Count the paid fetches per search made within ``fresh_minutes`` of an earlier usable response."""
    return requests.redundant_fetches(
        read_table(spark, data_dir, "search_responses"), fresh_minutes
    )
