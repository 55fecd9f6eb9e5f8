"""Jobs that analyze market prices per search and listing changes over time."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import catalog, listings, markets, tiers, trimming
from offerlens.sources.tables import read_table, write_table


def search_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each search: offer and seller counts, price range, mean and median price, and cheapest seller."""
    return markets.search_price_summary(read_table(spark, data_dir, "offers"))


def top_savings(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the top ``count`` searches by savings between the highest and lowest price in the latest fetch."""
    return markets.top_savings(read_table(spark, data_dir, "offers"), count)


def outdated_best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical lowest prices per search and seller that are no longer available in the latest fetch."""
    return markets.outdated_best_deals(read_table(spark, data_dir, "offers"))


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Flag price outliers, such as accessories, monthly installments and typos, by ratio to the search's median."""
    return markets.price_outliers(read_table(spark, data_dir, "offers"), factor)


def robust_price_range(
    spark: SparkSession, data_dir: str, *, max_passes: int = 10
) -> DataFrame:
    """Compute each search's price range after iteratively trimming outliers with the IQR rule."""
    return trimming.robust_price_range(
        read_table(spark, data_dir, "offers"), max_passes
    )


def value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto frontier of price and rating for each search."""
    return markets.compute_pareto_frontier(read_table(spark, data_dir, "offers"))


def daily_search_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low and close (OHLC) of each search's best price, for charts."""
    return markets.daily_search_prices(read_table(spark, data_dir, "offers"))


def price_tiers(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Split each category's offers into budget, middle and premium tiers."""
    offers = read_table(spark, data_dir, "offers")
    products = read_table(spark, data_dir, "product_catalog")
    return tiers.price_tiers(offers, products, iterations)


def offers_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's offers for a catalog product with its list price."""
    offers = read_table(spark, data_dir, "offers")
    products = read_table(spark, data_dir, "product_catalog")
    return catalog.compare_offers_to_catalog(offers, products)


def offers_against_daily_prices(
    spark: SparkSession, data_dir: str, *, max_age_days: int = 7
) -> DataFrame:
    """Compare each offer with the latest tracked price for its product and platform as of the fetch date."""
    offers = read_table(spark, data_dir, "offers")
    daily_prices = read_table(spark, data_dir, "daily_prices")
    return catalog.join_latest_daily_prices(offers, daily_prices, max_age_days)


def listing_price_periods(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each listing's history as periods of constant price (SCD Type 2)."""
    return write_table(
        listings.price_periods(read_table(spark, data_dir, "offers")),
        output,
        "price-periods",
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added, removed or repriced between consecutive fetches of a search."""
    return listings.listing_churn(read_table(spark, data_dir, "offers"))
