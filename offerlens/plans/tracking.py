"""Jobs on the daily prices of tracked products."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import catalog, series
from offerlens.operators.series import DAY
from offerlens.sources.store import Store
from offerlens.sources.tables import read_table
from offerlens.workspace import materialize

DEFAULT_AS_OF = dt.date(2024, 4, 1)


def merge_price_series(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: str | None = None,
    store: str | None = None
) -> DataFrame:
    """Merge incoming price series into the store's daily prices and return each row with its change type."""
    table = Store(spark, store, data_dir).daily_prices
    updates = read_table(spark, data_dir, "price_series", deliveries)
    merged = materialize(
        series.merge_price_series(table.read(), updates), "merged-prices"
    )
    table.replace(merged)
    return merged.select(*DAY, "price", "old_price", "series_id", "change_type")


def catalog_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = 90
) -> DataFrame:
    """Build the grid of expected (product, platform, date) observations to identify missing data."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("product_catalog", "platforms", "daily_prices")
    )
    return catalog.build_catalog_grid(*tables, as_of, days)


def clamp_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp daily price outliers to a range around the product's base price."""
    clamped = catalog.clamp_prices(read_table(spark, data_dir, "daily_prices"))
    return clamped.select(*DAY, "price", "base_price", "clamped_price", "capped_at")


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing daily prices for each tracked product."""
    return series.fill_price_gaps(read_table(spark, data_dir, "daily_prices"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the rolling 30-day range of each price series, for charts."""
    return series.rolling_price_stats(read_table(spark, data_dir, "daily_prices"))


def buy_timing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = 90
) -> DataFrame:
    """Recommend whether to buy now, based on the latest price relative to its recent range."""
    return series.buy_timing(read_table(spark, data_dir, "daily_prices"), as_of, days)


def backtest_buy_timing(
    spark: SparkSession, data_dir: str, *, days: int = 90, wait_days: int = 14
) -> DataFrame:
    """Backtest buy recommendations by counting how often waiting would have yielded a lower price."""
    return series.backtest_buy_timing(
        read_table(spark, data_dir, "daily_prices"), days, wait_days
    )


def weekday_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's price levels by day of the week."""
    return series.weekday_prices(read_table(spark, data_dir, "daily_prices"))


def sale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales: consecutive days priced at least 10% below the base price."""
    return series.sale_events(read_table(spark, data_dir, "daily_prices"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-stock periods and restock dates for each product and platform."""
    return series.stockout_spells(read_table(spark, data_dir, "daily_prices"))


def cheapest_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest in-stock platform per product and day, and flag when it changes."""
    return series.cheapest_platform_daily(read_table(spark, data_dir, "daily_prices"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chained daily price index for each category."""
    return series.category_price_index(read_table(spark, data_dir, "daily_prices"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of changes in each price series."""
    return series.price_volatility(read_table(spark, data_dir, "daily_prices"))


def price_cut_followers(
    spark: SparkSession, data_dir: str, *, within_days: int = 3
) -> DataFrame:
    """Find which platforms follow another platform's price cuts, and their average lag."""
    return series.price_cut_followers(
        read_table(spark, data_dir, "daily_prices"), within_days
    )
