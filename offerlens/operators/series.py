"""Daily price series of tracked products: upserts, trends, sale detection and purchase timing.

Every operator first aggregates to one row per series and day, so the size of a series' window partition
is bounded by the number of calendar days, regardless of how often the product was crawled.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    lag,
    last,
    lead,
    lit,
    log,
    max_by,
    posexplode,
    row_number,
    sequence,
    stddev_samp,
    struct,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from offerlens.functions.prices import (
    is_priced,
    valid_base_price_or_null,
    valid_price_or_null,
)
from offerlens.functions.scoring import deal_score, recommendation
from offerlens.functions.times import week_start

SERIES = ("product_name", "platform")
DAY = (*SERIES, "price_date")


def lowest_daily_prices(
    daily_prices: DataFrame, series_keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the lowest valid ``price`` per series and ``price_date``, omitting days without one."""
    return (
        daily_prices.filter(is_priced())
        .groupBy(*series_keys, "price_date")
        .agg(F.min("price").alias("price"))
    )


def date_window(series_keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy(*series_keys).orderBy(unix_date("price_date"))


def _previous_day_price(series_keys: Sequence[str] = SERIES) -> Column:
    window = date_window(series_keys)
    return when(
        datediff("price_date", lag("price_date").over(window)) == 1,
        lag("price").over(window),
    )


def merge_price_series(
    daily_prices: DataFrame, incoming_series: DataFrame
) -> DataFrame:
    """Upsert incoming series into the daily history, returning one row per series and day with its ``change_type``.

    Conflicting updates resolve to the highest ``series_id``, then to its last entry. Inserted rows inherit
    the last known category and base price of their series.
    """
    existing = daily_prices.groupBy(*DAY).agg(
        lit(True).alias("was_stored"),
        F.min(valid_price_or_null()).alias("old_price"),
        F.min("category").alias("category"),
        F.min(valid_base_price_or_null()).alias("base_price"),
        bool_or("in_stock").alias("in_stock"),
    )
    updates = (
        incoming_series.select(
            "series_id", *SERIES, posexplode("entries").alias("entry_pos", "entry")
        )
        .filter(col("entry.price_date").isNotNull() & is_priced("entry.price"))
        .groupBy(*SERIES, "entry.price_date")
        .agg(
            F.max(
                struct("series_id", "entry_pos", "entry.price", "entry.in_stock")
            ).alias("update")
        )
    )
    change_type = (
        when(col("update").isNull(), "kept")
        .when(col("was_stored").isNull(), "inserted")
        .when(col("update.price") == col("old_price"), "confirmed")
        .otherwise("updated")
    )

    def forward_fill_inserts(column: str) -> Column:
        last_known = last(column, ignorenulls=True).over(date_window())
        return when(col("was_stored"), col(column)).otherwise(last_known).alias(column)

    return existing.join(updates, list(DAY), "full").select(
        *DAY,
        coalesce("update.price", "old_price").alias("price"),
        "old_price",
        "update.series_id",
        change_type.alias("change_type"),
        forward_fill_inserts("category"),
        forward_fill_inserts("base_price"),
        coalesce("update.in_stock", "in_stock").alias("in_stock"),
    )


def fill_price_gaps(daily_prices: DataFrame) -> DataFrame:
    """Forward-fill prices for missing days between each series' first and last priced dates."""
    fill_end_date = coalesce(
        date_sub(lead("price_date").over(date_window()), 1), "price_date"
    )
    return (
        lowest_daily_prices(daily_prices)
        .withColumn("last_day", fill_end_date)
        .withColumnRenamed("price_date", "observed_date")
        .select(
            *SERIES,
            explode(sequence("observed_date", "last_day")).alias("price_date"),
            "price",
            "observed_date",
        )
        .withColumn("age_days", datediff("price_date", "observed_date"))
        .withColumn("is_filled", col("age_days") > 0)
    )


def rolling_price_stats(daily_prices: DataFrame) -> DataFrame:
    """Return daily prices with rolling 7- and 30-day means, the 30-day range and a flag for new 30-day lows."""
    window_7d = date_window().rangeBetween(-6, 0)
    window_30d = date_window().rangeBetween(-29, 0)
    previous_low = F.min("price").over(date_window().rangeBetween(-29, -1))
    return lowest_daily_prices(daily_prices).withColumns(
        {
            "mean_7d": avg("price").over(window_7d),
            "mean_30d": avg("price").over(window_30d),
            "low_30d": F.min("price").over(window_30d),
            "high_30d": F.max("price").over(window_30d),
            "days_30d": count("*").over(window_30d),
            "is_new_low": coalesce(col("price") < previous_low, lit(False)),
        }
    )


def buy_timing(
    daily_prices: DataFrame, as_of: dt.date, lookback_days: int = 90
) -> DataFrame:
    """Score each series' latest price against its price range in the ``lookback_days`` before ``as_of``."""
    in_lookback = col("price_date").between(
        as_of - dt.timedelta(lookback_days), as_of - dt.timedelta(1)
    )
    return (
        lowest_daily_prices(daily_prices.filter(in_lookback))
        .withColumn(
            "latest", max_by("price", "price_date").over(Window.partitionBy(*SERIES))
        )
        .groupBy(*SERIES)
        .agg(
            F.max("price_date").alias("price_date"),
            F.max("latest").alias("price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            count("*").alias("priced_days"),
            count_if(col("price") < col("latest")).alias("cheaper_days"),
        )
        .withColumn("deal_score", deal_score("price", "low_price", "high_price"))
        .withColumn("recommendation", recommendation("deal_score"))
    )


def backtest_buy_timing(
    daily_prices: DataFrame, lookback_days: int = 90, wait_days: int = 14
) -> DataFrame:
    """Count how often a lower price appeared within ``wait_days``, per platform and historical recommendation.

    Days whose waiting period extends past the table's last date are excluded, as their outcome is unknown.
    """
    lookback_window = date_window().rangeBetween(1 - lookback_days, 0)
    last_date = daily_prices.agg(F.max("price_date")).scalar()
    cases = (
        lowest_daily_prices(daily_prices)
        .withColumns(
            {
                "low": F.min("price").over(lookback_window),
                "high": F.max("price").over(lookback_window),
                "later": F.min("price").over(date_window().rangeBetween(1, wait_days)),
            }
        )
        .filter(
            col("later").isNotNull() & (date_add("price_date", wait_days) <= last_date)
        )
        .withColumn("deal_score", deal_score("price", "low", "high"))
    )
    return cases.groupBy(
        "platform", recommendation("deal_score").alias("recommendation")
    ).agg(
        count("*").alias("cases"),
        count_if(col("later") < col("price")).alias("cheaper_later"),
        avg(col("later") / col("price")).alias("mean_later_ratio"),
    )


def weekday_prices(daily_prices: DataFrame) -> DataFrame:
    """Compute relative price levels per platform and ``weekday`` (1 = Monday).

    Only weeks in which a series has all seven prices are included, so every weekday covers the same products.
    ``price_level`` is the geometric mean ratio of the daily price to that week's geometric mean price;
    ``lowest_share`` is the share of weeks in which no other day was cheaper.
    """
    week_window = Window.partitionBy(*SERIES, "week")
    log_price = log("price")
    return (
        lowest_daily_prices(daily_prices)
        .withColumn("week", week_start("price_date"))
        .withColumns(
            {
                "days": count("*").over(week_window),
                "premium": log_price - avg(log_price).over(week_window),
                "is_lowest": col("price") == F.min("price").over(week_window),
            }
        )
        .filter(col("days") == 7)
        .groupBy("platform", (weekday("price_date") + 1).alias("weekday"))
        .agg(
            count("*").alias("weeks"),
            exp(avg("premium")).alias("price_level"),
            (count_if("is_lowest") / count("*")).alias("lowest_share"),
        )
    )


def sale_events(daily_prices: DataFrame) -> DataFrame:
    """Find periods of consecutive days on which a series is priced at least 10% below its base price."""
    sale_days = (
        daily_prices.groupBy(*DAY)
        .agg(
            F.min(valid_price_or_null()).alias("price"),
            F.min(valid_base_price_or_null()).cast("double").alias("base_price"),
        )
        .filter(col("price") * 10 <= col("base_price") * 9)
    )
    lowest = F.min(struct("price", "price_date", "base_price"))
    return (
        sale_days.withColumn(
            "sale", unix_date("price_date") - row_number().over(date_window())
        )
        .groupBy(*SERIES, "sale")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            count("*").cast("int").alias("sale_days"),
            lowest["price"].alias("low_price"),
            lowest["price_date"].alias("low_date"),
            (lowest["price"] / lowest["base_price"]).alias("low_ratio"),
        )
        .drop("sale")
    )


def stockout_spells(daily_prices: DataFrame) -> DataFrame:
    """Find each series' out-of-stock periods and restock dates. Days with unknown stock status don't end a period."""
    daily_stock = (
        daily_prices.dropna(subset=["in_stock"])
        .groupBy(*DAY)
        .agg(bool_or("in_stock").alias("in_stock"))
    )
    date_desc_window = Window.partitionBy(*SERIES).orderBy(desc("price_date"))
    return (
        daily_stock.withColumn(
            "back_date",
            F.min(when(col("in_stock"), col("price_date"))).over(date_desc_window),
        )
        .filter(~col("in_stock"))
        .groupBy(*SERIES, "back_date")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            count("*").alias("out_days"),
        )
        .select(*SERIES, "start_date", "end_date", "out_days", "back_date")
        .withColumn("days_until_back", datediff("back_date", "start_date"))
    )


def cheapest_platform_daily(daily_prices: DataFrame) -> DataFrame:
    """Return the cheapest in-stock platform per product and day, with savings and a flag for platform changes."""
    product_day_window = Window.partitionBy("product_name", "price_date")
    price_rank_window = product_day_window.orderBy("price", "platform")
    previous_platform = lag("platform").over(date_window(["product_name"]))
    return (
        lowest_daily_prices(daily_prices.filter("in_stock"))
        .select(
            "product_name",
            "price_date",
            "platform",
            "price",
            lead("price").over(price_rank_window).alias("runner_up_price"),
            (F.max("price").over(product_day_window) - col("price")).alias("savings"),
            count("*").over(product_day_window).alias("platform_count"),
            row_number().over(price_rank_window).alias("place"),
        )
        .filter(col("place") == 1)
        .drop("place")
        .withColumn("lead_changed", col("platform") != previous_platform)
    )


def category_price_index(daily_prices: DataFrame) -> DataFrame:
    """Compute a chained daily price index per category, starting at 100.

    Each daily ratio is the geometric mean price ratio of the series priced on both that day and the
    previous day, so adding or removing products doesn't move the index.
    """
    series_keys = ("category", *SERIES)
    return (
        lowest_daily_prices(daily_prices, series_keys)
        .withColumn("change", log(col("price") / _previous_day_price(series_keys)))
        .groupBy("category", "price_date")
        .agg(
            count("*").alias("series_count"),
            count("change").alias("matched_count"),
            zeroifnull(avg("change")).alias("change"),
        )
        .withColumns(
            {
                "daily_ratio": exp("change"),
                "price_index": 100
                * exp(F.sum("change").over(date_window(["category"]))),
            }
        )
        .drop("change")
    )


def price_volatility(daily_prices: DataFrame) -> DataFrame:
    """Compute each series' price cut and rise counts, standard deviation of log changes, and maximum drawdown."""
    price = col("price")
    previous_price = col("before")
    max_drawdown = F.min(struct("of_peak", "price_date"))
    return (
        lowest_daily_prices(daily_prices)
        .withColumns(
            {
                "before": lag(price).over(date_window()),
                "of_peak": price / F.max(price).over(date_window()),
            }
        )
        .groupBy(*SERIES)
        .agg(
            count("*").alias("priced_days"),
            count_if(price < previous_price).alias("cuts"),
            count_if(price > previous_price).alias("rises"),
            stddev_samp(log(price / previous_price)).alias("volatility"),
            max_drawdown["of_peak"].alias("deepest_ratio"),
            max_drawdown["price_date"].alias("deepest_date"),
        )
    )


def price_cut_followers(daily_prices: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Measure how often and how quickly each platform follows another platform's price cut with its own."""
    cut_date = when(col("is_cut"), col("price_date"))
    next_cut_date = F.min(cut_date).over(date_window().rangeBetween(1, max_lag_days))
    prices = lowest_daily_prices(daily_prices).withColumn(
        "is_cut", col("price") < _previous_day_price()
    )
    price_cuts = prices.filter("is_cut").select(
        "product_name", "price_date", col("platform").alias("leader")
    )
    followers = prices.withColumn(
        "lag_days", datediff(next_cut_date, "price_date")
    ).withColumnRenamed("platform", "follower")
    return (
        price_cuts.join(followers, ["product_name", "price_date"])
        .filter(col("leader") != col("follower"))
        .groupBy("leader", "follower")
        .agg(
            count("*").alias("cuts"),
            count_if("is_cut").alias("same_day"),
            count("lag_days").alias("followed"),
            avg("lag_days").alias("mean_lag_days"),
        )
    )
