"""Scale-invariant features for forecasting daily prices.

Prices fluctuate around their list price, some products change price far more often than others, some
platforms discount at weekends, and some follow another's price changes a day or two later. Platform effects
are estimated from data before a cutoff; all other features use only the current and earlier days.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    last,
    least,
    lit,
    log,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from offerlens.functions.numbers import clip
from offerlens.functions.prices import is_priced, valid_base_price_or_null
from offerlens.operators.series import DAY, date_window
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

# Log-price difference thresholds for rounding noise, sales, and crawl errors such as a halved price.
_ROUNDING_TOLERANCE = 0.006
_SALE_STEP = 0.08
_SALE_LEVEL = -0.11
_PRICE_ERROR_THRESHOLD = 0.4

# A platform follows another if it matches at least this fraction of its price moves at a fixed lag.
_MIN_FOLLOW_RATE = 0.3
_MAX_LAG_DAYS = 3

# Prior for the fraction of days on which a series changes price, and the prior's weight in days.
_PRIOR_MOVE_RATE = 0.17
_MOVE_RATE_PRIOR_DAYS = 20


def get_daily_min_prices(daily_prices: DataFrame) -> DataFrame:
    """Return the minimum valid ``price`` per series and day, with that day's ``base_price`` if available."""
    grouped = daily_prices.filter(is_priced()).groupBy(*DAY)
    return grouped.agg(
        F.min("price").alias("price"),
        F.min(valid_base_price_or_null()).alias("base_price"),
    )


def with_signals(daily_prices: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add the ``signals`` array and ``announced`` (the expected log change) to ``get_daily_min_prices`` output."""
    moves = materialize(_with_moves(_with_levels(daily_prices), cutoff), "price-moves")
    product_day_window = Window.partitionBy("product_name", "price_date")
    enriched = (
        moves.join(_find_pending_moves(moves, cutoff), list(DAY), "left")
        .fillna({"pending": 0.0})
        .withColumns(
            {
                "premium": col("level") - avg("level").over(product_day_window),
                "move_rate": F.min("move_rate").over(product_day_window),
                "announced": col("pending")
                + col("weekend_effect")
                - col("weekend_discount"),
            }
        )
    )
    signals = array(
        clip(greatest("slip", lit(0.0)), 1.0),
        clip(least("slip", lit(0.0)), 1.0),
        "gap",
        "level",
        least(col("level") + _SALE_STEP, lit(0.0)),
        avg(clip(col("premium"), _SALE_STEP / 2)).over(date_window()),
        log("move_rate"),
        "pending",
        least("pending", lit(0.0)),
        "weekend_effect",
        "weekend_discount",
    )
    return enriched.select(*daily_prices.columns, "announced", signals.alias("signals"))


def _with_levels(daily_prices: DataFrame) -> DataFrame:
    """Add log-price deviations: ``gap`` from the running mean, ``level`` from list price, ``slip`` for outliers."""
    running_window = date_window()
    log_price = log("price")
    deviation = col("slip")
    clean_log_price = col("clean")
    log_ratio_to_list = clean_log_price - log(
        last("base_price", ignorenulls=True).over(running_window)
    )
    return (
        daily_prices.withColumn("slip", log_price - avg(log_price).over(running_window))
        .withColumns(
            {
                "clean": when(F.abs(deviation) < _PRICE_ERROR_THRESHOLD, log_price),
                "slip": when(F.abs(deviation) < _PRICE_ERROR_THRESHOLD, 0.0).otherwise(
                    deviation
                ),
            }
        )
        .withColumns(
            {
                "gap": zeroifnull(
                    clean_log_price - avg(clean_log_price).over(running_window)
                ),
                "level": log_ratio_to_list,
            }
        )
        .withColumn(
            "level",
            when(F.abs("level") < _PRICE_ERROR_THRESHOLD, col("level")).otherwise(
                col("gap")
            ),
        )
    )


def _with_moves(levels: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``move``, the daily log change excluding weekend discounts and sales, and the running ``move_rate``."""
    is_weekend = weekday("price_date") >= 5
    weekend_effect = avg(when(is_weekend, col("gap"))) - avg(
        when(~is_weekend, col("gap"))
    )
    platform_effects = (
        levels.filter(col("price_date") < cutoff)
        .groupBy("platform")
        .agg(weekend_effect.alias("weekend_effect"))
        .filter(F.abs("weekend_effect") > 2 * _ROUNDING_TOLERANCE)
    )

    level = col("level")
    step = col("step")
    discount = col("weekend_discount")
    adjusted_log_price = col("clean") - discount
    prev_log_price = last(adjusted_log_price, ignorenulls=True).over(
        date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_sale = (F.abs(step) > _SALE_STEP) & (least(level, level - step) < _SALE_LEVEL)
    move_count = count_if(col("move") != 0).over(date_window())
    day_count = count("*").over(date_window())
    return (
        join_summary(levels, platform_effects, ["platform"], "left")
        .fillna({"weekend_effect": 0.0})
        .withColumn(
            "weekend_discount", when(is_weekend, col("weekend_effect")).otherwise(0.0)
        )
        .withColumns(
            {"level": level - discount, "step": adjusted_log_price - prev_log_price}
        )
        .withColumn(
            "move",
            when((F.abs(step) > _ROUNDING_TOLERANCE) & ~is_sale, step).otherwise(0.0),
        )
        .withColumn(
            "move_rate",
            (move_count + _PRIOR_MOVE_RATE * _MOVE_RATE_PRIOR_DAYS)
            / (day_count + _MOVE_RATE_PRIOR_DAYS),
        )
    )


def _find_pending_moves(moves: DataFrame, cutoff: dt.date) -> DataFrame:
    """For each series and day, sum the leader platforms' price moves that the series is still expected to follow."""
    lags = sequence(lit(1), lit(_MAX_LAG_DAYS))
    leader_moves = (
        moves.filter(col("move") != 0)
        .select("product_name", "platform", "price_date", "move", explode(lags))
        .toDF("product_name", "leader", "led_on", "led_move", "lag")
        .withColumn("price_date", date_add("led_on", "lag"))
    )
    matches_leader = F.abs(col("move") - col("led_move")) < F.abs("led_move") / 2
    followers = (
        leader_moves.join(
            moves.filter(col("price_date") < cutoff), ["product_name", "price_date"]
        )
        .groupBy("leader", "lag", "platform")
        .agg(avg(matches_leader.cast("double")).alias("share"))
        .filter(col("share") >= _MIN_FOLLOW_RATE)
    )
    return (
        join_summary(
            leader_moves.withColumnRenamed("price_date", "due_on"),
            followers,
            ["leader", "lag"],
        )
        .withColumn("price_date", explode(sequence("led_on", date_sub("due_on", 1))))
        .groupBy(*DAY, "due_on")
        .agg(avg("led_move").alias("led_move"))
        .groupBy(*DAY)
        .agg(F.sum("led_move").alias("pending"))
    )
