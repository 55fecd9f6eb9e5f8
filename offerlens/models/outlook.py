"""Forecast next week's prices and the probability of a price drop for each tracked series.

Each task uses one linear model pooled across all series, so series with little history benefit from the others.
"""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    avg,
    col,
    concat,
    date_add,
    datediff,
    exp,
    explode,
    lead,
    lit,
    log,
    posexplode,
    sequence,
    size,
    when,
)

from offerlens.functions.numbers import clip
from offerlens.models.classifiers import with_probability
from offerlens.models.signals import get_daily_min_prices, with_signals
from offerlens.operators.series import DAY, SERIES, date_window, lowest_daily_prices
from offerlens.workspace import materialize

_SHORT_HORIZON_DAYS = 2
_REG_PARAM = 1e-3


def forecast_prices(
    daily_prices: DataFrame, first_date: dt.date, days: int = 7
) -> DataFrame:
    """Predict a daily ``forecast_price`` per series for ``days`` days from ``first_date``, training on earlier data.

    A sale or an expected price change affects the next two days differently from the rest of the period, so
    the short and long horizons have separate coefficients. ``last_price`` and, where available,
    ``actual_price`` are included for evaluation.
    """

    def mean_log_change(start_day: int, end_day: int) -> Column:
        return avg("log_price").over(
            date_window().rangeBetween(start_day, end_day)
        ) - col("log_price")

    def build_features(is_short_horizon: Column) -> Column:
        zeros = array_repeat(lit(0.0), size("signals"))
        return array_to_vector(
            when(is_short_horizon, concat("signals", zeros)).otherwise(
                concat(zeros, "signals")
            )
        )

    is_training = col("price_date") < first_date
    outcomes = array(
        mean_log_change(1, _SHORT_HORIZON_DAYS),
        mean_log_change(_SHORT_HORIZON_DAYS + 1, max(days, _SHORT_HORIZON_DAYS + 1)),
    )
    history = (
        get_daily_min_prices(daily_prices.filter(is_training))
        .withColumn("log_price", log("price"))
        .withColumns(
            {
                "outcomes": outcomes,
                "is_last": lead("price_date").over(date_window()).isNull(),
            }
        )
    )
    history = materialize(with_signals(history, first_date), "price-signals")

    train_df = (
        history.select("signals", posexplode("outcomes").alias("horizon", "change"))
        .dropna(subset=["change"])
        .select(
            build_features(col("horizon") == 0).alias("features"),
            clip(col("change"), 1.0).alias("label"),
        )
    )
    target_dates = sequence(lit(first_date), lit(first_date + dt.timedelta(days - 1)))
    scoring_df = history.filter("is_last").withColumn(
        "target_date", explode(target_dates)
    )
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(train_df)
        is_short_horizon = datediff("target_date", "price_date") <= _SHORT_HORIZON_DAYS
        predictions = model.transform(
            scoring_df.withColumn("features", build_features(is_short_horizon))
        )

    forecasts = predictions.select(
        *SERIES,
        col("target_date").alias("price_date"),
        col("price").alias("last_price"),
        (col("price") * exp(clip(col("prediction"), 1.0))).alias("forecast_price"),
    )
    actuals = lowest_daily_prices(daily_prices.filter(~is_training)).withColumnRenamed(
        "price", "actual_price"
    )
    return forecasts.join(actuals, list(DAY), "left").select(
        *DAY, "last_price", "actual_price", "forecast_price"
    )


def predict_price_drop(
    daily_prices: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    percent: int = 5,
    within_days: int = 7,
) -> DataFrame:
    """Predict the probability that each daily price in the date range drops by ``percent`` within ``within_days``.

    The model is trained on days whose outcome was known before ``first_date``. ``dropped`` is the actual
    outcome, or null if there are no prices in the lookahead window.
    """
    min_future_price = F.min("price").over(date_window().rangeBetween(1, within_days))
    dataset = get_daily_min_prices(daily_prices).withColumn(
        "dropped", min_future_price * 100 <= col("price") * (100 - percent)
    )
    dataset = materialize(
        with_signals(dataset.filter(col("price_date") <= last_date), first_date),
        "price-signals",
    )
    is_drop_expected = exp("announced") * 100 <= 100 - percent
    dataset = dataset.withColumn(
        "features",
        array_to_vector(array_append("signals", is_drop_expected.cast("double"))),
    )

    is_outcome_known = (date_add("price_date", within_days) < first_date) & col(
        "dropped"
    ).isNotNull()
    train_df = dataset.filter(is_outcome_known).withColumnRenamed("dropped", "label")
    scoring_df = dataset.filter(col("price_date") >= first_date)
    return with_probability(
        scoring_df, train_df, "drop_probability", _REG_PARAM
    ).select(*DAY, "price", "dropped", "drop_probability")
