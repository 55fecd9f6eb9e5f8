"""Model training and inference jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlens.models import category, fair_price, outlook, relevance
from offerlens.sources.tables import read_table


def classify_search_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each search's product category from its result titles."""
    offers = read_table(spark, data_dir, "offers")
    products = read_table(spark, data_dir, "product_catalog")
    return category.classify_searches(offers, products)


def offer_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each (search, title) pair, whether the title matches the product searched for."""
    offers = read_table(spark, data_dir, "offers")
    labels = read_table(spark, data_dir, "relevance_labels")
    return relevance.predict_offer_relevance(offers, labels)


def fair_price_model(
    spark: SparkSession, data_dir: str, *, cutoff: dt.date = dt.date(2024, 3, 18)
) -> DataFrame:
    """Predict a fair price for each offer on or after ``cutoff`` to identify underpriced offers."""
    return fair_price.predict_fair_prices(read_table(spark, data_dir, "offers"), cutoff)


def forecast_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = dt.date(2024, 3, 25),
    days: int = 7,
) -> DataFrame:
    """Forecast each tracked product's price per platform for ``days`` days from ``first_date``."""
    return outlook.forecast_prices(
        read_table(spark, data_dir, "daily_prices"), first_date, days
    )


def predict_price_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = dt.date(2024, 3, 18),
    last_date: dt.date = dt.date(2024, 3, 24),
    percent: int = 5,
) -> DataFrame:
    """Estimate the probability that a tracked price drops within a week, for buy-or-wait recommendations."""
    return outlook.predict_price_drop(
        read_table(spark, data_dir, "daily_prices"), first_date, last_date, percent
    )
