"""Estimate an offer's fair price from its search query, title and seller.

The model is hierarchical and works on log prices. It starts from the query's median, adds global effects
for the title's wording ("cover for", "refurbished") and the seller, and then adjusts towards the historical
mean of the title and of the listing (title and seller). Each level is a mean shrunk towards the previous
one, so rare or unseen values fall back to the more general estimate.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    size,
    struct,
    to_date,
    when,
    zeroifnull,
)

from offerlens.functions.numbers import clip
from offerlens.functions.text import words
from offerlens.operators.deals import priced
from offerlens.operators.history import distinct_offers, with_query_key
from offerlens.operators.quantiles import price_distribution
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

# Weight of the prior (the more general estimate) at each level, as a pseudo-count of offers.
_WORDING_PRIOR = 1.0
_SELLER_PRIOR = 200.0
_TITLE_PRIOR = 0.1
_LISTING_PRIOR = 0.2

# Cap on log prices so that exp() doesn't overflow a double.
_MAX_LOG = 700.0


def _with_title_features(offers: DataFrame) -> DataFrame:
    """Add ``wording`` (digit-free title words not in the query) and the normalized ``title`` (null if empty)."""
    extra_words = F.filter(
        array_except("words", words("query_key")), lambda word: ~word.rlike("[0-9]")
    )
    return (
        offers.withColumn("words", words("product_name"))
        .withColumn("wording", array_join(array_sort(extra_words), " "))
        .withColumn("title", when(size("words") > 0, array_join("words", " ")))
        .drop("words")
    )


def _aggregate_group_stats(
    offer_groups: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Aggregate by ``keys`` into a struct of the offer-weighted ``total`` of ``value`` and the ``offers`` count."""
    weighted_sum = F.sum(value * col("offers"))
    offer_count = F.sum("offers")
    return offer_groups.groupBy(*keys).agg(
        struct(weighted_sum.alias("total"), offer_count.alias("offers")).alias(
            output_column
        )
    )


def _smoothed_mean(
    stats_column: str, prior_weight: float, prior: Column | float = 0.0
) -> Column:
    weighted_sum = zeroifnull(f"{stats_column}.total")
    offer_count = zeroifnull(f"{stats_column}.offers")
    return (weighted_sum + prior_weight * prior) / (offer_count + prior_weight)


def _compute_median_prices(train_df: DataFrame) -> DataFrame:
    """Compute ``median_price`` per query key, plus the global median under the null key, which no offer uses."""
    keyed_prices = train_df.select(
        explode(array("query_key", lit(None))).alias("query_key"), "price"
    )
    return price_distribution(keyed_prices, ["query_key"]).select(
        "query_key", "median_price"
    )


def _with_group_stats(
    offers: DataFrame, train_df: DataFrame, medians: DataFrame
) -> DataFrame:
    """Add the training set statistics ``of_wording``, ``of_seller``, ``of_title`` and ``of_listing``."""
    offer_groups = train_df.groupBy("query_key", "product_name", "platform").agg(
        count("*").alias("offers"), avg(log("price")).alias("log_price")
    )
    offer_groups = materialize(
        _with_title_features(join_summary(offer_groups, medians, ["query_key"])),
        "training-cells",
    )
    groups_with_title = offer_groups.dropna(subset=["title"])
    log_price = col("log_price")
    premium = log_price - log("median_price")
    wording_stats = _aggregate_group_stats(
        offer_groups, ["wording"], premium, "of_wording"
    )
    residual = premium - _smoothed_mean("of_wording", _WORDING_PRIOR)

    enriched = _with_title_features(offers)
    for group_stats in (
        wording_stats,
        _aggregate_group_stats(
            join_summary(offer_groups, wording_stats, ["wording"]),
            ["platform"],
            residual,
            "of_seller",
        ),
        _aggregate_group_stats(groups_with_title, ["title"], log_price, "of_title"),
        _aggregate_group_stats(
            groups_with_title, ["title", "platform"], log_price, "of_listing"
        ),
    ):
        *join_keys, _ = group_stats.columns
        enriched = join_summary(enriched, group_stats, join_keys, "left")
    return enriched


def predict_fair_prices(offers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on offers fetched before ``cutoff`` and predict a ``fair_price`` for those fetched on or after it.

    ``baseline_price``, the median that the model starts from, is included for evaluation.
    """

    def select_offers(condition: Column) -> DataFrame:
        filtered = priced(offers).filter(condition)
        return with_query_key(
            distinct_offers(
                filtered, "search_query", "product_name", "platform", "price"
            )
        )

    is_training = to_date("fetched_at") < cutoff
    train_df = materialize(
        select_offers(is_training).drop("response_id", "pos", "search_query"),
        "training-offers",
    )
    medians = materialize(_compute_median_prices(train_df), "median-prices")
    global_median = (
        medians.filter(col("query_key").isNull()).select("median_price").scalar()
    )
    test_df = join_summary(select_offers(~is_training), medians, ["query_key"], "left")

    prior_log_price = (
        log("baseline_price")
        + _smoothed_mean("of_wording", _WORDING_PRIOR)
        + _smoothed_mean("of_seller", _SELLER_PRIOR)
    )
    predicted_log_price = _smoothed_mean(
        "of_listing",
        _LISTING_PRIOR,
        _smoothed_mean("of_title", _TITLE_PRIOR, prior_log_price),
    )
    return (
        _with_group_stats(test_df, train_df, medians)
        .withColumn("baseline_price", coalesce("median_price", global_median))
        .withColumn(
            "fair_price",
            when(
                col("baseline_price").isNotNull(),
                exp(clip(predicted_log_price, _MAX_LOG)),
            ),
        )
        .select("response_id", "pos", "price", "baseline_price", "fair_price")
    )
