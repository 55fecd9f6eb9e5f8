"""Predict whether a title matches the product that was searched for, rather than an accessory or another model."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count_if,
    exists,
    least,
    lit,
    size,
)

from offerlens.functions.text import words
from offerlens.models.classifiers import with_probability

PAIR_COLUMNS = ["search_query", "product_name"]

# Hold out one in every N labels for testing.
HOLD_OUT_EVERY = 5

_NUM_FEATURES = 2**16
_REG_PARAM = 0.01


def is_test_label() -> Column:
    """Return whether a ``relevance_labels`` row belongs to the test set."""
    return col("label_id") % HOLD_OUT_EVERY == 0


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` based on how the title and query differ, so that the model generalizes to new products."""

    def is_model_number(word: Column) -> Column:
        return word.rlike(r"\A\p{L}+[0-9]{2}")

    def has_digit(word: Column) -> Column:
        return word.rlike("[0-9]")

    def format_feature(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), value.cast("string"))

    mismatch_features = array(
        format_feature("missing words", least(size("missing"), lit(3))),
        format_feature("missing number", exists("missing", has_digit)),
        format_feature("other model", exists("extra", is_model_number)),
    )
    pair_terms = (
        pairs.withColumns(
            {"asked": words("search_query"), "found": words("product_name")}
        )
        .withColumns(
            {
                "missing": array_except("asked", "found"),
                "extra": array_except("found", "asked"),
            }
        )
        .withColumn(
            "terms",
            concat(
                mismatch_features,
                F.filter("extra", lambda word: ~is_model_number(word)),
            ),
        )
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(pair_terms)
    return hashed.select(*pairs.columns, "features")


def predict_offer_relevance(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict ``relevance`` for every distinct query-title pair in ``offers`` or ``labels``."""
    is_training = col("relevant").isNotNull() & ~is_test_label()
    train_df = _with_features(
        labels.filter(is_training).select(*PAIR_COLUMNS, col("relevant").alias("label"))
    )
    pairs = (
        offers.dropna(subset=["product_name"])
        .select(*PAIR_COLUMNS, lit(True).alias("offered"))
        .unionByName(
            labels.select(*PAIR_COLUMNS, is_training.alias("trains")),
            allowMissingColumns=True,
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count_if("offered").alias("offer_count"),
            count_if("trains").alias("train_labels"),
        )
    )
    return with_probability(
        _with_features(pairs), train_df, "relevance", _REG_PARAM
    ).drop("features")
