"""Predict a product category for every search, training on the searches that match a catalog product."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    floor,
    lit,
    log2,
    pmod,
    when,
)

from offerlens.functions.prices import valid_price_or_null
from offerlens.functions.text import words
from offerlens.operators.catalog import catalog_by_key
from offerlens.operators.history import with_query_key
from offerlens.workspace import materialize

# Hold out one in every N labelled query keys for testing, selected by checksum.
HOLD_OUT_EVERY = 5

_NUM_FEATURES = 2**16
_SMOOTHING = 0.01


def _terms_per_key(offers: DataFrame) -> DataFrame:
    """Collect the distinct words and log-price buckets per query key, hashing them first to bound the set size."""
    price_bucket = concat(
        lit("price="), floor(log2(valid_price_or_null())).cast("string")
    ).alias("magnitude")
    keyed_offers = with_query_key(
        offers.select("search_query", "product_name", price_bucket).distinct()
    )
    terms = concat(words("search_query"), words("product_name"), array("magnitude"))
    return (
        keyed_offers.select("query_key", explode(terms).alias("term"))
        .select("query_key", pmod(F.hash("term"), lit(_NUM_FEATURES)).alias("term"))
        .distinct()
        .groupBy("query_key")
        .agg(collect_list("term").alias("terms"))
    )


def classify_searches(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog ``category``, ``data_split`` and ``predicted_category`` for each query key.

    Uses complement naive Bayes because it doesn't favour large categories over those with few products.
    """
    data_split = (
        when(col("category").isNull(), "unlabelled")
        .when(crc32(col("query_key").cast("binary")) % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    labelled = _terms_per_key(offers).join(catalog_by_key(catalog), "query_key", "left")
    output_columns = ["query_key", "data_split", "category"]
    dataset = materialize(
        labelled.withColumn("data_split", data_split).select(*output_columns, "terms"),
        "search-terms",
    )
    train_df = dataset.filter(col("data_split") == "train")
    if train_df.isEmpty():
        return dataset.select(
            *output_columns, lit(None).cast("string").alias("predicted_category")
        )

    indexer, hasher, classifier = (
        Pipeline(
            stages=[
                StringIndexer(
                    inputCol="category",
                    outputCol="label",
                    stringOrderType="alphabetAsc",
                ),
                HashingTF(
                    inputCol="terms",
                    outputCol="features",
                    numFeatures=_NUM_FEATURES,
                    binary=True,
                ),
                NaiveBayes(modelType="complement", smoothing=_SMOOTHING),
            ]
        )
        .fit(train_df)
        .stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(
        classifier.transform(hasher.transform(dataset))
    ).select(*output_columns, "predicted_category")
