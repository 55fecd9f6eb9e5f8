"""Probability estimates for binary classification."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from offerlens.workspace import persisted

_MAX_ITERATIONS = 20


def with_probability(
    df: DataFrame, examples: DataFrame, output_column: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression on ``examples`` (``features``, ``label``) and add the positive-class probability.

    If the examples don't contain both classes, no model is fitted and every row gets the Laplace-smoothed base rate.
    """
    with persisted(
        examples.select("features", col("label").cast("double"))
    ) as train_df:
        num_examples, num_positives = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return df.withColumn(
                output_column, lit((num_positives + 1) / (num_examples + 2))
            )
        model = LogisticRegression(
            regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-4
        ).fit(train_df)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )
