"""Logistic regression shared by the risk scoring jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from martworks.storage import materialized


def fit_logistic_regression(
    examples: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression to a boolean label, and return it as a column expression.

    Features must not be null. Scoring with the expression stays in generated code and needs no
    model on the executors. If either class is missing, return the smoothed base rate.
    """
    feature_cols = [feature.cast("double") for feature in features]
    with materialized(
        examples.select(label_col, array(*feature_cols).alias("values"))
    ) as assembled:
        row_count, positive_count = assembled.agg(
            count("*"), count_if(label_col)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 1) / (row_count + 2))
        training_data = assembled.select(
            col(label_col).cast("double").alias("label"),
            array_to_vector("values").alias("features"),
        )
        # Regularization acts as a fixed prior, so its effect shrinks as the training set grows.
        model = LogisticRegression(regParam=10 / row_count, tol=1e-5).fit(training_data)
    weights = model.coefficients.toArray().tolist()
    terms = [
        feature * weight for feature, weight in zip(feature_cols, weights, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
