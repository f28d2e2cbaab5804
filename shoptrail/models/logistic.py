"""Logistic regression whose fitted model is a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

L2_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], outcome: str
) -> Column:
    """Learn the chance of the boolean ``outcome`` from finite, non-null ``features``.

    The result scores any frame on which the features can be computed, inside generated code.
    Without examples of both outcomes it is the smoothed share of the examples that are true.
    """
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    labelled = examples.select(vector, col(outcome).cast("double")).toDF(
        "features", "label"
    )
    total, positives = examples.agg(count("*"), count_if(outcome)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=L2_PENALTY, maxIter=50).fit(labelled)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    return 1 / (1 + exp(-log_odds))
