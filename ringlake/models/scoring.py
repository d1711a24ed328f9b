"""Train a binary classifier on labelled rows and score the unlabelled ones."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull

from ringlake.scratch import materialize


def smoothed_share(
    numerator: str, denominator: str, prior: float, weight: float = 3.0
) -> Column:
    """Return `numerator / denominator`, smoothed towards `prior` with pseudo-count `weight`."""
    return (zeroifnull(numerator) + prior * weight) / (zeroifnull(denominator) + weight)


def score_unlabelled(examples: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Fit a logistic regression on rows with a boolean `label`; return the rest with a `score`.

    Null features are imputed as 0. If the training data lacks either class, no model can be fitted
    and every row gets the smoothed positive rate.
    """
    values = [zeroifnull(feature.cast("double")) for feature in features]
    df = materialize(examples).withColumns(
        {
            "features": array_to_vector(array(*values)),
            "label": col("label").cast("double"),
        }
    )
    training = df.filter("label IS NOT NULL")
    unlabelled = df.filter("label IS NULL")
    total, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if not 0 < positives < total:
        return unlabelled.withColumn("score", lit((positives + 1) / (total + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)
    # Score with column expressions: the model is not serializable once its session uses `observe`.
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray())
    )
    return unlabelled.withColumn(
        "score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )
