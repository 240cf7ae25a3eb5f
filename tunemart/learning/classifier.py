"""Logistic regression that maps numeric feature columns to a probability column."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, least, lit

# Log-odds are clamped so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str, regularization: float
) -> Column:
    """Train on examples with a 0/1 label and return the model as a column expression.

    For every feature, higher values must indicate a more likely positive. Coefficients are
    constrained to be non-negative, so noise in the training period cannot invert later predictions.
    If either class is missing from the training data, return the smoothed base rate as a constant.
    """
    vectors = train_df.select(
        array_to_vector(array(*features)).alias("features"), label
    )
    vectors.persist()
    try:
        total, positives = vectors.agg(count("*"), count_if(col(label) == 1)).first()
        if positives in (0, total):
            return lit((positives + 1) / (total + 2))
        model = LogisticRegression(
            labelCol=label,
            regParam=regularization,
            tol=1e-4,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(features), [0.0] * len(features)
            ),
        ).fit(vectors)
    finally:
        vectors.unpersist()

    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    clamped = greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds))
    return 1 / (1 + exp(-clamped))
