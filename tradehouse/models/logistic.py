"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tradehouse.session import materialize

# Round coefficients for reproducibility: floating-point sums over partitions vary between runs.
_COEFFICIENT_DIGITS = 6


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model for the binary ``label`` and return its probability as a column expression.

    Fall back to the smoothed base rate if the training data is empty or has only one class.
    """
    labelled = materialize(
        train_df.select(
            array(*features).alias("features"), label.cast("double").alias("label")
        )
    )
    n_rows, n_positives = labelled.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positives in (0, n_rows):
        return lit((n_positives + 1) / (n_rows + 2))
    vectorized = labelled.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1 / n_rows, tol=1e-5).fit(vectorized)
    log_odds = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for feature, coefficient in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        log_odds += feature * round(coefficient, _COEFFICIENT_DIGITS)
    return 1 / (1 + exp(-log_odds))
