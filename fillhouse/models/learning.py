"""Shared helpers for supervised models: train/test splitting and logistic regression."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

log = logging.getLogger(__name__)


def train_test_split(id_column: str) -> Column:
    """Assign hex IDs ending in 0-3 (25%) to 'test' and the rest to 'train'. The split is stable as data grows."""
    return expr(f"if(right({id_column}, 1) in ('0', '1', '2', '3'), 'test', 'train')")


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the 'train' split and return its predicted probability as a column expression.

    Falls back to the smoothed positive rate unless the training data has both values of the boolean `label_col`.
    """
    train_df = df.filter("split = 'train'").select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))

    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    # Regularization acts as a fixed prior, so it weakens as the training set grows.
    model = LogisticRegression(regParam=5 / num_examples, maxIter=30, tol=1e-4).fit(
        assembled_df
    )
    warn_if_not_converged(
        model.summary.totalIterations, model.getMaxIter(), "logistic regression"
    )
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def warn_if_not_converged(iterations: int, max_iterations: int, algorithm: str) -> None:
    if iterations >= max_iterations:
        log.warning(
            "%s stopped after %d iterations and may not have converged",
            algorithm,
            iterations,
        )
