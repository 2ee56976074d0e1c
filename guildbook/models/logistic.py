"""Logistic regression on a small set of numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 1_000


def fit_logistic_regression(
    examples: DataFrame, label: str, features: Sequence[str]
) -> str:
    """Fit a logistic regression and return its predicted probability as a SQL expression.

    ``label`` and ``features`` are SQL expressions. ``examples`` must contain both classes.
    """
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    training_rows = examples.select(
        feature_vector.alias("features"), F.expr(f"double({label}) AS label")
    )
    model = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=0.005, tol=1e-4).fit(
        training_rows
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} iterations")
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * ({feature})" for weight, feature in zip(weights, features))
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
