"""Feature assembly and scoring helpers for MLlib linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point summation order perturbs the coefficients; rounding keeps predictions reproducible.
COEFFICIENT_DIGITS = 5


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the columns into the `features` vector that MLlib expects."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the intercept plus the weighted sum of `features` as a native column expression."""
    weights = [
        round(float(weight), COEFFICIENT_DIGITS) for weight in model.coefficients
    ]
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, COEFFICIENT_DIGITS)))
