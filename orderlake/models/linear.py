"""Generalised linear models that are scored with plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 1e-3
# Task completion order affects a coefficient's low-order bits, so round for reproducible results.
COEFFICIENT_DIGITS = 6


def fit_linear_predictor(
    training_df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    """Fit a GLM and return its linear predictor, without applying the inverse link function."""
    examples_df = training_df.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
    )
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        examples_df
    )
    predictor = F.lit(round(model.intercept, COEFFICIENT_DIGITS))
    for feature, coefficient in zip(features, model.coefficients.tolist()):
        predictor += feature * round(coefficient, COEFFICIENT_DIGITS)
    return predictor
