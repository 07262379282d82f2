"""Linear models on numeric columns, with mean imputation and a constant fallback for insufficient training data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, exp, lit

from cartlake.functions.amounts import finite_or_null

_L2_PENALTY = 1e-3


class _TrainingData(NamedTuple):
    rows: DataFrame
    inputs: list[Column]
    least: float | None
    greatest: float | None


def _prepare_training_data(
    train_df: DataFrame, label: Column, features: Sequence[str]
) -> _TrainingData:
    """Build labeled feature vectors and compute the label range. Missing features are imputed with the training mean."""
    label = label.cast("double")
    labeled = train_df.filter(label.isNotNull())
    min_label, max_label, *means = labeled.agg(
        F.min(label), F.max(label), *(avg(finite_or_null(f)) for f in features)
    ).first()
    imputed = [
        coalesce(finite_or_null(feature), lit(mean or 0.0))
        for feature, mean in zip(features, means)
    ]
    vectors = labeled.select(
        label.alias("label"), array_to_vector(array(*imputed)).alias("features")
    )
    return _TrainingData(vectors, imputed, min_label, max_label)


def _weighted_sum(
    inputs: list[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (value * float(weight) for value, weight in zip(inputs, weights)),
        lit(intercept),
    )


def fit_ridge_regression(
    train_df: DataFrame, label: Column, features: Sequence[str]
) -> Column:
    """Fit a ridge regression and return its prediction as an expression, clipped to the training label range."""
    data = _prepare_training_data(train_df, label, features)
    if data.least == data.greatest:
        return lit(data.least or 0.0)
    model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(data.rows)
    prediction = _weighted_sum(data.inputs, model.coefficients, model.intercept)
    return F.least(F.greatest(prediction, lit(data.least)), lit(data.greatest))


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[str]
) -> Column:
    """Fit a logistic regression and return the positive-class probability as an expression."""
    data = _prepare_training_data(train_df, label, features)
    if data.least == data.greatest:
        return lit(0.5 if data.least is None else data.least)
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(data.rows)
    return 1 / (
        1 + exp(-_weighted_sum(data.inputs, model.coefficients, model.intercept))
    )
