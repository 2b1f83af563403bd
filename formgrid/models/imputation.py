"""Impute a numeric field from a record's other fields."""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions.values import parse_amount, parse_number
from formgrid.keys import RECORD
from formgrid.models.features import (
    SavedModel,
    signed_log,
    train,
    histogram_percentiles,
)
from formgrid.models.rare import Objective

# The Huber loss is linear beyond this many standard deviations. It is fitted by iterative reweighting.
_HUBER_THRESHOLD, _REFITS = 1.35, 4

# Ratio of standard deviation to median absolute deviation for normal data, and the minimum scale.
_DEVIATIONS_PER_MEDIAN = 1.48
_LEAST_DEVIATION = 0.01

# A feature's effect must exceed this many standard errors to get a nonzero coefficient.
_PENALTY = 1.5

# Cap the exponent to avoid overflowing a double.
_MAX_LOG = 709


def train_imputer(
    records: DataFrame, fields: DataFrame, target: str, model_dir: str
) -> None:
    """Fit and save a regression of the ``target`` variable on the records' other fields.

    The model works in log space because amounts combine multiplicatively. A robust loss limits
    the influence of mistyped amounts.
    """
    label = signed_log(F.coalesce(parse_amount("value"), "actual")).alias("label")
    labelled = (
        _observed_targets(fields, target)
        .filter(F.isnotnull("actual"))
        .select(*RECORD, label)
    )
    examples = labelled.join(records, RECORD, "left_semi")
    train(
        examples,
        fields.filter(F.col("variable") != target),
        _fit,
        _objective,
        model_dir,
    )


def impute(
    records: DataFrame, fields: DataFrame, target: str, model_dir: str
) -> DataFrame:
    """Return each record's ``actual`` target value, if present, and its ``predicted`` value."""
    model = SavedModel.load(records.sparkSession, model_dir)
    predictions = model.apply(
        records.select(*RECORD), fields.filter(F.col("variable") != target)
    )
    with_actuals = predictions.join(_observed_targets(fields, target), RECORD, "left")
    return with_actuals.select(*RECORD, "actual", "predicted")


def _observed_targets(fields: DataFrame, target: str) -> DataFrame:
    return fields.filter(F.col("variable") == target).withColumn(
        "actual", parse_number("value")
    )


def _fit(vectors: DataFrame) -> list[Transformer]:
    """Fit a lasso regression with Huber loss, initialized at the median label."""
    label_stats = histogram_percentiles(vectors, [], "label").first()
    if not label_stats.n:
        return [_add_column_transformer("double(NULL) AS predicted")]
    model = _add_column_transformer(f"double({label_stats.middle}) AS prediction")
    for _ in range(_REFITS):
        fitted = model.transform(vectors)
        scale = _robust_scale(fitted)
        weight = _huber_weight(F.expr("label - prediction"), scale).alias("weight")
        model = LinearRegression(
            regParam=_PENALTY * scale / math.sqrt(label_stats.n),
            elasticNetParam=1.0,
            standardization=False,
            solver="l-bfgs",
            weightCol="weight",
            tol=1e-5,
        ).fit(fitted.select("features", "label", weight))
    amount_expr = f"signum(prediction + shift) * expm1(least(abs(prediction + shift), {_MAX_LOG}))"
    return [model, _add_column_transformer(f"{amount_expr} AS predicted")]


def _objective(fitted: DataFrame) -> Objective:
    """Return the loss and regularization used by :func:`_fit`."""
    scale = _robust_scale(fitted)
    residual = F.expr("label - margin")
    weight = _huber_weight(residual, scale)
    l1_penalty = _PENALTY * scale * math.sqrt(fitted.count())
    return Objective(F.col("prediction"), weight * residual, weight, l1_penalty)


def _robust_scale(fitted: DataFrame) -> float:
    errors = fitted.withColumn("error", F.expr("abs(label - prediction)"))
    median = histogram_percentiles(errors, [], "error").first().middle
    return max(_DEVIATIONS_PER_MEDIAN * median, _LEAST_DEVIATION)


def _huber_weight(residual: Column, scale: float) -> Column:
    threshold = F.lit(_HUBER_THRESHOLD * scale)
    return threshold / F.greatest(F.abs(residual), threshold)


def _add_column_transformer(column_expr: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")
