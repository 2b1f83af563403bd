"""Predict the approval probability of an application from past decisions."""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.models.features import SavedModel, train
from formgrid.models.rare import Objective

# Statuses that represent a final decision on an application.
APPROVED = "Aprobado"
REJECTED = "Rechazado"

_PENALTY, _LASSO_SHARE = 0.6, 0.9


def decision_label() -> Column:
    """Return the label column: 1 if approved, 0 if rejected and null otherwise."""
    return F.when(F.col("status") == APPROVED, 1).when(F.col("status") == REJECTED, 0)


def train_approval_model(records: DataFrame, fields: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on the approved and rejected records.

    Most form fields are not predictive, so regularization is mostly L1, and it weakens as the
    training set grows. Falls back to a constant model unless both classes are present.
    """
    examples = records.withColumn("label", decision_label()).filter(
        F.isnotnull("label")
    )
    train(examples, fields, _fit, _objective, model_dir)


def score_approval(records: DataFrame, fields: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``score`` column with the approval probability predicted by the saved model."""
    scored = SavedModel.load(records.sparkSession, model_dir).apply(records, fields)
    if "probability" in scored.columns:
        adjusted_score = F.when(
            F.col("shift") != 0, _sigmoid(_margin() + F.col("shift"))
        )
        scored = scored.withColumn(
            "score", adjusted_score.otherwise(vector_to_array("probability")[1])
        )
    return scored.select(*records.columns, "score")


def _fit(vectors: DataFrame) -> list[Transformer]:
    n, n_approved = vectors.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n_approved in (0, n):
        rate = (n_approved + 1) / (n + 2)
        return [
            SQLTransformer(statement=f"SELECT *, double({rate}) AS score FROM __THIS__")
        ]
    regression = LogisticRegression(
        regParam=_PENALTY / math.sqrt(n),
        elasticNetParam=_LASSO_SHARE,
        standardization=False,
        tol=1e-5,
    )
    return [regression.fit(vectors)]


def _objective(fitted: DataFrame) -> Objective | None:
    """Return the loss and regularization used by :func:`_fit`, or None for a constant model."""
    if "probability" not in fitted.columns:
        return None
    penalty = _PENALTY * math.sqrt(fitted.count())
    residual = F.col("label") - _sigmoid(F.col("margin"))
    l1_penalty = penalty * _LASSO_SHARE
    l2_penalty = penalty * (1 - _LASSO_SHARE)
    return Objective(_margin(), residual, F.lit(0.25), l1_penalty, l2_penalty)


def _margin() -> Column:
    return vector_to_array("rawPrediction")[1]


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
