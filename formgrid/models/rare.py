"""Fit and store coefficients for the long tail of rare text features using DataFrames.

Spark's solvers aggregate a gradient over all features in each of hundreds of iterations. Rare
features barely interact, so they are instead fitted by grouped aggregation on the residuals of the
common features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.keys import RECORD
from formgrid.operators.bounded import local_frame
from formgrid.storage.scratch import stage

_N_ITERATIONS = 8


@dataclass(frozen=True)
class Objective:
    """A linear model's loss, summed over the records, and its regularization penalties."""

    margin: Column
    """The linear predictor from the common features."""
    pull: Column
    """The negative gradient of the loss, in terms of the ``label`` and ``margin`` columns."""
    curvature: Column
    """The curvature of a quadratic upper bound tangent to the loss at the current margin."""
    lasso: float
    ridge: float = 0.0


def fit_effects(predictions: DataFrame, objective: Objective) -> DataFrame:
    """Fit the margin ``effect`` of each ``column_no`` in ``rare`` that passes the L1 threshold.

    Uses parallel coordinate descent. Each record's residual is split among its active features so
    that features that always co-occur do not overshoot.
    """
    occurrences = predictions.select(
        *RECORD, "label", objective.margin.alias("margin"), F.inline("rare")
    )
    occurrences = stage(occurrences, "uses")
    active_set = local_frame(
        predictions.sparkSession, [], "column_no int, effect double"
    )
    record_window = Window.partitionBy(*RECORD)
    effect = F.col("effect")
    scale = F.col("value")
    record_state = {
        "margin": F.col("margin")
        + F.coalesce(F.sum(effect).over(record_window), F.lit(0.0)),
        "n_moving": F.count(effect).over(record_window),
    }
    neg_gradient = F.sum(objective.pull).alias("pull")
    curvature = F.sum(objective.curvature * F.col("n_moving")).alias("curvature")
    linear_term = F.col("pull") + F.coalesce(effect * F.col("curvature"), F.lit(0.0))
    l1_excess = F.abs(linear_term) - objective.lasso / scale
    minimizer = (
        F.signum(linear_term)
        * l1_excess
        / (F.col("curvature") + objective.ridge / scale**2)
    )
    # A newly active feature stays at zero for one iteration, until it is counted in n_moving.
    updated_effect = F.when(effect.isNull(), 0.0).otherwise(minimizer).alias("effect")
    for _ in range(_N_ITERATIONS):
        current = occurrences.join(active_set, "column_no", "left").withColumns(
            record_state
        )
        totals = current.groupBy("column_no", "value", "effect").agg(
            neg_gradient, curvature
        )
        active_set = stage(
            totals.filter(l1_excess > 0).select("column_no", updated_effect), "effects"
        )
    return active_set
