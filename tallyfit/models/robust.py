"""Robust linear regression with Huber loss (1964), by iteratively reweighted least squares."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tallyfit.functions.names import named
from tallyfit.models.linear import LeastSquaresFit, LinearModel, least_squares
from tallyfit.operators.moments import Term, compute_moments
from tallyfit.operators.quantiles import exact_quantiles
from tallyfit.runtime import SizedFrame

log = logging.getLogger(__name__)

# A threshold of 1.345 standard deviations gives 95% efficiency relative to least squares for
# normal errors, whose median absolute value is 0.6745 standard deviations.
THRESHOLD_IN_MEDIANS = 1.345 / 0.6745
MAX_PASSES = 500


def huber_threshold(df: DataFrame, fit: LeastSquaresFit) -> float | None:
    """Compute the outlier threshold from the exact median absolute residual of a fit."""
    abs_residual = F.abs(named(fit.label) - fit.model.prediction()).alias("value")
    abs_residuals = SizedFrame(df.select(abs_residual, lit(1).alias("copies")), fit.n)
    median = exact_quantiles(abs_residuals, [], "value", {"median": 0.5}).first().median
    return None if median is None else THRESHOLD_IN_MEDIANS * median


def huber_regression(
    df: DataFrame,
    initial_fit: LeastSquaresFit,
    threshold: float,
    tolerance: float = 1e-7,
) -> LinearModel:
    """Minimise the Huber loss over the rows that ``initial_fit`` was trained on.

    The loss is quadratic up to ``threshold`` and linear beyond it. Each iteration computes the
    moments of all rows, with weights derived from their residuals, and never increases the loss.
    Iteration stops once the estimated remaining improvement is at most ``tolerance`` times the
    current loss.
    """
    columns = [*initial_fit.predictors, initial_fit.label]
    model = initial_fit.model
    losses = []
    for _ in range(MAX_PASSES):
        residuals_df = df.withColumn(
            "_size", F.abs(named(initial_fit.label) - model.prediction())
        )
        abs_residual = col("_size")
        clipped = least("_size", lit(threshold))
        weight = threshold / greatest(abs_residual, lit(threshold))
        # Divide by the weight so the column's weighted sum is the loss, avoiding a second pass.
        loss_df = residuals_df.withColumn(
            "_loss", clipped * (abs_residual - clipped / 2) / weight
        )
        moments = compute_moments(loss_df, [*columns, "_loss"], weight)
        losses.append(moments.select([Term("_loss")]).mean[0] * moments.n)
        log.info("pass %d: loss %.10g", len(losses), losses[-1])
        model = least_squares(moments, initial_fit.label, initial_fit.predictors).model
        if (
            len(losses) >= 3
            and _estimate_remaining_gain(*losses[-3:]) <= tolerance * losses[-1]
        ):
            return model
    raise ArithmeticError(f"the robust fit did not settle in {MAX_PASSES} passes")


def _estimate_remaining_gain(
    first_loss: float, second_loss: float, third_loss: float
) -> float:
    """Sum the latest and all future loss reductions, assuming geometric decay at the latest rate."""
    previous_gain = first_loss - second_loss
    last_gain = second_loss - third_loss
    if last_gain <= 0:
        return 0.0
    return (
        last_gain / (1 - last_gain / previous_gain)
        if last_gain < previous_gain
        else math.inf
    )
