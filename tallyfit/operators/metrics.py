"""Evaluation metrics for regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, posexplode_outer, rank, when

from tallyfit.functions.names import with_safe_column_names
from tallyfit.functions.numbers import denoised_variance, is_finite


@with_safe_column_names("actual", "predicted", "by")
def regression_metrics(
    frame: DataFrame, actual: str, predicted: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics per group, over the ``n_scored`` of ``n`` rows with both values finite.

    Returns ``sst``, ``sse``, ``mse``, ``rmse``, ``bias`` and three definitions of R2, which
    agree only on the training rows of a least-squares fit:

    * ``r2_sse`` is 1 - sse / sst;
    * ``r2_var`` is 1 - variance of the error / variance of the actual value;
    * ``r2_corr`` is the squared correlation of the actual and the predicted value.

    A metric is null if its denominator is zero.
    """
    is_scored = is_finite(actual) & is_finite(predicted)
    pairs = frame.select(
        *by,
        when(is_scored, expr(f"double({actual})")).alias("_actual"),
        when(is_scored, expr(f"double({predicted})")).alias("_predicted"),
    )
    stats = pairs.groupBy(*by).agg(
        count("*").alias("n"),
        count("_actual").alias("n_scored"),
        expr("sum((_predicted - _actual) * (_predicted - _actual)) AS sse"),
        expr("avg(_predicted - _actual) AS bias"),
        expr("var_pop(_predicted - _actual) AS error_variance"),
        expr("covar_pop(_actual, _predicted) AS covariance"),
        denoised_variance("_actual").alias("variance"),
        denoised_variance("_predicted").alias("predicted_variance"),
    )
    return stats.selectExpr(
        *by,
        "n",
        "n_scored",
        "n - n_scored AS n_unscored",
        "variance * n_scored AS sst",
        "sse",
        "try_divide(sse, n_scored) AS mse",
        "sqrt(try_divide(sse, n_scored)) AS rmse",
        "bias",
        "1 - try_divide(try_divide(sse, n_scored), variance) AS r2_sse",
        "1 - try_divide(least(error_variance, try_divide(sse, n_scored)), variance) AS r2_var",
        "try_divide(covariance, variance) * try_divide(covariance, predicted_variance) AS r2_corr",
    )


def metrics_per_setting(
    frame: DataFrame, actual: str, predictions: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate several models in one pass; ``setting`` indexes the ``predictions`` array."""
    wide = frame.select(*by, actual, predictions.alias("_predictions"))
    # A non-outer explode would add a filter on the array, making Spark evaluate it twice.
    exploded = posexplode_outer("_predictions").alias("setting", "prediction")
    return regression_metrics(
        wide.select(*by, actual, exploded), actual, by=["setting", *by]
    )


def train_test_scores(
    split_df: DataFrame, actual: str, predictions: Column
) -> DataFrame:
    """Compute the test error and the train and test squared correlations per ``setting``."""
    metrics = metrics_per_setting(split_df, actual, predictions, by=["subset"])
    return metrics.groupBy("setting").agg(
        metric_for_subset("test", "mse").alias("mse_test"),
        metric_for_subset("test", "rmse").alias("rmse_test"),
        metric_for_subset("train", "r2_corr").alias("r2_train"),
        metric_for_subset("test", "r2_corr").alias("r2_test"),
    )


def metric_for_subset(subset: str, metric: str) -> Column:
    """Return an aggregate expression that selects ``metric`` from the single row for ``subset``."""
    return expr(f"max(if(subset = '{subset}', {metric}, NULL))")


def rank_by(*order: Column | str) -> Column:
    """Return the 1-based rank, with ties ranked equally.

    The window is unpartitioned, so this is meant for tables with one row per model or setting.
    """
    return rank().over(Window.orderBy(*order))
