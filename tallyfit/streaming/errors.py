"""Cumulative model error metrics per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfit.functions.numbers import finite_or_null
from tallyfit.streaming.running import read_current_metrics, union_with_previous


def update_error_metrics(
    scored_df: DataFrame, period_col: str, label_col: str, previous_df: DataFrame | None
) -> DataFrame:
    """Merge a scored batch into the previous metrics: counts, sums, ``bias`` and ``rmse``."""
    errors = scored_df.select(
        period_col, (col("prediction") - finite_or_null(label_col)).alias("error")
    )
    partials = errors.selectExpr(
        period_col,
        "1L AS n",
        "bigint(error IS NOT NULL) AS n_scored",
        "error AS error_sum",
        "error * error AS sse",
    )
    sum_exprs = [F.sum(name).alias(name) for name in partials.columns[1:]]
    totals = (
        union_with_previous(partials, previous_df).groupBy(period_col).agg(*sum_exprs)
    )
    return totals.selectExpr(
        "*",
        "try_divide(error_sum, n_scored) AS bias",
        "sqrt(try_divide(sse, n_scored)) AS rmse",
    )


def read_current_errors(spark: SparkSession, output: str) -> DataFrame:
    """Read a monitoring stream's error metrics per period as of its last completed batch."""
    return read_current_metrics(spark, output).drop("error_sum", "sse")
