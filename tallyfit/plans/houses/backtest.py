"""Backtest that measures how quickly the linear price model degrades over time."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from tallyfit.models.linear import LinearModel, least_squares
from tallyfit.operators.joins import lookup
from tallyfit.operators.moments import compute_moments_by_group
from tallyfit.plans.houses.cleaning import LABEL, complete_sales
from tallyfit.plans.houses.linear import FINAL_PREDICTORS
from tallyfit.runtime import create_local_frame, measure_size

_NUMERIC_FEATURES = [name for name in FINAL_PREDICTORS if name != "zipcode"]


def house_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the final linear model at the end of every month, and score it on each later month.

    Return one row per fit and later month, with the bias and RMSE over sales whose zipcode was
    seen in training. Fits with no residual degrees of freedom are skipped. One pass computes the
    monthly moments for all fits, and a second pass computes all scores.
    """
    month_index = expr("sale_year * 12 + int(sale_month) - 1")
    sales = complete_sales(spark, data_dir).select(
        *FINAL_PREDICTORS, LABEL, month_index.alias("month")
    )
    monthly_moments = compute_moments_by_group(
        sales, [*FINAL_PREDICTORS, LABEL], "month"
    )
    models, month_pairs = {}, []
    for fit_month, cumulative_moments in zip(
        monthly_moments, accumulate(monthly_moments.values())
    ):
        fit = least_squares(cumulative_moments, LABEL, FINAL_PREDICTORS)
        if fit.df > 0:
            models[fit_month] = fit.model
            month_pairs += [
                (
                    fit_month,
                    test_month,
                    _format_period(fit_month),
                    _format_period(test_month),
                    test_month - fit_month,
                    fit.n,
                    test_moments.n,
                )
                for test_month, test_moments in monthly_moments.items()
                if test_month > fit_month
            ]
    schema = """fitted int, month int, fit_period string, sale_period string, months_ahead int,
        n_train bigint, n bigint"""
    return (
        create_local_frame(spark, month_pairs, schema)
        .join(_compute_backtest_errors(sales, models), ["fitted", "month"], "left")
        .fillna(0, "n_scored")
        .drop("fitted", "month")
    )


def _format_period(month_index: int) -> str:
    return f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"


def _compute_backtest_errors(
    sales: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Join each sale to the earlier models trained on its zipcode, and aggregate the errors."""
    rows = [
        (
            zipcode,
            fit_month,
            model.intercept + offset,
            [model.slopes[name] for name in _NUMERIC_FEATURES],
        )
        for fit_month, model in models.items()
        for zipcode, offset in model.offsets["zipcode"].items()
    ]
    schema = "zipcode string, fitted int, base double, slopes array<double>"
    coefficients = measure_size(create_local_frame(sales.sparkSession, rows, schema))
    dot_product_sql = " + ".join(
        f"slopes[{i}] * {name}" for i, name in enumerate(_NUMERIC_FEATURES)
    )
    return (
        lookup(sales, coefficients, "zipcode")
        .where("fitted < month")
        .withColumn("error", expr(f"base + {dot_product_sql} - {LABEL}"))
        .groupBy("fitted", "month")
        .agg(
            count("*").alias("n_scored"),
            avg("error").alias("bias"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
