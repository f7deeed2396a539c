"""Linear price models. Moments are computed in a single pass and reused for every refit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.hashing import assign_fold
from tallyfit.models import diagnostics
from tallyfit.models.linear import (
    LeastSquaresFit,
    least_squares,
    out_of_fold_prediction,
)
from tallyfit.models.selection import ablation, backward_elimination, inflation_factors
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.moments import compute_moments_by_group, compute_moments
from tallyfit.operators.reshape import union_with_source
from tallyfit.plans.houses.cleaning import KEY, LABEL, PREDICTORS, complete_sales
from tallyfit.plans.houses.features import SEED, compute_encoded_moments
from tallyfit.plans.houses.study import StudyContext
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import table_paths

CV_FOLDS = 5
NUM_INFLUENTIAL_SALES = 20


def _exclude(names: Sequence[str], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in names if name not in excluded)


# Three nested models. The full model drops redundant predictors, the reduced model also drops those
# collinear with zipcode and month, and the final model also drops those with little predictive value.
FULL_PREDICTORS = _exclude(PREDICTORS, "sqft_living", "yr_built", "yr_renovated")
REDUCED_PREDICTORS = _exclude(FULL_PREDICTORS, "lat", "lon", "sale_year")
FINAL_PREDICTORS = _exclude(REDUCED_PREDICTORS, "sqft_lot15", "sale_day", "sale_month")
MODEL_PREDICTORS = {
    "full": FULL_PREDICTORS,
    "reduced": REDUCED_PREDICTORS,
    "final": FINAL_PREDICTORS,
}


def fit_price_ols(sales: DataFrame, predictors: Sequence[str]) -> LeastSquaresFit:
    """Fit an ordinary least squares regression of price on ``predictors``."""
    return least_squares(
        compute_moments(sales, [*predictors, LABEL]), LABEL, predictors
    )


def fit_nested_models(sales: DataFrame) -> dict[str, LeastSquaresFit]:
    """Fit the full, reduced and final models in a single pass over the sales."""
    moments = compute_moments(sales, [*FULL_PREDICTORS, LABEL])
    return {
        name: least_squares(moments, LABEL, predictors)
        for name, predictors in MODEL_PREDICTORS.items()
    }


def price_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient table of the full model."""
    return (
        fit_price_ols(complete_sales(spark, data_dir), FULL_PREDICTORS)
        .coefficients(spark)
        .drop("ordinal", "n")
    )


def price_ols_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the full, reduced and final models."""
    fits = fit_nested_models(complete_sales(spark, data_dir))
    return union_with_source(
        "model", {name: fit.summary(spark) for name, fit in fits.items()}
    )


def price_ols_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all 23 numeric predictors, flagging linearly dependent ones instead of failing."""
    fit = least_squares(
        compute_encoded_moments(complete_sales(spark, data_dir)), LABEL, PREDICTORS
    )
    return fit.coefficients(spark).selectExpr(
        "term", "ordinal", "ordinal > 0 AND estimate IS NULL AS aliased", "estimate"
    )


def price_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variance inflation factors before and after dropping the coordinates and year."""
    return _build_vif_table(spark, fit_nested_models(complete_sales(spark, data_dir)))


def price_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete sale's residual, leverage and influence in the full model."""
    sales = complete_sales(spark, data_dir)
    return diagnostics.residual_diagnostics(
        sales, fit_price_ols(sales, FULL_PREDICTORS), KEY
    )


def price_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for the full model's standardised residuals."""
    return diagnostics.normal_qq(
        price_ols_diagnostics(spark, data_dir), "std_residual", KEY
    )


def price_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and exact quartiles of the residuals of the three nested models."""
    sales = complete_sales(spark, data_dir)
    return diagnostics.residual_quartiles(sales, fit_nested_models(sales))


def price_residual_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full model's residuals and their spread across 30 bins of fitted price."""
    sales = complete_sales(spark, data_dir)
    return diagnostics.residual_trends(
        sales, fit_price_ols(sales, FULL_PREDICTORS), KEY
    )


def price_influential_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 sales with the largest Cook's distance in the full model."""
    sales = complete_sales(spark, data_dir)
    return diagnostics.most_influential_rows(
        sales, fit_price_ols(sales, FULL_PREDICTORS), KEY, NUM_INFLUENTIAL_SALES
    )


def price_model_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model as a human-readable equation."""
    return fit_price_ols(complete_sales(spark, data_dir), FINAL_PREDICTORS).equation(
        spark
    )


def price_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which predictors of the reduced model are retained by backward elimination."""
    return backward_elimination(
        spark, fit_price_ols(complete_sales(spark, data_dir), REDUCED_PREDICTORS)
    )


def price_term_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in R2 when each predictor is removed from the reduced model."""
    return ablation(
        spark, fit_price_ols(complete_sales(spark, data_dir), REDUCED_PREDICTORS)
    )


def price_metrics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's error metrics for each construction grade."""
    sales = complete_sales(spark, data_dir)
    predictions = sales.withColumn(
        "prediction", fit_price_ols(sales, FINAL_PREDICTORS).model.prediction()
    )
    return regression_metrics(predictions, LABEL, by=["grade"]).drop(
        "n_scored", "n_unscored", "bias"
    )


def price_ols_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run 5-fold cross-validation of the final model and return the out-of-fold predictions.

    Writes the ``predictions`` and per-fold ``metrics`` tables.
    """
    store = TableStore.for_job(
        spark, "linear-cross-validation", output, table_paths(data_dir, "houses")
    )

    def predict_out_of_fold() -> DataFrame:
        sales = complete_sales(spark, data_dir).withColumn(
            "fold", assign_fold(KEY, CV_FOLDS, SEED)
        )
        fold_moments = compute_moments_by_group(
            sales, [*FINAL_PREDICTORS, LABEL], "fold"
        )
        prediction = out_of_fold_prediction(
            fold_moments, "fold", LABEL, FINAL_PREDICTORS
        )
        return sales.select(KEY, LABEL, "fold", prediction.alias("prediction"))

    predictions = store.table("predictions", predict_out_of_fold)
    store.write("metrics", regression_metrics(predictions, LABEL, by=["fold"]))
    return predictions


def house_linear_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the three nested models on the training set, run diagnostics, and score every sale.

    Writes ``coefficients``, ``summaries``, ``diagnostics``, ``inflation_factors``, the final
    model's ``equation`` and ``metrics``, and ``predictions``, which is also returned.
    """
    study = StudyContext.open(spark, "linear-study", data_dir, output)
    split = study.split
    fits = fit_nested_models(split.train)
    prediction_cols = [
        fit.model.prediction().alias(f"pred_{name}") for name, fit in fits.items()
    ]
    predictions = split.rows.select(KEY, LABEL, "subset", *prediction_cols)

    def union_model_tables(
        build_table: Callable[[LeastSquaresFit, SparkSession], DataFrame],
    ) -> DataFrame:
        return union_with_source(
            "model", {name: build_table(fit, spark) for name, fit in fits.items()}
        )

    table_builders = {
        "predictions": lambda: predictions,
        "diagnostics": lambda: diagnostics.residual_diagnostics(
            split.train, fits["full"], KEY
        ),
        "metrics": lambda: regression_metrics(
            predictions, LABEL, "pred_final", by=["subset"]
        ),
        "coefficients": lambda: union_model_tables(LeastSquaresFit.coefficients),
        "summaries": lambda: union_model_tables(LeastSquaresFit.summary),
        "inflation_factors": lambda: _build_vif_table(spark, fits),
        "equation": lambda: fits["final"].equation(spark),
    }
    return study.store.tables(table_builders)["predictions"]


def _build_vif_table(
    spark: SparkSession, fits: dict[str, LeastSquaresFit]
) -> DataFrame:
    vif_by_model = {
        name: inflation_factors(spark, fits[name]) for name in ("full", "reduced")
    }
    return union_with_source("model", vif_by_model)
