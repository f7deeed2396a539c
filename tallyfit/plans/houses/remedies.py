"""Remedial measures for heteroscedasticity and outliers in the linear price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, log

from tallyfit.models.robust import huber_regression, huber_threshold
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.reshape import union_with_source
from tallyfit.plans.houses.cleaning import KEY, LABEL
from tallyfit.plans.houses.linear import FINAL_PREDICTORS, fit_price_ols
from tallyfit.plans.houses.study import StudyContext
from tallyfit.runtime import run_parallel

# A Huber threshold below one cent means OLS fits most sales exactly, so the robust fit is skipped.
MIN_THRESHOLD = 0.01
_OUTPUT_TABLES = ("predictions", "coefficients", "metrics")


def house_remedial_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every sale with log-price and Huber regressions on the final model's predictors.

    The log model handles errors that grow with price. The Huber model penalises residuals beyond
    ``threshold`` linearly. Writes ``coefficients``, ``metrics`` (in price units, with an OLS
    baseline) and ``predictions``, and returns the predictions.
    """
    study = StudyContext.open(spark, "remedial-study", data_dir, output)
    if all(map(study.store.has, _OUTPUT_TABLES)):
        return study.store.read("predictions")
    train_df = study.split.train
    log_train_df = train_df.where(col(LABEL) > 0).withColumn(LABEL, log(LABEL))
    ols_fit, log_fit = run_parallel(
        spark,
        lambda: fit_price_ols(train_df, FINAL_PREDICTORS),
        lambda: fit_price_ols(log_train_df, FINAL_PREDICTORS),
    )
    threshold = huber_threshold(train_df, ols_fit)
    robust_model = ols_fit.model
    if (threshold or 0.0) >= MIN_THRESHOLD:
        robust_model = huber_regression(train_df, ols_fit, threshold)

    prediction_cols = {
        "least_squares": ols_fit.model.prediction(),
        "log": exp(log_fit.model.prediction()),
        "robust": robust_model.prediction(),
    }
    scored_df = study.split.rows.withColumns(prediction_cols)
    predictions_df = scored_df.select(
        KEY,
        LABEL,
        "subset",
        col("log").alias("pred_log"),
        lit(threshold).cast("double").alias("threshold"),
        col("robust").alias("pred_robust"),
    )
    unpivoted_df = scored_df.unpivot(
        [LABEL, "subset"], list(prediction_cols), "model", "prediction"
    )
    coefficients = {
        "log": log_fit.model.listing(spark),
        "robust": robust_model.listing(spark),
    }
    table_builders = {
        "predictions": lambda: predictions_df,
        "coefficients": lambda: union_with_source("model", coefficients),
        "metrics": lambda: regression_metrics(
            unpivoted_df, LABEL, by=["model", "subset"]
        ),
    }
    return study.store.tables(table_builders)["predictions"]
