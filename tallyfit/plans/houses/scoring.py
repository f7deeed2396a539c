"""Persist the final linear model and score new sales with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyfit.models.linear import LinearModel
from tallyfit.plans.houses.cleaning import LABEL, clean_sales, complete_sales
from tallyfit.plans.houses.linear import FINAL_PREDICTORS, fit_price_ols
from tallyfit.plans.houses.loading import parse_sale_lines
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table, table_paths


def save_price_model(spark: SparkSession, data_dir: str, output: str) -> None:
    """Fit the final model on all complete sales and save it with its category levels."""
    store = TableStore.for_job(
        spark, "price-model", output, table_paths(data_dir, "houses")
    )
    store.table(
        "weights",
        lambda: fit_price_ols(
            complete_sales(spark, data_dir), FINAL_PREDICTORS
        ).model.to_frame(spark),
    )


def load_price_model(spark: SparkSession, model_dir: str) -> LinearModel:
    """Load the model saved by :func:`save_price_model`."""
    return LinearModel.from_frame(TableStore(spark, model_dir).read("weights"))


def score_sale_lines(lines_df: DataFrame, model: LinearModel) -> DataFrame:
    """Parse, clean and score CSV lines from a batch or streaming DataFrame.

    The ``status`` column gives the reason for a null prediction.
    """
    sales_df = clean_sales(parse_sale_lines(lines_df))
    return sales_df.withColumns(
        {"status": model.status(), "prediction": model.prediction()}
    )


def house_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model, reload it and score the input CSV lines.

    Writes ``model``, ``scored_sales`` and ``status_counts``.
    """
    input_paths = table_paths(data_dir, "houses", "house_lines")
    store = TableStore.for_job(spark, "price-scoring", output, input_paths)
    save_price_model(spark, data_dir, store.path("model"))
    model = load_price_model(spark, store.path("model"))
    predictions_df = score_sale_lines(read_table(spark, data_dir, "house_lines"), model)
    scored_df = store.write(
        "scored_sales", predictions_df.select("line_id", LABEL, "status", "prediction")
    )
    store.write("status_counts", scored_df.groupBy("status").agg(count("*").alias("n")))
    return scored_df
