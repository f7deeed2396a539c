"""Streaming jobs that score house sales and incrementally refit the linear price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyfit.functions.dates import format_year_month
from tallyfit.models.linear import least_squares
from tallyfit.operators.moments import Moments, compute_moments
from tallyfit.plans.houses.cleaning import LABEL, clean_complete_sales
from tallyfit.plans.houses.linear import FINAL_PREDICTORS
from tallyfit.plans.houses.scoring import load_price_model, score_sale_lines
from tallyfit.sources.store import SnapshotTable, TableStore
from tallyfit.streaming.errors import update_error_metrics
from tallyfit.streaming.running import (
    METRICS_TABLE,
    Pace,
    read_current_metrics,
    start,
    read_line_stream,
    read_table_stream,
)


def start_house_scoring(
    spark: SparkSession,
    sale_files: str,
    model_dir: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score incoming CSV sales with a saved model and track its error per sale month.

    Every sale is appended to ``scored_sales``, with one partition per batch.
    """
    store = TableStore(spark, output)
    metrics_table = SnapshotTable(store, METRICS_TABLE, keep=pace.keep_snapshots)
    period = format_year_month(col("sale_year"), col("sale_month"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = store.write(f"scored_sales/batch={batch_id}", batch_df)
        metrics_table.advance(
            batch_id,
            lambda previous_df: update_error_metrics(
                scored_df, "sale_period", LABEL, previous_df
            ),
        )

    lines = read_line_stream(spark, sale_files, pace)
    model = load_price_model(spark, model_dir)
    sales = score_sale_lines(lines, model).withColumn("sale_period", period)
    return start(sales.writeStream.foreachBatch(process_batch), store, pace)


def start_price_model_refresh(
    spark: SparkSession, house_files: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally refit the final linear model on all complete sales received so far.

    Only the moments are persisted between batches, so no sale is read twice. They cover every
    zipcode, so the reference level can change when a lower zipcode first appears.
    """
    store = TableStore(spark, output)
    moments_table = SnapshotTable(store, "moments", keep=pace.keep_snapshots)
    metrics_table = SnapshotTable(store, METRICS_TABLE, keep=pace.keep_snapshots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_moments(previous_df: DataFrame | None) -> DataFrame:
            previous_moments = (
                Moments() if previous_df is None else Moments.from_frame(previous_df)
            )
            return (
                previous_moments + compute_moments(batch_df, [*FINAL_PREDICTORS, LABEL])
            ).to_frame(spark)

        moments = Moments.from_frame(moments_table.advance(batch_id, merge_moments))
        fit = least_squares(moments, LABEL, FINAL_PREDICTORS)
        metrics_table.publish(batch_id, lambda: fit.coefficients(spark))

    sales = clean_complete_sales(read_table_stream(spark, house_files, "houses", pace))
    return start(
        sales.select(*FINAL_PREDICTORS, LABEL).writeStream.foreachBatch(process_batch),
        store,
        pace,
    )


def read_current_price_model(spark: SparkSession, output: str) -> DataFrame:
    """Read the coefficients fitted on the ``n`` sales up to the last completed batch."""
    return (
        read_current_metrics(spark, output)
        .orderBy("ordinal")
        .select("term", "n", "estimate")
    )
