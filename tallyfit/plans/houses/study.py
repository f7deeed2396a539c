"""Shared context for price models: a common train/test split of complete sales and result storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyfit.operators.encoding import collect_levels
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.splits import Split
from tallyfit.plans.houses.cleaning import KEY, LABEL, clean_complete_sales
from tallyfit.plans.houses.features import SEED, encode_sales, split_sales
from tallyfit.runtime import materialise, ensure_parallelism
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table, table_paths


@dataclass(frozen=True)
class StudyContext:
    """Complete sales, materialised for repeated reads, and the table store for model results."""

    store: TableStore
    sales: DataFrame
    seed: int = SEED

    @staticmethod
    def open(
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        output: str | None = None,
        settings: object = None,
        extra_inputs: Sequence[str] = (),
    ) -> StudyContext:
        """Start or resume a job on the ``houses`` table, which is cleaned once into ``sales``.

        Without an ``output`` the job cannot be resumed. The sales are then only checkpointed,
        and Spark cleans up the checkpoint once it is no longer referenced.
        """
        input_paths = table_paths(data_dir, "houses", *extra_inputs)
        store = TableStore.for_job(spark, job_name, output, input_paths, settings)
        sales_df = clean_complete_sales(
            ensure_parallelism(read_table(spark, data_dir, "houses"), KEY)
        )
        return StudyContext(
            store,
            store.write("sales", sales_df) if output else materialise(sales_df).frame,
        )

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @cached_property
    def split(self) -> Split:
        """The train/test split, with zipcode and month as categorical columns."""
        return split_sales(self.sales, self.seed)

    @cached_property
    def numeric_split(self) -> Split:
        """The same split, with all predictors numerically encoded."""
        return self.split.transform(self.as_numbers)

    @cached_property
    def months(self) -> list[str]:
        return collect_levels(self.sales, "sale_month")

    def as_numbers(self, sales_df: DataFrame) -> DataFrame:
        """Numerically encode the predictors of cleaned sales, using this study's month levels."""
        return encode_sales(sales_df, self.months)

    def publish(self, predict: Callable[[StudyContext], DataFrame]) -> DataFrame:
        """Write a model's ``predictions`` and per-subset ``metrics``; return the predictions."""
        predictions_df = self.store.table("predictions", lambda: predict(self))
        self.store.write(
            "metrics", regression_metrics(predictions_df, LABEL, by=["subset"])
        )
        return predictions_df


def build_predictions(split: Split, prediction: Column) -> DataFrame:
    """Return the key, price, subset and prediction for every sale in the split."""
    return split.rows.select(KEY, LABEL, "subset", prediction.alias("prediction"))
