"""Feature encoding, the 80/20 train/test split and cross-validation folds for the price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from tallyfit.functions.hashing import assign_fold
from tallyfit.operators.encoding import indicator_slots, collect_levels, ordinal_code
from tallyfit.operators.moments import Moments, compute_moments
from tallyfit.operators.splits import Split, exact_split
from tallyfit.plans.houses.cleaning import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    PREDICTORS,
    complete_sales,
)
from tallyfit.sources.tables import read_table

TRAIN_FRACTION = 0.8
SEED = 123
FOLD_COUNTS = (5, 10)


def split_sales(sales: DataFrame, seed: int = SEED) -> Split:
    """Return an exact, deterministic 80/20 train/test split by ``sale_id``."""
    return exact_split(sales, KEY, TRAIN_FRACTION, seed)


def encode_sales(sales: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Cast the zipcode of cleaned sales to an integer and ordinal-encode the month.

    The code is the month's position in ``months``, which defaults to the months in ``sales``.
    """
    month_code = ordinal_code(
        "sale_month", collect_levels(sales, "sale_month") if months is None else months
    )
    return with_numeric_zipcode(sales).withColumn("sale_month", month_code)


def compute_encoded_moments(sales: DataFrame) -> Moments:
    """Compute the moments of :func:`encode_sales` output without a pass to collect the months."""
    moments = compute_moments(with_numeric_zipcode(sales), [*PREDICTORS, LABEL])
    return moments.with_ordinal_codes("sale_month")


def with_numeric_zipcode(sales: DataFrame) -> DataFrame:
    """Cast the zipcode to an integer so that it is treated as numeric rather than categorical."""
    return sales.withColumn("zipcode", expr("int(zipcode)"))


def house_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sale to train or test in an exact, deterministic 80/20 split."""
    return split_sales(read_table(spark, data_dir, "houses").select(KEY)).rows


def house_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sale to a fold for both 5-fold and 10-fold cross-validation."""
    folds = [
        struct(
            lit(n_folds).alias("n_folds"), assign_fold(KEY, n_folds, SEED).alias("fold")
        )
        for n_folds in FOLD_COUNTS
    ]
    return read_table(spark, data_dir, "houses").select(KEY, inline(array(*folds)))


def house_dummy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode the zipcode and month of the complete sales, dropping the baseline level."""
    return indicator_slots(complete_sales(spark, data_dir), KEY, CATEGORICAL_COLUMNS)


def house_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete sale's price and its 23 predictors as an array of doubles."""
    features_sql = ", ".join(f"double({name})" for name in PREDICTORS)
    sales = encode_sales(complete_sales(spark, data_dir))
    return sales.selectExpr(KEY, LABEL, f"array({features_sql}) AS features")
