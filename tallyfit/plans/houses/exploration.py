"""Exploratory analysis of house sales: distributions and relationships with price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.operators.boxplots import box_outliers, box_stats
from tallyfit.operators.correlation import correlation_matrix, screen_predictors
from tallyfit.operators.histograms import cell_grid, histogram, scatter_grid
from tallyfit.operators.profile import approximate_summary, summary
from tallyfit.operators.reshape import explode_columns, position_to_name
from tallyfit.plans.houses.cleaning import (
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    complete_sales,
    house_clean,
)

NUMERIC_PREDICTORS = tuple(name for name in NUMERIC_COLUMNS if name != LABEL)
# Grouping columns for the price box plots.
BOX_PLOT_CATEGORIES = (
    "grade",
    "bedrooms",
    "bathrooms",
    "floors",
    "sale_year",
    "sale_month",
    "sale_day",
    "renovated",
    "waterfront",
)
# A predictor passes screening if its absolute correlation with price exceeds this threshold.
SCREEN_THRESHOLD = 0.2
CELLS_PER_DEGREE = 64
SUMMARY_RANK_ERROR = 0.001
BOX_RANK_ERROR = 0.005
_BOX_KEYS = ("category", "level")


def screen_price_features(sales: DataFrame) -> DataFrame:
    """Screen the numeric predictors of cleaned sales by their correlation with price."""
    return screen_predictors(sales, NUMERIC_PREDICTORS, LABEL, SCREEN_THRESHOLD)


def compute_price_histogram(sales: DataFrame) -> DataFrame:
    """Compute the price histogram of cleaned sales."""
    return histogram(sales.withColumn("series", lit(0)), "series", LABEL).drop("series")


def compute_price_box_stats(
    sales: DataFrame, rank_error: float | None = None
) -> DataFrame:
    """Compute price box-plot statistics per category and level; exact if ``rank_error`` is None."""
    return _with_category_names(
        box_stats(_unpivot_categories(sales), _BOX_KEYS, LABEL, rank_error)
    )


def compute_price_geo_grid(sales: DataFrame) -> DataFrame:
    """Aggregate the prices of cleaned sales by geographic grid cell."""
    return cell_grid(sales, "lon", "lat", LABEL, CELLS_PER_DEGREE)


def house_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, min, max, exact quartiles and mean of every cleaned column."""
    return summary(house_clean(spark, data_dir).drop(KEY))


def approx_house_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the numeric columns, with approximate quartiles."""
    return approximate_summary(
        house_clean(spark, data_dir).drop(KEY), SUMMARY_RANK_ERROR
    )


def house_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the numeric columns over the complete sales."""
    return correlation_matrix(complete_sales(spark, data_dir), NUMERIC_COLUMNS)


def price_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric predictor's correlation with price and univariate least-squares fit."""
    return screen_price_features(house_clean(spark, data_dir))


def price_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30 by 30 histogram of each numeric predictor against price."""
    return scatter_grid(house_clean(spark, data_dir), NUMERIC_PREDICTORS, LABEL)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in 30 price bins of equal width."""
    return compute_price_histogram(house_clean(spark, data_dir))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact price box-plot statistics for every level of the nine categories."""
    return compute_price_box_stats(house_clean(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics using quantile sketches, which avoids shuffling the prices."""
    return compute_price_box_stats(house_clean(spark, data_dir), BOX_RANK_ERROR)


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale and category where the price is an outlier within its level."""
    outliers = box_outliers(
        _unpivot_categories(house_clean(spark, data_dir)), _BOX_KEYS, LABEL
    )
    return _with_category_names(outliers).select(
        KEY, *_BOX_KEYS, LABEL, "side", "fence"
    )


def price_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for each cell of a longitude/latitude grid."""
    return compute_price_geo_grid(house_clean(spark, data_dir))


def _unpivot_categories(sales: DataFrame) -> DataFrame:
    return sales.select(KEY, LABEL, explode_columns(BOX_PLOT_CATEGORIES, *_BOX_KEYS))


def _with_category_names(df: DataFrame) -> DataFrame:
    return df.withColumn("category", position_to_name("category", BOX_PLOT_CATEGORIES))
