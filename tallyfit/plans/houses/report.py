"""Exploratory analysis report for house sales, run as a single job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.numbers import format_plain_decimal
from tallyfit.operators.correlation import correlation_matrix
from tallyfit.operators.profile import SUMMARY_STATS, summary
from tallyfit.operators.reshape import union_with_source
from tallyfit.plans.houses.cleaning import (
    KEY,
    NUMERIC_COLUMNS,
    clean_sales,
    audit_conversions,
    is_complete,
)
from tallyfit.plans.houses.exploration import (
    compute_price_histogram,
    compute_price_box_stats,
    compute_price_geo_grid,
    screen_price_features,
)
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table, table_paths


def house_exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write seven exploration queries to tables of the same name and return their key statistics.

    Sales are cleaned once and written to ``house_clean``, which the downstream queries read.
    """
    store = TableStore.for_job(
        spark, "house-report", output, table_paths(data_dir, "houses")
    )
    raw_df = read_table(spark, data_dir, "houses")
    tables = store.tables(
        {
            "house_clean": lambda: clean_sales(raw_df),
            "house_conversion_audit": lambda: audit_conversions(raw_df),
        }
    )
    sales_df = tables["house_clean"]
    complete_df = sales_df.where(is_complete())
    tables |= store.tables(
        {
            "house_summary": lambda: summary(sales_df.drop(KEY)),
            "price_box_stats": lambda: compute_price_box_stats(sales_df),
            "house_correlation_matrix": lambda: correlation_matrix(
                complete_df, NUMERIC_COLUMNS
            ),
            "price_feature_screen": lambda: screen_price_features(sales_df),
            "price_histogram": lambda: compute_price_histogram(sales_df),
            "price_geo_grid": lambda: compute_price_geo_grid(sales_df),
        }
    )
    return _build_report_summary(tables)


def _build_report_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    audit_df = tables["house_conversion_audit"].selectExpr(
        "column_name", "missing_before AS before", "missing_after AS after"
    )
    numeric_stats_df = tables["house_summary"].where("kind = 'numeric'")
    box_stats_df = tables["price_box_stats"]
    geo_grid_df = tables["price_geo_grid"]
    sections = {
        "missing": audit_df.unpivot(
            "column_name", ["before", "after"], "item", "value"
        ),
        "summary": numeric_stats_df.unpivot(
            "column_name", SUMMARY_STATS, "item", "value"
        ),
        "correlation": tables["house_correlation_matrix"].select(
            "column_a", "column_b", "r"
        ),
        "scatter": tables["price_feature_screen"].selectExpr(
            "predictor", "'slope'", "slope"
        ),
        "histogram": tables["price_histogram"].selectExpr(
            "'price'", "string(bin)", "n"
        ),
        "box_median": box_stats_df.select(
            "category", format_plain_decimal("level"), "median"
        ),
        "map": geo_grid_df.selectExpr(
            "'price'", "concat(lon_cell, ',', lat_cell)", "mean_price"
        ),
    }
    aligned_sections = {
        name: df.toDF("variable", "item", "value") for name, df in sections.items()
    }
    return union_with_source("section", aligned_sections)
