import numpy as np
import pytest

from tallyfit.plans.houses import exploration, sql
from tallyfit.plans.houses.report import house_exploration_report
from tests.support import (
    Stopped,
    assert_close,
    collect_as_pandas,
    stop_before_publishing,
)

REPORT_TABLES = {
    "house_clean": sql.HOUSE_CLEAN,
    "house_conversion_audit": sql.HOUSE_CONVERSION_AUDIT,
    "house_summary": sql.HOUSE_SUMMARY,
    "house_correlation_matrix": sql.HOUSE_CORRELATION_MATRIX,
    "price_feature_screen": sql.PRICE_FEATURE_SCREEN,
    "price_histogram": sql.PRICE_HISTOGRAM,
    "price_box_stats": sql.PRICE_BOX_STATS,
    "price_geo_grid": sql.PRICE_GEO_GRID,
}


def assert_quartiles(values, row, rank_error):
    assert values.min() <= row.q1 <= row["median"] <= row.q3 <= values.max()
    for p, quantile in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
        assert (values < quantile).sum() <= (p + rank_error) * len(values) + 1
        assert (values <= quantile).sum() >= (p - rank_error) * len(values) - 1


def test_approx_summary_is_within_rank_error_bound(spark, larger_sample):
    sales = larger_sample.frame(sql.HOUSE_CLEAN)
    result = collect_as_pandas(
        exploration.approx_house_summary(spark, larger_sample.path), "column_name"
    )
    assert len(result) == 22
    for name, row in result.iterrows():
        values = sales[name].dropna()
        assert_close(
            row[["n", "minimum", "mean", "maximum"]],
            values.agg(["count", "min", "mean", "max"]),
        )
        assert_quartiles(values, row, 0.001)


def test_approx_box_stats_are_exact_given_their_quartiles(spark, tables):
    sales = tables.frame(sql.HOUSE_CLEAN).dropna(subset="price")
    result = collect_as_pandas(exploration.approx_box_stats(spark, tables.path))
    assert len(result) == len(tables.rows(sql.PRICE_BOX_STATS))
    for _, row in result.iterrows():
        levels = sales[row.category].astype(float)
        prices = sales.price[
            levels.isna() if np.isnan(row.level) else levels == row.level
        ]
        assert_quartiles(prices, row, 0.005)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        inliers = prices[prices.between(row.q1 - iqr_margin, row.q3 + iqr_margin)]
        assert (row.n, row.n_outliers) == (len(prices), len(prices) - len(inliers))
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())


def test_report_rerun_after_failure_writes_all_tables_and_returns_summary(
    spark, awkward, tmp_path
):
    with stop_before_publishing("price_histogram"), pytest.raises(Stopped):
        house_exploration_report(spark, awkward.path, str(tmp_path))
    assert not (tmp_path / "price_histogram").exists()
    summary_df = house_exploration_report(spark, awkward.path, str(tmp_path))
    for name, query in REPORT_TABLES.items():
        awkward.check(spark.read.parquet(f"{tmp_path}/{name}"), query)
    stat_columns = ["minimum", "q1", "median", "mean", "q3", "maximum"]
    sections = {
        "missing": f"""SELECT column_name, unnest(['before', 'after']),
            unnest([missing_before, missing_after]) FROM ({sql.HOUSE_CONVERSION_AUDIT})""",
        "summary": f"""SELECT column_name, unnest({stat_columns}), unnest([{", ".join(stat_columns)}])
            FROM ({sql.HOUSE_SUMMARY}) WHERE kind = 'numeric'""",
        "correlation": f"SELECT column_a, column_b, r FROM ({sql.HOUSE_CORRELATION_MATRIX})",
        "scatter": f"SELECT predictor, 'slope', slope FROM ({sql.PRICE_FEATURE_SCREEN})",
        "histogram": f"SELECT 'price', bin, n FROM ({sql.PRICE_HISTOGRAM})",
        "box_median": f"SELECT category, printf('%g', level), median FROM ({sql.PRICE_BOX_STATS})",
        "map": f"""SELECT 'price', lon_cell || ',' || lat_cell, mean_price
            FROM ({sql.PRICE_GEO_GRID})""",
    }
    expected = " UNION ALL ".join(
        f"""SELECT '{name}' AS section, #1 AS variable, #2::VARCHAR AS item, #3::DOUBLE AS value
        FROM ({query})"""
        for name, query in sections.items()
    )
    awkward.check(summary_df, expected)
