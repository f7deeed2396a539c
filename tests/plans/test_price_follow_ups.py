"""Tests for jobs downstream of price model selection: champion, backtest and remedial study."""

import numpy as np
import pytest

from tallyfit.plans.houses.backtest import house_price_backtest
from tallyfit.plans.houses.cleaning import house_clean
from tallyfit.plans.houses.linear import FINAL_PREDICTORS
from tallyfit.plans.houses.remedies import house_remedial_study
from tests.brute_force import ReferenceRegression, rmse, expected_scored_sales
from tests.support import assert_close, collect_as_pandas


def test_backtest_trains_on_expanding_window_and_scores_later_periods(spark, tables):
    sales = tables.complete_sales
    period = sales.sale_year.map("{:04d}-".format) + sales.sale_month
    expected = []
    for cutoff in sorted(set(period)):
        train = sales[period <= cutoff]
        with np.errstate(all="ignore"):
            fit = ReferenceRegression(train, "price", FINAL_PREDICTORS)
        errors_by_period = (fit.predict(sales) - sales.price)[period > cutoff].groupby(
            period
        )
        for test_period, errors in errors_by_period if fit.df > 0 else ():
            horizon = int(
                (np.datetime64(test_period) - np.datetime64(cutoff)).astype(int)
            )
            scores = (
                [errors.mean(), (errors**2).mean() ** 0.5]
                if errors.count()
                else [None] * 2
            )
            sizes = len(train), len(errors), int(errors.count())
            expected.append((cutoff, test_period, horizon, *sizes, *scores))
    actual = sorted(house_price_backtest(spark, tables.path).collect())
    assert [row[:6] for row in actual] == [row[:6] for row in expected]
    assert_close([row[6:] for row in actual], [row[6:] for row in expected], atol=0.01)


def huber_loss(errors, threshold):
    clipped_errors = np.minimum(np.abs(errors), threshold)
    return np.sum(clipped_errors * (np.abs(errors) - clipped_errors / 2))


def test_remedial_study_fits_log_price_and_minimises_huber_loss(
    spark, tables, tmp_path
):
    result = collect_as_pandas(
        house_remedial_study(spark, tables.path, str(tmp_path)), "sale_id"
    )
    sales = tables.complete_sales
    train = sales[result.subset == "train"]
    positive_train = train[train.price > 0]
    ols_fit = ReferenceRegression(train, "price", FINAL_PREDICTORS)
    log_fit = ReferenceRegression(
        positive_train.assign(price=np.log(positive_train.price)),
        "price",
        FINAL_PREDICTORS,
    )
    threshold = 1.345 / 0.6745 * ols_fit.residuals.abs().median()
    assert_close(result.pred_log, np.exp(log_fit.predict(sales)))
    assert_close(result.threshold, threshold)
    assert result.pred_robust.isna().equals(ols_fit.predict(sales).isna())

    errors = ols_fit.residuals.to_numpy()
    for _ in range(20_000):
        errors = errors - ols_fit.q @ (
            np.clip(errors, -threshold, threshold) @ ols_fit.q
        )
    actual_loss = huber_loss(train.price - result.pred_robust[train.index], threshold)
    assert_close(actual_loss, huber_loss(errors, threshold), rtol=1e-5)

    metrics = collect_as_pandas(
        spark.read.parquet(f"{tmp_path}/metrics"), "model", "subset"
    ).rmse
    test = result[result.subset == "test"].dropna()
    assert len(metrics) == 6
    assert_close(metrics["robust", "test"], rmse(test.price, test.pred_robust))
    estimates = collect_as_pandas(
        spark.read.parquet(f"{tmp_path}/coefficients"), "model", "term"
    ).estimate
    assert_close(estimates["log"][log_fit.kept], log_fit.estimates)
