import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallyfit.models.diagnostics import leverage
from tallyfit.models.linear import LinearModel, least_squares, out_of_fold_prediction
from tallyfit.models.selection import backward_elimination, inflation_factors
from tallyfit.models.significance import f_test_p_value, t_test_p_value
from tallyfit.operators.moments import (
    Moments,
    Term,
    compute_moments_by_group,
    compute_moments,
)
from tallyfit.runtime import create_local_frame
from tests.brute_force import ReferenceRegression
from tests.support import assert_close, assert_same_rows, collect_as_pandas

PREDICTORS = ["a", "b", "c"]


@pytest.fixture
def rows(spark):
    return spark.range(60).selectExpr(
        "sin(id) AS a",
        "id / 10 AS b",
        "cos(id * id) AS c",
        "a + b AS total",
        "1 + 2 * a - b + sin(7 * id) AS y",
    )


def compute_dense_moments(matrix):
    centred = matrix - matrix.mean(axis=0)
    terms = tuple(Term(f"x{i}") for i in range(matrix.shape[1] - 1)) + (Term("y"),)
    return Moments(len(matrix), terms, matrix.mean(axis=0), centred.T @ centred)


def fit_with_spark_ml(df, **params):
    assembled_df = VectorAssembler(
        inputCols=PREDICTORS, outputCol="features"
    ).transform(df)
    estimator = LinearRegression(
        labelCol="y", solver="normal", tol=1e-14, maxIter=500, **params
    )
    return estimator.fit(assembled_df)


def test_least_squares_matches_spark_ml(spark, rows):
    spark_model = fit_with_spark_ml(rows)
    actual = collect_as_pandas(
        least_squares(
            compute_moments(rows, rows.columns), "y", PREDICTORS
        ).coefficients(spark)
    )
    assert_close(actual.estimate, [spark_model.intercept, *spark_model.coefficients])
    assert_close(
        actual.std_error, np.roll(spark_model.summary.coefficientStandardErrors, 1)
    )
    assert_close(actual.p_value, np.roll(spark_model.summary.pValues, 1), atol=1e-14)


@pytest.mark.parametrize("statistic", [1e-6, 0.3, 1.0, 1.9, 4.0, 7.5])
def test_p_values_match_closed_forms(statistic):
    assert_close(
        t_test_p_value(statistic, 1), 1 - 2 * math.atan(statistic) / math.pi, atol=0
    )
    for dof in (3, 500, 50_000, 10**8):
        assert_close(
            f_test_p_value(statistic, 2, dof),
            math.exp(-dof / 2 * math.log1p(2 * statistic / dof)),
            atol=0,
        )
    assert_close(
        t_test_p_value(statistic, 10**12),
        math.erfc(statistic / 2**0.5),
        rtol=1e-5,
        atol=0,
    )


def test_collinear_predictor_is_dropped_and_eliminated_first(spark, rows):
    fit = least_squares(compute_moments(rows, rows.columns), "y", ["a", "b", "total"])
    assert [term.name for term in fit.estimates] == ["a", "b"]
    assert {row.gvif for row in inflation_factors(spark, fit).collect()} == {None}
    assert backward_elimination(spark, fit).first() == ("a", 1, 1.0)


def test_perfect_fit_has_estimates_but_no_standard_errors(spark, rows):
    fit = least_squares(compute_moments(rows, rows.columns), "total", PREDICTORS)
    coefficients = collect_as_pandas(fit.coefficients(spark))
    assert_close(coefficients.estimate, [0, 1, 1, 0])
    assert coefficients.std_error.isna().all() and fit.r2 == 1


def test_deserialized_model_reports_status_for_unscorable_rows(spark):
    model = LinearModel.from_frame(
        LinearModel(1.0, {"x": 2.0}, {"kind": {"a": 0.0, "b": 5.0}}).to_frame(spark)
    )
    df = create_local_frame(
        spark,
        [(1, "a"), (1, "b"), (1, "c"), (None, "c"), (1, None)],
        "x int, kind string",
    )
    expected = [(3.0, "scored"), (8.0, "scored"), (None, "unseen_kind")]
    expected += [(None, "missing_input")] * 2
    assert_same_rows(df.select(model.prediction(), model.status()), expected)


def test_out_of_fold_predictions_are_null_with_single_fold(rows):
    single_fold_df = rows.selectExpr("*", "string(a > 0) AS kind", "1 AS fold")
    fold_moments = compute_moments_by_group(single_fold_df, ["a", "kind", "y"], "fold")
    prediction = out_of_fold_prediction(fold_moments, "fold", "y", ["a", "kind"])
    assert single_fold_df.select(prediction).distinct().collect() == [(None,)]


def test_high_cardinality_fit_matches_within_estimator(spark):
    df = spark.range(35_000).selectExpr(
        "sin(id) + id % 7 AS x",
        "string(10000 + id % 10000) AS area",
        "x + id % 10 + cos(id * id) AS y",
    )
    fit = least_squares(compute_moments(df, df.columns), "y", ["x", "area"])
    pdf = collect_as_pandas(
        df.withColumns({"fitted": fit.model.prediction(), "leverage": leverage(fit)})
    )
    groups = pdf.groupby("area")[["x", "y"]]
    means, sizes = groups.mean(), groups.size()
    demeaned = pdf[["x", "y"]] - groups.transform("mean")
    sum_sq_x = (demeaned.x**2).sum()
    slope = (demeaned.x * demeaned.y).sum() / sum_sq_x
    residuals = demeaned.y - slope * demeaned.x
    intercepts = means.y - slope * means.x
    level_variance_factors = (
        1 / sizes + 1 / sizes.iloc[0] + (means.x - means.x.iloc[0]) ** 2 / sum_sq_x
    )
    variances = (
        np.array([1 / sum_sq_x, *level_variance_factors[1:]])
        * (residuals**2).sum()
        / (35_000 - 10_001)
    )

    actual = collect_as_pandas(fit.coefficients(spark))
    assert_close(
        actual.estimate,
        [intercepts.iloc[0], slope, *(intercepts[1:] - intercepts.iloc[0])],
    )
    assert_close(actual.std_error[1:], np.sqrt(variances))
    assert_close(pdf.y - pdf.fitted, residuals)
    assert_close(pdf.leverage, 1 / pdf.area.map(sizes) + demeaned.x**2 / sum_sq_x)


@pytest.mark.parametrize(
    "order", ["x u v area side", "u area v x side", "side area x", "area"]
)
def test_terms_collinear_with_levels_are_dropped_in_predictor_order(spark, order):
    df = spark.range(200).selectExpr(
        "string(id % 9) AS area",
        "string(id % 9 IN (1, 4)) AS side",
        "sin(id) AS x",
        "if(id % 9 IN (2, 5), id % 9, 0) + x AS u",
        "pow(id % 9, 2) AS v",
        "x + id % 9 + cos(id * id) AS y",
    )
    fit = least_squares(compute_moments(df, df.columns), "y", order.split())
    reference = ReferenceRegression(
        collect_as_pandas(df).astype({"area": object, "side": object}),
        "y",
        order.split(),
    )
    actual = collect_as_pandas(fit.coefficients(spark)).dropna()
    assert list(actual.term) == reference.kept
    assert_close(
        actual[["estimate", "std_error"]].T, [reference.estimates, reference.std_errors]
    )
    assert_close(
        collect_as_pandas(df.select(leverage(fit).alias("hat"))).hat,
        np.sum(reference.q**2, axis=1),
    )
