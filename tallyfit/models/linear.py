"""Least-squares fitting from moments, and linear model scoring with column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tallyfit.functions.literals import lookup_number, sql_double
from tallyfit.functions.names import quoted
from tallyfit.models.design import Design, solve_least_squares
from tallyfit.models.significance import t_test_p_value
from tallyfit.operators.moments import Moments, Term
from tallyfit.runtime import create_local_frame

INTERCEPT = "intercept"
# An unexplained fraction of the label's variance below this is treated as rounding error.
RESIDUAL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """Scoring parameters: a slope per numeric predictor and an offset per known category level."""

    intercept: float | None
    slopes: Mapping[str, float]
    offsets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the prediction column, which is null for null inputs or unseen levels."""
        slopes = sorted(self.slopes.items())
        slope_exprs = [
            f"{sql_double(slope)} * {quoted(name)}" for name, slope in slopes
        ]
        offset_cols = [
            lookup_number(self.offsets[name], name) for name in sorted(self.offsets)
        ]
        return sum(
            offset_cols, expr(" + ".join([sql_double(self.intercept), *slope_exprs]))
        )

    def status(self) -> Column:
        """Return each row's scoring status: ``missing_input``, ``unseen_<name>`` or ``scored``."""
        null_checks = [
            f"{quoted(name)} IS NULL" for name in (*self.slopes, *self.offsets)
        ]
        status = when(expr(" OR ".join(["false", *null_checks])), "missing_input")
        for name in sorted(self.offsets):
            offset = lookup_number(self.offsets[name], name)
            status = status.when(offset.isNull(), f"unseen_{name}")
        return status.otherwise("scored")

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``estimate``, which is 0 for a baseline level."""
        rows = [(INTERCEPT, self.intercept), *self.slopes.items()]
        for name, offsets in self.offsets.items():
            rows += [
                (Term(name, level).name, offset) for level, offset in offsets.items()
            ]
        return create_local_frame(spark, rows, "term string, estimate double")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model, including its category levels, to a single-row DataFrame."""
        return create_local_frame(
            spark,
            [(self.intercept, self.slopes, self.offsets)],
            "intercept double, slopes map<string, double>, "
            "offsets map<string, map<string, double>>",
        )

    @staticmethod
    def from_frame(model_df: DataFrame) -> LinearModel:
        return LinearModel(**model_df.first().asDict())


@dataclass(frozen=True, eq=False)
class LeastSquaresFit:
    """A least-squares fit with an intercept.

    ``terms`` lists every column of the design matrix; ``estimates`` omits the collinear ones.
    """

    moments: Moments
    label: str
    predictors: tuple[str, ...]
    terms: tuple[Term, ...]
    design: Design
    estimates: Mapping[Term, float]
    intercept: float | None
    sst: float
    sse: float

    @property
    def n(self) -> int:
        return self.moments.n

    @property
    def n_terms(self) -> int:
        """The number of estimated coefficients, including the intercept."""
        return len(self.estimates) + 1 if self.n else 0

    @property
    def df(self) -> int:
        return self.n - self.n_terms

    @property
    def sigma2(self) -> float | None:
        return self.sse / self.df if self.df > 0 else None

    @property
    def r2(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst else None

    @property
    def model(self) -> LinearModel:
        """The scoring model. Baseline levels and collinear terms get a coefficient of 0."""
        slopes, offsets = {}, {}
        for name in self.predictors:
            if self.moments.is_numeric(name):
                slopes[name] = self.estimates.get(Term(name), 0.0)
            else:
                levels = self.moments.levels(name)
                offsets[name] = {
                    level: self.estimates.get(Term(name, level), 0.0)
                    for level in levels
                }
        return LinearModel(self.intercept, slopes, offsets)

    def without(self, *excluded: str) -> LeastSquaresFit:
        """Refit without the given predictors, reusing the moments instead of rescanning data."""
        remaining_predictors = [
            name for name in self.predictors if name not in excluded
        ]
        return least_squares(self.moments, self.label, remaining_predictors)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, in order, with its estimate and classical t-test.

        Collinear terms have a null estimate and null test statistics. If the residual variance
        is zero or undefined, only the estimates are reported.
        """
        intercept_variance, unscaled_variances = self.design.spreads()
        term_stats = [(INTERCEPT, self.intercept, intercept_variance)]
        term_stats += [
            (term.name, self.estimates.get(term), unscaled_variances.get(term))
            for term in self.terms
        ]
        rows = [
            (
                name,
                ordinal,
                self.n,
                estimate,
                *self._t_test(estimate, unscaled_variance),
            )
            for ordinal, (name, estimate, unscaled_variance) in enumerate(term_stats)
        ]
        return create_local_frame(
            spark,
            rows,
            "term string, ordinal int, n bigint, estimate double, std_error double, "
            "t_value double, p_value double",
        )

    def _t_test(
        self, estimate: float | None, unscaled_variance: float | None
    ) -> tuple[float | None, ...]:
        if estimate is None or not self.sigma2:
            return None, None, None
        std_error = math.sqrt(self.sigma2 * unscaled_variance)
        return (
            std_error,
            estimate / std_error,
            t_test_p_value(estimate / std_error, self.df),
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row of goodness-of-fit statistics; any that would divide by zero are null."""
        sigma2 = self.sigma2
        sigma = None
        adj_r2 = None
        f_value = None
        if sigma2 is not None:
            sigma = math.sqrt(sigma2)
            adj_r2 = 1 - sigma2 * (self.n - 1) / self.sst if self.sst else None
        if sigma2 and self.estimates:
            f_value = (self.sst - self.sse) / len(self.estimates) / sigma2
        return create_local_frame(
            spark,
            [(self.n, self.n_terms, self.df, self.r2, adj_r2, sigma, sigma2, f_value)],
            "n bigint, n_terms int, df bigint, r2 double, adj_r2 double, sigma double, "
            "sigma2 double, f_value double",
        )

    def equation(self, spark: SparkSession) -> DataFrame:
        """Return one row with the fitted equation as text, such as ``Y = 12.5 + -3.25bedrooms``."""
        text = None
        if self.intercept is not None:
            terms = [
                _format_six_decimals(value) + term.name
                for term, value in self.estimates.items()
            ]
            text = " + ".join([f"Y = {_format_six_decimals(self.intercept)}", *terms])
        return create_local_frame(
            spark, [(self.n_terms, text)], "n_terms int, equation string"
        )


def least_squares(
    moments: Moments, label: str, predictors: Sequence[str]
) -> LeastSquaresFit:
    """Regress the label on the predictors, with an intercept.

    Categorical predictors are dummy-encoded, with the first level as the baseline. A term that is
    a linear combination of earlier terms is dropped instead of causing the fit to fail.
    """
    terms = tuple(term for name in predictors for term in design_terms(moments, name))
    solution = solve_least_squares(moments, label, terms)
    estimates = {
        term: solution.estimates[term] for term in terms if term in solution.estimates
    }
    sst = float(moments.select([Term(label)]).deviation[0] ** 2 * moments.n)
    is_perfect_fit = (
        solution.unexplained <= RESIDUAL_TOLERANCE or moments.n <= len(estimates) + 1
    )
    return LeastSquaresFit(
        moments=moments,
        label=label,
        predictors=tuple(predictors),
        terms=terms,
        design=solution.design,
        estimates=estimates,
        intercept=solution.intercept if moments.n else None,
        sst=sst,
        sse=0.0 if is_perfect_fit else sst * solution.unexplained,
    )


def design_terms(moments: Moments, predictor: str) -> list[Term]:
    """Return the columns a predictor contributes to a design matrix with an intercept."""
    if moments.is_numeric(predictor):
        return [Term(predictor)]
    levels = moments.levels(predictor)
    if moments.n and not levels:
        raise KeyError(f"the moments do not cover {predictor}")
    return [Term(predictor, level) for level in levels[1:]]


def out_of_fold_prediction(
    moments_by_fold: Mapping[int, Moments],
    fold_col: str,
    label: str,
    predictors: Sequence[str],
) -> Column:
    """Predict each row with a least-squares model fitted on all folds except its own."""
    predictions = [
        when(
            col(fold_col) == held_out,
            least_squares(train_moments, label, predictors).model.prediction(),
        )
        for held_out, train_moments in out_of_fold_moments(moments_by_fold).items()
    ]
    return coalesce(*predictions, expr(sql_double(None)))


def out_of_fold_moments(moments_by_fold: Mapping[int, Moments]) -> dict[int, Moments]:
    """Return, for each fold, the combined moments of all other folds."""
    return {
        held_out: sum(
            (moments for fold, moments in moments_by_fold.items() if fold != held_out),
            held_out_moments.emptied(),
        )
        for held_out, held_out_moments in moments_by_fold.items()
    }


def _format_six_decimals(value: float) -> str:
    return f"{round(value, 6) + 0.0:.6f}".rstrip("0").rstrip(".")
