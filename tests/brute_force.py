"""Brute-force, in-memory reference implementations of the models."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyfit.plans.houses.linear import FINAL_PREDICTORS
from tallyfit.plans.houses.sql import HOUSE_CLEAN, PARSED_SALE_LINES
from tallyfit.plans.ratings.sql import RATINGS_ENRICH
from tests.support import InputTables

EFFECT_KEYS = {"b_movie": "movie_id", "b_user": "user_id", "b_age": "movie_age"}
NULL_KEY = -99_999


class ReferenceRegression:
    """Least squares on an explicit design matrix, dropping linearly dependent columns."""

    def __init__(self, rows: pd.DataFrame, label: str, predictors: Sequence[str]):
        self.predictors = predictors
        self.levels = {
            name: sorted(set(rows[name]))
            for name in predictors
            if rows[name].dtype == object
        }
        design = self.design(rows)
        self.terms = list(design)
        self.kept = ["intercept"]
        basis = np.full((1, len(rows)), len(rows) ** -0.5)
        for term, column in zip(self.terms, design.to_numpy().T):
            residual = (
                (column - column.mean()) / column.std()
                if np.ptp(column)
                else 0 * column
            )
            residual -= basis @ residual @ basis
            if np.linalg.norm(residual) > 1e-6:
                basis = np.vstack([basis, residual / np.linalg.norm(residual)])
                self.kept.append(term)
        self.q, r = np.linalg.qr(design[self.kept].to_numpy())
        self.estimates = pd.Series(
            np.linalg.solve(r, self.q.T @ rows[label]), self.kept
        )
        self.residuals = rows[label] - self.predict(rows)
        self.df = len(rows) - len(self.kept)
        self.sse = (self.residuals**2).sum()
        self.sst = rows[label].var() * (len(rows) - 1)
        self.r2 = 1 - self.sse / self.sst
        unscaled_variances = np.sum(np.linalg.inv(r) ** 2, axis=1)
        self.std_errors = pd.Series(
            np.sqrt(self.sse / self.df * unscaled_variances), self.kept
        )

    def design(self, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": pd.Series(1.0, rows.index)}
        for name in self.predictors:
            if name in self.levels:
                columns |= {
                    name + level: rows[name] == level for level in self.levels[name][1:]
                }
            else:
                columns[name] = rows[name]
        return pd.DataFrame(columns).astype(float)

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        predictions = self.design(rows)[self.kept] @ self.estimates
        for name, levels in self.levels.items():
            predictions = predictions.where(rows[name].isin(levels))
        return predictions.where(rows[list(self.predictors)].notna().all(axis=1))


class ReferenceRatingModel:
    """Sequentially fitted movie, user and age effects, with a regression on those effects."""

    def __init__(self, ratings: pd.DataFrame):
        self.mean = ratings.rating.mean()
        self.effects = {}
        residuals = ratings.rating - self.mean
        for name, key in EFFECT_KEYS.items():
            groups = residuals.groupby(ratings[key])
            self.effects[name] = groups.sum() / (groups.count() + 5)
            residuals = residuals - ratings[key].map(self.effects[name])
        self.regression = ReferenceRegression(
            self.attach(ratings), "rating", list(EFFECT_KEYS)
        )

    def attach(self, ratings: pd.DataFrame) -> pd.DataFrame:
        return ratings.assign(
            **{
                name: ratings[key].map(self.effects[name])
                for name, key in EFFECT_KEYS.items()
            }
        )

    def score(self, ratings: pd.DataFrame) -> pd.DataFrame:
        return self.attach(ratings).assign(prediction=self.regression.predict)


def ratings_with_movie_age(
    tables: InputTables, source: str = "ratings"
) -> pd.DataFrame:
    """Return distinct ratings with movie age, replacing null keys with ``NULL_KEY``."""
    key_exprs = ", ".join(
        f"coalesce({key}, {NULL_KEY}) AS {key}" for key in EFFECT_KEYS.values()
    )
    enriched_sql = RATINGS_ENRICH.replace("FROM ratings", f"FROM {source}")
    rows = tables.frame(
        f"SELECT DISTINCT rating_id, rating, {key_exprs} FROM ({enriched_sql})"
    )
    return rows.set_index("rating_id").sort_index()


def usable(ratings: pd.DataFrame) -> pd.DataFrame:
    has_keys = (ratings.user_id != NULL_KEY) & (ratings.movie_id != NULL_KEY)
    return ratings[has_keys & np.isfinite(ratings.rating)]


def expected_scored_sales(tables: InputTables) -> pd.DataFrame:
    """Return the cleaned CSV sales with predictions from the final linear model."""
    parsed_sales_sql = f"(SELECT line_id AS sale_id, * FROM ({PARSED_SALE_LINES}))"
    sales = tables.frame(HOUSE_CLEAN.replace("FROM houses", f"FROM {parsed_sales_sql}"))
    model = ReferenceRegression(tables.complete_sales, "price", FINAL_PREDICTORS)
    return sales.set_index("sale_id").sort_index().assign(prediction=model.predict)


def quartile_strata(values: pd.Series) -> np.ndarray:
    bin_edges = np.unique(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    return np.maximum(np.searchsorted(bin_edges, values), 1)


def assert_stratified_tenth(rows: pd.DataFrame) -> None:
    for _, stratum in rows.groupby(quartile_strata(rows.rating)):
        assert stratum.drawn.sum() == math.ceil(len(stratum) / 10)


def closed_world_mask(rows: pd.DataFrame) -> pd.Series:
    unsampled = rows[~rows.drawn]
    return (
        rows.drawn
        & rows.user_id.isin(unsampled.user_id)
        & rows.movie_id.isin(unsampled.movie_id)
    )


def sum_squared_error(values: pd.Series) -> float:
    return float(((values - values.mean()) ** 2).sum())


def best_split_gain(
    rows: pd.DataFrame, label: str, predictors: Sequence[str], min_leaf_size: int = 7
) -> float:
    """Return the largest reduction in squared error over all predictors and split thresholds."""
    best_gain, n = 0.0, len(rows)
    for name in predictors:
        sorted_rows = rows.sort_values(name)
        n_left = np.arange(1, n)
        left_sums = np.cumsum((sorted_rows[label] - rows[label].mean()).to_numpy())[:-1]
        is_valid = (np.diff(sorted_rows[name]) > 0) & (
            np.minimum(n_left, n - n_left) >= min_leaf_size
        )
        best_gain = max(
            best_gain,
            (left_sums**2 / n_left + left_sums**2 / (n - n_left))[is_valid].max(
                initial=0
            ),
        )
    return best_gain


def rmse(actual: pd.Series, predicted: pd.Series) -> float:
    return math.sqrt(((actual - predicted) ** 2).mean())
