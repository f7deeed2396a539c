import numpy as np
import pandas as pd

from tallyfit.plans.ratings import effects, scoring, sql, validation
from tests.brute_force import (
    EFFECT_KEYS,
    NULL_KEY,
    ReferenceRatingModel,
    ratings_with_movie_age,
    rmse,
    usable,
)
from tests.support import assert_close, collect_as_pandas


def test_effects_regression_matches_reference(spark, tables):
    expected = ReferenceRatingModel(usable(ratings_with_movie_age(tables))).regression
    result = collect_as_pandas(
        effects.effects_regression(spark, tables.path), "term"
    ).loc[expected.kept]
    assert_close(result.estimate, expected.estimates)
    assert_close(result.std_error, expected.std_errors)
    assert_close(result.t_value, expected.estimates / expected.std_errors)


def test_regression_excludes_constant_effects(spark, single_row):
    rows = effects.effects_regression(spark, single_row.path).collect()
    assert [row.estimate for row in rows] == [3.3, None, None, None]
    assert {(row.n, row.std_error, row.t_value) for row in rows} == {(1, None, None)}


def test_stage_metrics_match_reference_on_validation_set(spark, tables):
    model = ReferenceRatingModel(usable(ratings_with_movie_age(tables)))
    validation_rows = tables.frame(sql.FEED_CLOSED_WORLD_FILTER).query(
        "subset == 'validation'"
    )
    scored = model.score(
        ratings_with_movie_age(tables, "rating_feed").loc[validation_rows.rating_id]
    )
    stages = (
        scored[list(EFFECT_KEYS)]
        .cumsum(axis=1)
        .set_axis(["movie", "user", "age"], axis=1)
    )
    stages = (stages.assign(mean=0.0) + model.mean).assign(regression=scored.prediction)

    result = collect_as_pandas(
        validation.effects_stage_metrics(spark, tables.path), "stage"
    )
    assert set(result.index) == set(stages)
    for stage, predicted in stages.items():
        stage_rmse = rmse(scored.rating, predicted)
        r2 = 1 - stage_rmse**2 / scored.rating.var(ddof=0)
        assert_close(
            result.loc[stage],
            [
                len(scored),
                len(scored) * stage_rmse**2,
                stage_rmse,
                r2,
                stage_rmse < 0.8649,
            ],
        )


def _fit_to_convergence(spark, tables):
    result = effects.effects_converged(spark, tables.path).fillna(NULL_KEY, ["level"])
    return collect_as_pandas(result, "kind", "level")


def test_converged_effects_satisfy_fixed_point_equations(spark, tables):
    ratings = usable(ratings_with_movie_age(tables))
    result = _fit_to_convergence(spark, tables)
    keys = {
        "movie": ratings.movie_id,
        "user": ratings.user_id,
        "age": ratings.movie_age,
    }
    row_effects = pd.DataFrame(
        {kind: key.map(result.effect[kind]) for kind, key in keys.items()}
    )
    for kind, key in keys.items():
        other_effects = row_effects.drop(columns=kind).sum(axis=1)
        residuals = (ratings.rating - ratings.rating.mean() - other_effects).groupby(
            key
        )
        assert_close(result.n[kind], residuals.count())
        assert_close(
            result.effect[kind], residuals.sum() / (residuals.count() + 5), atol=0.005
        )


def test_converged_effects_approximate_ridge_solution(spark, awkward):
    ratings = usable(ratings_with_movie_age(awkward))
    result = _fit_to_convergence(spark, awkward)
    design = np.hstack(
        [
            pd.get_dummies(ratings[key], dtype=float)
            for key in ("movie_age", "movie_id", "user_id")
        ]
    )
    xty = design.T @ (ratings.rating - ratings.rating.mean())
    assert_close(
        result.effect,
        np.linalg.solve(design.T @ design + 5 * np.eye(len(xty)), xty),
        atol=0.02,
    )


def test_batch_scoring_keeps_and_counts_unscored_rows(spark, tables, tmp_path):
    expected = ReferenceRatingModel(usable(ratings_with_movie_age(tables))).score(
        ratings_with_movie_age(tables, "rating_feed")
    )
    result = collect_as_pandas(
        scoring.rating_batch_scoring(spark, tables.path, str(tmp_path)), "rating_id"
    )
    assert result.index.equals(expected.index)
    assert_close(result, expected[result.columns])
    coverage = spark.read.parquet(f"{tmp_path}/coverage").first()
    assert coverage == (len(expected), expected.prediction.isna().sum())
