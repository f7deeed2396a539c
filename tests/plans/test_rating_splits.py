import numpy as np

from tallyfit.plans.ratings import splits
from tests import brute_force
from tests.support import collect_as_pandas


def test_stratified_split_samples_ten_percent_of_each_quartile(spark, tables):
    ratings = brute_force.ratings_with_movie_age(tables)
    result = collect_as_pandas(
        splits.rating_stratified_split(spark, tables.path), "rating_id"
    )
    assert result.rating.equals(ratings.rating[np.isfinite(ratings.rating)])
    assert (result.stratum == brute_force.quartile_strata(result.rating)).all()
    brute_force.assert_stratified_tenth(result)


def test_closed_holdout_excludes_cold_start_users_and_movies_from_test_set(
    spark, tables
):
    ratings = brute_force.usable(brute_force.ratings_with_movie_age(tables))
    result = collect_as_pandas(
        splits.rating_closed_holdout(spark, tables.path), "rating_id"
    )
    assert result[["user_id", "movie_id"]].equals(ratings[["user_id", "movie_id"]])
    assert (result.stratum == brute_force.quartile_strata(ratings.rating)).all()
    brute_force.assert_stratified_tenth(result.assign(rating=ratings.rating))
    assert (
        result.subset
        == np.where(brute_force.closed_world_mask(result), "test", "train")
    ).all()
