"""Training, test and validation splits for the rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.numbers import is_finite
from tallyfit.operators.joins import flag_members, anti_join_stored
from tallyfit.operators.splits import closed_world_holdout, stratified_sample
from tallyfit.plans.ratings.enrichment import ENTITY_KEYS, is_valid_rating
from tallyfit.runtime import materialise, run_parallel
from tallyfit.sources.tables import read_table

HOLDOUT_FRACTION = 0.1
SEED = 1


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that are valid for training."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_new_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated feed rows, excluding updates to existing ratings."""
    feed = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    deduplicated = materialise(
        feed.select("rating_id", *ENTITY_KEYS, "rating").distinct()
    )
    existing_df = read_table(spark, data_dir, "ratings")
    return materialise(anti_join_stored(deduplicated, existing_df, "rating_id")).frame


def rating_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an exact, reproducible 10% sample of finite ratings, stratified by rating quartile."""
    ratings = read_table(spark, data_dir, "ratings").select("rating_id", "rating")
    finite_df = ratings.where(is_finite("rating"))
    return stratified_sample(finite_df, "rating_id", "rating", HOLDOUT_FRACTION, SEED)


def rating_closed_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stratified test set whose users and movies all appear in the training set."""
    valid_df = read_valid_ratings(spark, data_dir)
    sampled_df = stratified_sample(
        valid_df, "rating_id", "rating", HOLDOUT_FRACTION, SEED
    )
    return closed_world_holdout(
        sampled_df.select("rating_id", *ENTITY_KEYS, "stratum", "drawn"), ENTITY_KEYS
    )


def feed_closed_world_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new ratings ``validation`` if their user and movie are known, else ``cold_start``."""
    train_df = read_valid_ratings(spark, data_dir)
    new_ratings, users, movies = run_parallel(
        spark,
        lambda: read_new_feed_ratings(spark, data_dir),
        lambda: materialise(train_df.select("user_id").distinct()),
        lambda: materialise(train_df.select("movie_id").distinct()),
    )
    flagged_df = flag_members(new_ratings, {"user_known": users, "movie_known": movies})
    subset = expr("if(user_known AND movie_known, 'validation', 'cold_start')")
    return flagged_df.withColumn("subset", subset)
