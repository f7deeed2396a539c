"""Rating model: a global mean plus regularised movie, user and movie-age effects."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyfit.models.backfitting import fit_joint_effects
from tallyfit.models.blend import regress_on_effects
from tallyfit.models.effects import Effects, Factor, fit_effects, shrunken_effect
from tallyfit.models.linear import LeastSquaresFit
from tallyfit.operators.joins import lookup
from tallyfit.operators.recommend import recommend_top_unseen
from tallyfit.plans.ratings.enrichment import movie_age, get_movie_ages, rating_year
from tallyfit.plans.ratings.splits import read_valid_ratings
from tallyfit.runtime import materialise
from tallyfit.sources.tables import read_table

# Regularisation strength: shrinks each effect towards zero as if its level had this many
# additional average ratings.
SHRINKAGE = 5
# The model's RMSE should stay below this target.
TARGET_RMSE = 0.8649
JOINT_TOLERANCE = 0.004
NUM_RECOMMENDATIONS = 10

MOVIE_FACTOR = Factor("movie", "movie_id")
USER_FACTOR = Factor("user", "user_id")
AGE_FACTOR = Factor("age", "movie_age", null_is_level=True)
FACTORS = (MOVIE_FACTOR, USER_FACTOR, AGE_FACTOR)
EXTRA_FACTORS = (
    Factor("genres", "genres", null_is_level=True),
    Factor("rating_year", "rating_year", null_is_level=True),
)


def meets_goal() -> Column:
    """Return a boolean column that is true where ``rmse`` is below ``TARGET_RMSE``."""
    return (col("rmse") < TARGET_RMSE).alias("meets_goal")


def train_effects(
    spark: SparkSession, data_dir: str, shrinkage: float | Sequence[float] = SHRINKAGE
) -> Effects:
    """Fit the movie, user and age effects on all valid ratings."""
    return _fit_rating_effects(spark, data_dir, shrinkage)[0]


def train_regression(
    spark: SparkSession, data_dir: str
) -> tuple[Effects, LeastSquaresFit]:
    """Fit the movie, user and age effects, then regress the same ratings on them."""
    effects, features_df = _fit_rating_effects(
        spark, data_dir, SHRINKAGE, reuse_rows=True
    )
    return effects, regress_on_effects(features_df, "rating", effects)


def compute_movie_totals(ratings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings per movie into count ``n``, sum ``total`` and any extra aggregates."""
    base_aggs = count("*").alias("n"), F.sum("rating").alias("total")
    return ratings_df.groupBy("movie_id").agg(*base_aggs, *extra_aggs)


def with_movie_effects(totals_df: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Add ``mean_rating``, global mean ``mu`` and ``effect`` to :func:`compute_movie_totals` output."""
    materialised = materialise(totals_df, mu=expr("try_divide(sum(total), sum(n))"))
    mu = materialised.figures["mu"]
    return materialised.frame.withColumns(
        {
            "mean_rating": col("total") / col("n"),
            "mu": lit(mu).cast("double"),
            "effect": shrunken_effect("total", mu, shrinkage),
        }
    )


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's regularised deviation from the global mean rating."""
    return with_movie_effects(
        compute_movie_totals(read_valid_ratings(spark, data_dir))
    ).drop("total")


def sequential_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean and the movie, user and age effects, fitted sequentially on residuals."""
    effects = train_effects(spark, data_dir)
    return effects.by_level("bigint").unionByName(
        effects.overall(), allowMissingColumns=True
    )


def effects_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid rating with its movie, user and age effects and its residual."""
    effects, features_df = _fit_rating_effects(
        spark, data_dir, SHRINKAGE, keep=["rating_id"], reuse_rows=True
    )
    residual = (col("rating") - effects.prediction()).alias("residual")
    return features_df.select(
        "rating_id", "rating", *(factor.effect() for factor in FACTORS), residual
    )


def effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ratings on the three effects and return the coefficients with standard errors."""
    _, regression = train_regression(spark, data_dir)
    return regression.coefficients(spark).select(
        "term", "n", "estimate", "std_error", "t_value"
    )


def effects_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit genre-combination and rating-year effects on the base model's residuals."""
    movies_df = read_table(spark, data_dir, "movies")
    factor_attributes = {
        MOVIE_FACTOR: movies_df.select(
            "movie_id", "genres", movie_age().alias("movie_age")
        )
    }
    ratings_df = read_valid_ratings(spark, data_dir).withColumn(
        "rating_year", rating_year()
    )
    effects, _ = fit_effects(
        ratings_df, "rating", FACTORS + EXTRA_FACTORS, SHRINKAGE, factor_attributes
    )
    return effects.by_level("string", EXTRA_FACTORS)


def effects_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit the movie, user and age effects to convergence, so fitting order does not matter."""
    effects = fit_joint_effects(
        read_valid_ratings(spark, data_dir),
        "rating",
        item=MOVIE_FACTOR,
        user=USER_FACTOR,
        group=AGE_FACTOR,
        item_groups=get_movie_ages(read_table(spark, data_dir, "movies")),
        shrinkage=SHRINKAGE,
        tolerance=JOINT_TOLERANCE,
    )
    return effects.by_level("bigint")


def top_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten highest-scoring movies they have not rated."""
    effects = train_effects(spark, data_dir)
    age_effects = effects.tables[AGE_FACTOR].select("movie_age", "b_age")
    movies_df = lookup(
        effects.tables[MOVIE_FACTOR].frame, age_effects, "movie_age", match_nulls=True
    )
    # The user effect is a constant offset per user, so one global movie ranking works for all users.
    recommendations_df = recommend_top_unseen(
        read_valid_ratings(spark, data_dir),
        movies_df.select("movie_id", "b_movie", "b_age"),
        "user_id",
        "movie_id",
        [expr("round(b_movie + b_age, 9)").desc(), "movie_id"],
        NUM_RECOMMENDATIONS,
        user_details=effects.tables[USER_FACTOR].frame.select("user_id", "b_user"),
    )
    return recommendations_df.select(
        "user_id", "place", "movie_id", effects.prediction().alias("score")
    )


def _fit_rating_effects(
    spark: SparkSession,
    data_dir: str,
    shrinkage: float | Sequence[float],
    **options: Any,
) -> tuple[Effects, DataFrame]:
    ratings_df = read_valid_ratings(spark, data_dir)
    factor_attributes = {
        MOVIE_FACTOR: get_movie_ages(read_table(spark, data_dir, "movies"))
    }
    return fit_effects(
        ratings_df, "rating", FACTORS, shrinkage, factor_attributes, **options
    )
