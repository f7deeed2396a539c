"""Exploratory analysis of ratings: counts, missing values, distributions, and genre and age means.

Most statistics derive from :func:`movie_profiles`, which pre-aggregates ratings to one row per
movie before joining the catalogue, so popular movies do not skew the join. Spark prunes the
profile columns that a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    when,
)

from tallyfit.functions.numbers import is_missing
from tallyfit.functions.parsing import extract_title_year
from tallyfit.operators.histograms import centred_histogram, frequency_histogram
from tallyfit.operators.loess import loess
from tallyfit.operators.means import partial_mean_aggregates, pool, standard_error
from tallyfit.operators.ordering import with_rank
from tallyfit.operators.profile import (
    count_distinct_keys,
    compute_key_frequencies,
    aggregate_missing_counts,
)
from tallyfit.operators.reshape import union_with_source
from tallyfit.plans.ratings.enrichment import (
    ENTITY_KEYS,
    movie_age,
    explode_genres,
    rating_genre_rows,
)
from tallyfit.runtime import materialise
from tallyfit.sources.tables import RATING_FIELDS, read_table

# Half-width of the error bars, in standard errors.
ERROR_BAR_MULTIPLIER = 2
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def profile_ratings(ratings_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ratings to one row per movie, grouping by ``keys``; null keys are retained.

    ``n_rows`` is the row count and ``missing_<field>`` the missing-value count per field. ``n``,
    ``mean`` and ``squares`` cover finite ratings only.
    """
    missing_counts = [
        count_if(is_missing(name, data_type)).alias(f"missing_{name}")
        for name, data_type in RATING_FIELDS.items()
    ]
    return ratings_df.groupBy(*keys).agg(
        count("*").alias("n_rows"), *partial_mean_aggregates("rating"), *missing_counts
    )


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rated movie with its rating counts, mean rating, title, genres and age."""
    return (
        profile_ratings(read_table(spark, data_dir, "ratings"), "movie_id")
        .join(read_table(spark, data_dir, "movies"), "movie_id", "left")
        .withColumn("movie_age", movie_age())
    )


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distributions of ratings per user and ratings per movie."""
    return compute_key_frequencies(read_table(spark, data_dir, "ratings"), ENTITY_KEYS)


def count_entities(frequencies_df: DataFrame) -> DataFrame:
    """Count ratings, distinct users and distinct movies from :func:`activity` output."""
    return count_distinct_keys(frequencies_df, ENTITY_KEYS).toDF(
        "n_ratings", "unique_users", "unique_movies"
    )


def count_missing_values(profiles_df: DataFrame) -> DataFrame:
    """Count missing values per column of the joined ratings from :func:`movie_profiles` output."""
    missing_counts = {name: col(f"missing_{name}") for name in RATING_FIELDS}
    missing_counts |= {
        name: when(isnull(name), col("n_rows")) for name in ("title", "genres")
    }
    return aggregate_missing_counts(profiles_df, missing_counts, col("n_rows"))


def rank_genres_by_count(profiles_df: DataFrame) -> DataFrame:
    """Rank genres by rating count from :func:`movie_profiles` output."""
    return _rank_genres(
        explode_genres(profiles_df).groupBy("genre").agg(F.sum("n_rows").alias("n")),
        "n",
    )


def rank_genres_by_mean(profiles_df: DataFrame) -> DataFrame:
    """Rank genres by mean rating, with error bars, from :func:`movie_profiles` output."""
    genre_stats_df = (
        pool(explode_genres(profiles_df), ["genre"])
        .select(
            "genre", "n", col("mean").alias("mean_rating"), standard_error().alias("se")
        )
        .selectExpr(
            "*",
            f"mean_rating - {ERROR_BAR_MULTIPLIER} * se AS lower_limit",
            f"mean_rating + {ERROR_BAR_MULTIPLIER} * se AS upper_limit",
        )
    )
    return _rank_genres(genre_stats_df, "round(mean_rating, 9)")


def average_by_age(profiles_df: DataFrame) -> DataFrame:
    """Compute counts and the mean rating per movie age from :func:`movie_profiles` output."""
    return profiles_df.groupBy("movie_age").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_rated"),
        expr("try_divide(sum(n * mean), sum(n)) AS mean_rating"),
    )


def smooth_over_age(profiles_df: DataFrame) -> DataFrame:
    """Fit a LOESS (local quadratic) curve to the means from :func:`average_by_age`."""
    return loess(average_by_age(profiles_df), "movie_age", "mean_rating")


def rating_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users and movies; null counts as one distinct ID."""
    return count_entities(activity(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies, overall and per genre, with fixed-size HLL sketches."""
    aggs = [
        count("*").alias("n"),
        hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS)).alias(
            "approx_users"
        ),
        hll_sketch_estimate(hll_sketch_agg("movie_id", SKETCH_BITS)).alias(
            "approx_movies"
        ),
    ]
    counts_by_scope = {
        "genre": rating_genre_rows(spark, data_dir).groupBy("genre").agg(*aggs),
        "all": read_table(spark, data_dir, "ratings").agg(*aggs),
    }
    return union_with_source("scope", counts_by_scope)


def rating_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the ratings joined to their movies."""
    return count_missing_values(movie_profiles(spark, data_dir))


def rating_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ratings-to-movies join, flagging movies as ``unlisted``, ``no_year`` or ``unrated``."""
    rating_counts_df = (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(count("*").alias("n"))
    )
    catalogue_df = read_table(spark, data_dir, "movies").select(
        "movie_id", extract_title_year("title").isNotNull().alias("has_year")
    )
    problem_expr = """explode(array_compact(array(
        if(has_year IS NULL, 'unlisted', NULL),
        if(NOT has_year, 'no_year', NULL),
        if(n IS NULL, 'unrated', NULL)))) AS problem"""
    joined_df = rating_counts_df.join(catalogue_df, "movie_id", "full")
    return joined_df.selectExpr("movie_id", problem_expr, "coalesce(n, 0) AS n_ratings")


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of ratings per user and per movie, in 30 logarithmic bins."""
    return frequency_histogram(activity(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of finite ratings, in one-star bins centred on whole stars."""
    return centred_histogram(read_table(spark, data_dir, "ratings"), "rating")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating count; ratings without a genre are grouped under null."""
    return rank_genres_by_count(movie_profiles(spark, data_dir))


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating, with error bars of plus or minus two standard errors."""
    return rank_genres_by_mean(movie_profiles(spark, data_dir))


def movie_age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of finite ratings per movie age; unknown ages form one group."""
    return average_by_age(movie_profiles(spark, data_dir))


def movie_age_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth mean rating over movie age. Four-digit years cap the input at 10,000 points."""
    return smooth_over_age(movie_profiles(spark, data_dir))


def _rank_genres(genres_df: DataFrame, sort_expr: str) -> DataFrame:
    ranked_df = with_rank(
        materialise(genres_df), [expr(sort_expr).desc(), asc_nulls_last("genre")]
    )
    return ranked_df.selectExpr(*genres_df.columns, "int(place) AS place")
