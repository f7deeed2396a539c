"""Compare statistics computed with missing values skipped versus propagated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyfit.operators.correlation import pairwise_correlations
from tallyfit.operators.means import pool, standard_error, null_if_any_missing
from tallyfit.plans.houses.cleaning import NUMERIC_COLUMNS, house_clean
from tallyfit.plans.ratings.enrichment import explode_genres
from tallyfit.plans.ratings.exploration import movie_profiles
from tallyfit.runtime import materialise, run_parallel


def strict_missing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre means and house correlations with lenient and strict null handling.

    Each statistic has its input count ``n``, ``n_missing``, a ``lenient_value`` that skips missing
    inputs, and a ``strict_value`` that is null if any input is missing.
    """
    genre_stats_df, correlations_df = run_parallel(
        spark,
        lambda: _compute_genre_stats(movie_profiles(spark, data_dir)),
        lambda: pairwise_correlations(house_clean(spark, data_dir), NUMERIC_COLUMNS),
    )
    stats_df = genre_stats_df.union(correlations_df.select(lit("correlation"), "*"))
    strict_value = null_if_any_missing("lenient_value", "n_missing").alias(
        "strict_value"
    )
    return stats_df.select(
        "section", "variable", "item", "n", "n_missing", strict_value, "lenient_value"
    )


def _compute_genre_stats(profiles_df: DataFrame) -> DataFrame:
    movie_stats = materialise(
        profiles_df.select("genres", "n_rows", "n", "mean", "squares")
    )
    exploded_df = explode_genres(movie_stats.frame)
    counts_df = exploded_df.groupBy(col("genre").alias("item")).agg(
        F.sum("n_rows").alias("n"), expr("sum(n_rows - n) AS n_missing")
    )
    means_df = pool(exploded_df, ["genre"]).select(
        "genre", col("mean").alias("genre_mean"), standard_error().alias("genre_se")
    )
    return (
        counts_df.join(means_df, expr("item <=> genre"), "left")
        .unpivot(
            counts_df.columns, ["genre_mean", "genre_se"], "section", "lenient_value"
        )
        .selectExpr(
            "section", "'rating' AS variable", *counts_df.columns, "lenient_value"
        )
    )
