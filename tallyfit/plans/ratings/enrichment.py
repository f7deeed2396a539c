"""Enrich ratings with movie attributes from the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, year

from tallyfit.functions.dates import epoch_to_date
from tallyfit.functions.names import named, quoted
from tallyfit.functions.numbers import is_finite, nan_to_null
from tallyfit.functions.parsing import extract_title_year
from tallyfit.operators.joins import lookup
from tallyfit.operators.profile import preview_rows
from tallyfit.operators.reshape import separate_rows
from tallyfit.runtime import measure_size
from tallyfit.sources.tables import read_table

# Reference year for movie ages, and the fixed UTC offset used to derive rating dates.
AS_OF_YEAR = 2024
UTC_OFFSET_HOURS = -5
GENRE_SEPARATOR = "|"
ENTITY_KEYS = ("user_id", "movie_id")


def is_valid_rating() -> Column:
    """Return a predicate for rows usable in training: non-null user and movie, finite rating."""
    has_required_fields = expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )
    return has_required_fields & is_finite("rating")


def rating_date(time_column: str = "rated_at") -> Column:
    """Convert epoch seconds to a date at the fixed UTC offset."""
    return epoch_to_date(quoted(time_column), UTC_OFFSET_HOURS)


def rating_year(time_column: str = "rated_at") -> Column:
    """Return the year of :func:`rating_date` as a string."""
    return year(rating_date(time_column)).cast("string")


def movie_age(as_of_year: int = AS_OF_YEAR, title_column: str = "title") -> Column:
    """Return the years since the release year at the end of the title, or null if it has none."""
    return as_of_year - extract_title_year(title_column)


def with_year_columns(
    df: DataFrame,
    time_column: str = "rated_at",
    title_column: str = "title",
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Add ``rating_year``, ``release_year`` and ``movie_age`` to ratings with a title column."""
    return df.withColumns(
        {
            "rating_year": rating_year(time_column),
            "release_year": extract_title_year(title_column),
            "movie_age": movie_age(as_of_year, title_column),
        }
    )


def get_movie_ages(movies_df: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``movie_age`` for each movie in the catalogue."""
    return movies_df.select("movie_id", movie_age().alias("movie_age"))


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per verbatim ``genre``; null input yields one null genre."""
    return separate_rows(df, "genres", GENRE_SEPARATOR, "genre")


def enrich_ratings(
    ratings_df: DataFrame,
    movies_df: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    *,
    movie_column: str = "movie_id",
    rating_column: str = "rating",
    time_column: str = "rated_at",
    title_column: str = "title",
) -> DataFrame:
    """Add movie columns, release year and age to ratings; replace the timestamp with its year.

    Titles are parsed once per movie, not once per rating.
    """
    movie_lookup = measure_size(movies_df).select(
        "*", extract_title_year(title_column).alias("release_year")
    )
    clean_ratings_df = ratings_df.withColumn(rating_column, nan_to_null(rating_column))
    joined_df = lookup(clean_ratings_df, movie_lookup, movie_column)
    return joined_df.select(
        *(
            named(name)
            for name in joined_df.columns
            if name not in (time_column, "release_year")
        ),
        rating_year(time_column).alias("rating_year"),
        "release_year",
        (as_of_year - col("release_year")).alias("movie_age"),
    )


def ratings_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its movie attributes, which are null for unmatched movies."""
    return enrich_ratings(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the six ratings with the lowest IDs, reading only the movies they reference."""
    preview_table = preview_rows(
        read_table(spark, data_dir, "ratings"), "rating_id"
    ).toArrow()
    movie_filter = col("movie_id").isin(preview_table["movie_id"].to_pylist())
    return enrich_ratings(
        spark.createDataFrame(preview_table),
        read_table(spark, data_dir, "movies").where(movie_filter),
    )


def rating_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating and genre; ratings without genres get one row with a null genre."""
    ratings_df = read_table(spark, data_dir, "ratings").withColumn(
        "rating", nan_to_null("rating")
    )
    genre_lookup = measure_size(
        read_table(spark, data_dir, "movies").select("movie_id", "genres")
    )
    exploded_df = explode_genres(lookup(ratings_df, genre_lookup, "movie_id"))
    return exploded_df.select(
        "rating_id", "ordinal", "user_id", "movie_id", "rating", "genre"
    )
