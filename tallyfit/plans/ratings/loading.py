"""Load rating and movie catalogue files, which are headerless and ``::``-delimited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyfit.plans.ratings.enrichment import is_valid_rating
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import MOVIE_FIELDS, RATING_FIELDS
from tallyfit.sources.text import parse_delimited, read_lines

FIELD_SEPARATOR = "::"


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``user_id::movie_id::rating::rated_at`` lines and append the typed columns."""
    return parse_delimited(lines_df, RATING_FIELDS, FIELD_SEPARATOR)


def parse_and_validate_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse rating lines, retaining ``raw_line`` for invalid ratings and nulling it otherwise."""
    return parse_rating_lines(lines_df).withColumn(
        "raw_line", when(~is_valid_rating(), col("raw_line"))
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``movie_id::title::genres`` lines and append the typed columns."""
    return parse_delimited(lines_df, MOVIE_FIELDS, FIELD_SEPARATOR)


def load_rating_files(
    spark: SparkSession, rating_files: str, output: str | None = None
) -> DataFrame:
    """Load files into the typed ``ratings`` table, one row per line; malformed fields become null."""
    store = TableStore.for_job(spark, "rating-files", output, [rating_files])
    ratings_df = parse_rating_lines(read_lines(spark, rating_files))
    return store.write("ratings", ratings_df.drop("raw_line"))


def load_movie_file(
    spark: SparkSession, movie_file: str, output: str | None = None
) -> DataFrame:
    """Load a catalogue file into the typed ``movies`` table, preserving titles verbatim."""
    store = TableStore.for_job(spark, "movie-file", output, [movie_file])
    movies_df = parse_movie_lines(read_lines(spark, movie_file))
    return store.write("movies", movies_df.drop("raw_line"))
