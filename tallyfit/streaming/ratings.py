"""Streaming jobs for ratings: ingestion, movie effects, genre statistics and error monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year
from pyspark.sql.streaming import StreamingQuery

from tallyfit.functions.dates import to_utc_date, format_year_month
from tallyfit.operators.joins import lookup
from tallyfit.operators.means import compute_partial_means, pool, standard_error
from tallyfit.plans.ratings.effects import (
    meets_goal,
    compute_movie_totals,
    with_movie_effects,
)
from tallyfit.plans.ratings.enrichment import (
    is_valid_rating,
    explode_genres,
    rating_date,
    rating_year,
)
from tallyfit.plans.ratings.loading import parse_and_validate_rating_lines
from tallyfit.plans.ratings.scoring import RatingScorer
from tallyfit.runtime import measure_size
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import RATING_FIELDS, to_ddl
from tallyfit.streaming.errors import update_error_metrics
from tallyfit.streaming.running import (
    Pace,
    read_current_metrics,
    start_foreach_batch,
    start_metrics_stream,
    start,
    read_line_stream,
    read_table_stream,
    union_with_previous,
)
from tallyfit.streaming.sums import RunningSums

_INGEST_FIELDS = {
    "raw_line": "string",
    **RATING_FIELDS,
    "rating_year": "string",
    "status": "string",
}
# Streams are unbounded, so only broadcast tables small enough for this many batches to fit the limit.
_PLANNED_BATCHES = 100


def start_rating_ingest(
    spark: SparkSession, rating_files: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append incoming rating lines to a typed table, quarantining those invalid for modelling.

    Accepted and quarantined rows are partitions of one table, so a batch commits them together.
    """
    status = when(is_valid_rating(), "accepted").otherwise("set_aside")
    parsed_df = parse_and_validate_rating_lines(
        read_line_stream(spark, rating_files, pace)
    )
    lines = parsed_df.withColumns({"rating_year": rating_year(), "status": status})
    store = TableStore(spark, output)
    writer = lines.writeStream.format("parquet").partitionBy("status")
    return start(writer.option("path", store.path("lines")), store, pace)


def read_ingested_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows accepted so far by :func:`start_rating_ingest`."""
    return _read_by_status(spark, output, "accepted").drop("raw_line")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw lines quarantined by :func:`start_rating_ingest`."""
    return _read_by_status(spark, output, "set_aside").select("raw_line")


def _read_by_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    lines = spark.read.schema(to_ddl(_INGEST_FIELDS)).parquet(
        TableStore(spark, output).path("lines")
    )
    return lines.where(col("status") == status).drop("status")


def start_movie_effects(
    spark: SparkSession, feed_files: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each movie's rating count and sum for :func:`read_current_movie_effects`.

    Each batch writes sums only for its own movies, so its cost does not grow with the catalogue.
    """
    store = TableStore(spark, output)
    totals = RunningSums(store, "movie_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_id, compute_movie_totals(batch_df))

    feed = read_table_stream(spark, feed_files, "rating_feed", pace).where(
        is_valid_rating()
    )
    return start_foreach_batch(
        _deduplicate_feed(feed, "movie_id", "rating"), store, process_batch, pace
    )


def read_current_movie_effects(spark: SparkSession, output: str) -> DataFrame:
    """Return the global mean and regularised movie effects as of the last completed batch."""
    return with_movie_effects(
        RunningSums(TableStore(spark, output), "movie_id").current()
    )


def start_genre_stats(
    spark: SparkSession,
    feed_files: str,
    movies: DataFrame,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the count, mean and standard error of ratings per month and genre."""
    genres = measure_size(movies.select("movie_id", "genres"))
    month = format_year_month(year(rating_date()), F.month(rating_date()))

    def update_metrics(batch_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        ratings_with_month = batch_df.withColumn("rating_month", month)
        movie_stats = compute_partial_means(
            ratings_with_month, ["rating_month", "movie_id"], "rating"
        )
        partials = explode_genres(lookup(movie_stats, genres, "movie_id")).drop(
            "movie_id", "ordinal"
        )
        genre_stats = pool(
            union_with_previous(partials, previous_df), ["rating_month", "genre"]
        )
        return genre_stats.withColumn("se", standard_error())

    feed = read_table_stream(spark, feed_files, "rating_feed", pace).where(
        "rated_at IS NOT NULL"
    )
    return start_metrics_stream(
        _deduplicate_feed(feed, "movie_id", "rating", "rated_at"),
        output,
        update_metrics,
        pace,
    )


def read_current_genre_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the statistics per month and genre as of the last completed batch."""
    return (
        read_current_metrics(spark, output)
        .drop("squares")
        .withColumnRenamed("mean", "mean_rating")
    )


def start_error_monitor(
    spark: SparkSession,
    feed_files: str,
    model_dir: str,
    movies: DataFrame,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score incoming ratings with a saved model and track its error per UTC date of ``sent_at``."""
    scorer = RatingScorer(model_dir, movies, _PLANNED_BATCHES)

    def update_metrics(batch_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        scored_df = scorer.score(batch_df).withColumn(
            "sent_day", to_utc_date("sent_at")
        )
        return update_error_metrics(
            scored_df, "sent_day", "rating", previous_df
        ).select("*", meets_goal())

    feed = read_table_stream(spark, feed_files, "rating_feed", pace)
    ratings = _deduplicate_feed(feed, "user_id", "movie_id", "rating", "sent_at")
    return start_metrics_stream(ratings, output, update_metrics, pace)


def _deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``rating_id`` and return ``columns``.

    Redeliveries can arrive arbitrarily late, so IDs are never evicted from state.
    """
    return (
        feed.select("rating_id", *columns)
        .dropDuplicates(["rating_id"])
        .drop("rating_id")
    )
