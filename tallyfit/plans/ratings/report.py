"""Run the exploratory analysis of the ratings as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.histograms import centred_histogram, frequency_histogram
from tallyfit.operators.profile import compute_key_frequencies
from tallyfit.operators.reshape import union_by_name
from tallyfit.plans.ratings import exploration
from tallyfit.plans.ratings.dataset import write_dataset
from tallyfit.plans.ratings.enrichment import AS_OF_YEAR, ENTITY_KEYS, with_year_columns
from tallyfit.plans.ratings.splits import SEED
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table, table_paths

# Each entry is a source table followed by the SQL expressions for section, item and value.
_SUMMARY_METRICS = (
    ("rating_distinct_counts", "'distinct'", "'user_id'", "unique_users"),
    ("rating_distinct_counts", "'distinct'", "'movie_id'", "unique_movies"),
    ("rating_missing_counts", "'missing'", "column_name", "n_missing"),
    ("activity_histogram", "replace(key_column, '_id', '_activity')", "bin", "n_keys"),
    ("rating_histogram", "'rating'", "centre", "n"),
    ("movie_age_means", "'age_mean'", "movie_age", "mean_rating"),
    ("movie_age_loess", "'age_smooth'", "movie_age", "smooth"),
    ("genre_counts", "'genre_count'", "genre", "n"),
    ("genre_error_bars", "'genre_mean'", "genre", "mean_rating"),
    ("genre_error_bars", "'genre_se'", "genre", "se"),
)


def rating_exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write eight exploration queries to tables of the same name and return summary metrics.

    The ratings are scanned only for the histogram and for two aggregates, ``movie_profiles`` and
    ``activity``. The other seven queries are derived from those aggregates.
    """
    inputs = table_paths(data_dir, "ratings", "movies")
    store = TableStore.for_job(spark, "rating-report", output, inputs)
    ratings = read_table(spark, data_dir, "ratings")
    return _run_exploration(store, ratings, exploration.movie_profiles(spark, data_dir))


def report_working_set(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    output: str | None = None,
    seed: int = SEED,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Split the holdout from the raw files and run the exploration on the working set only.

    This prevents holdout data from leaking into model design. Writes the dataset tables and the
    exploration report tables, and returns the report's summary metrics.
    """
    inputs = [rating_files, movie_file]
    store = TableStore.for_job(
        spark, "working-set-report", output, inputs, (seed, as_of_year)
    )
    working_df, _ = write_dataset(store, rating_files, movie_file, seed)
    enriched_df = with_year_columns(working_df, "rated_at", "title", as_of_year)
    profiles = exploration.profile_ratings(
        enriched_df, "movie_id", "title", "genres", "movie_age"
    )
    return _run_exploration(store, working_df, profiles)


def _run_exploration(
    store: TableStore, ratings: DataFrame, movie_profiles: DataFrame
) -> DataFrame:
    tables = store.tables(
        {
            "movie_profiles": lambda: movie_profiles,
            "activity": lambda: compute_key_frequencies(ratings, ENTITY_KEYS),
            "rating_histogram": lambda: centred_histogram(ratings, "rating"),
        }
    )
    profiles = tables["movie_profiles"]
    activity = tables["activity"]
    tables |= store.tables(
        {
            "rating_distinct_counts": lambda: exploration.count_entities(activity),
            "activity_histogram": lambda: frequency_histogram(activity),
            "rating_missing_counts": lambda: exploration.count_missing_values(profiles),
            "movie_age_means": lambda: exploration.average_by_age(profiles),
            "movie_age_loess": lambda: exploration.smooth_over_age(profiles),
            "genre_counts": lambda: exploration.rank_genres_by_count(profiles),
            "genre_error_bars": lambda: exploration.rank_genres_by_mean(profiles),
        }
    )
    return union_by_name(
        tables[table_name].selectExpr(
            f"{section} AS section",
            f"string({item}) AS item",
            f"double({value}) AS value",
        )
        for table_name, section, item, value in _SUMMARY_METRICS
    )
