"""Build the working set and final holdout set from raw rating and movie catalogue files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from tallyfit.operators.joins import lookup
from tallyfit.operators.reshape import union_by_name, with_row_key
from tallyfit.operators.splits import closed_world_holdout, stratified_sample
from tallyfit.plans.ratings.enrichment import ENTITY_KEYS, is_valid_rating
from tallyfit.plans.ratings.loading import (
    parse_movie_lines,
    parse_and_validate_rating_lines,
)
from tallyfit.plans.ratings.splits import HOLDOUT_FRACTION, SEED
from tallyfit.runtime import materialise, run_parallel
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import RATING_FIELDS
from tallyfit.sources.text import read_lines

SUBSETS = ("work", "holdout")


def build_rating_dataset(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    output: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Join ratings to movies and create a stratified 10% holdout with no unseen users or movies.

    Writes ``work`` and ``holdout``, and quarantines lines without a valid user, movie or rating
    in ``set_aside``. Returns the union of both subsets.
    """
    store = TableStore.for_job(
        spark, "rating-dataset", output, [rating_files, movie_file], seed
    )
    return union_by_name(write_dataset(store, rating_files, movie_file, seed)).drop(
        "row_key"
    )


def write_dataset(
    store: TableStore, rating_files: str, movie_file: str, seed: int
) -> list[DataFrame]:
    """Write the tables of :func:`build_rating_dataset`; return the working set and the holdout.

    The raw files are parsed once into the ``joined`` table, which all downstream steps read.
    """
    joined_df = store.table(
        "joined", lambda: _join_files(store.spark, rating_files, movie_file)
    )
    invalid_df = joined_df.where(~is_valid_rating()).select("raw_line", *RATING_FIELDS)
    subsets, _ = run_parallel(
        store.spark,
        lambda: _write_subsets(
            store, joined_df.where(is_valid_rating()).drop("raw_line"), seed
        ),
        lambda: store.write("set_aside", invalid_df),
    )
    return subsets


def _join_files(spark: SparkSession, rating_files: str, movie_file: str) -> DataFrame:
    """Left join rating lines to the catalogue and assign each output row a ``row_key``.

    Valid ratings yield one row per matching catalogue line. Invalid or unmatched lines yield one row.
    """
    movies_df = parse_movie_lines(read_lines(spark, movie_file)).drop("raw_line")
    catalogue = materialise(
        with_row_key(movies_df, "entry_key").withColumnRenamed("movie_id", "listed_as")
    )
    ratings_df = with_row_key(
        parse_and_validate_rating_lines(read_lines(spark, rating_files)), "row_key"
    )
    if not catalogue.fits_broadcast:
        # A non-broadcast lookup scans the ratings twice, so materialise them to avoid re-parsing.
        ratings_df = materialise(ratings_df).frame
    keyed_df = ratings_df.withColumn(
        "listed_as", when(is_valid_rating(), col("movie_id"))
    )
    return (
        lookup(keyed_df, catalogue, "listed_as")
        .withColumn("row_key", xxhash64("row_key", "entry_key"))
        .drop("entry_key", "listed_as")
    )


def _write_subsets(
    store: TableStore, ratings_df: DataFrame, seed: int
) -> list[DataFrame]:
    if all(map(store.has, SUBSETS)):
        return [store.read(name) for name in SUBSETS]
    sampled_df = stratified_sample(
        ratings_df, "row_key", "rating", HOLDOUT_FRACTION, seed, purpose="holdout"
    )
    split_df = closed_world_holdout(sampled_df.drop("stratum"), ENTITY_KEYS, *SUBSETS)
    table_builders = {
        name: partial(split_df.where, col("subset") == name) for name in SUBSETS
    }
    return list(store.tables(table_builders).values())
