"""Upsert incremental deliveries into the stored movie catalogue and ratings.

Deliveries are numbered consecutively from 1. Merges are idempotent, so a retry is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc, lit

from tallyfit.operators.joins import upsert
from tallyfit.operators.ordering import top_n_per_group
from tallyfit.plans.ratings.effects import compute_movie_totals, with_movie_effects
from tallyfit.plans.ratings.enrichment import is_valid_rating
from tallyfit.plans.ratings.loading import parse_movie_lines
from tallyfit.runtime import materialise, measure_size
from tallyfit.sources.store import SnapshotTable, TableStore
from tallyfit.sources.tables import MOVIE_FIELDS, TABLE_SCHEMAS, read_table, table_paths


class MovieCatalogue:
    """A versioned movie catalogue. Each snapshot records a movie's change type in ``status``."""

    def __init__(self, store: TableStore, initial: DataFrame):
        self._store = store
        self._snapshots = SnapshotTable(store, "catalogue")
        if not self._snapshots.numbers():
            self._snapshots.publish(
                0, lambda: initial.withColumn("status", lit("inserted"))
            )

    def current(self) -> DataFrame:
        return self._snapshots.latest().drop("status")

    def merge(self, lines: DataFrame, delivery: int) -> DataFrame:
        """Upsert catalogue lines, keeping the highest ``line_id`` per movie. Nothing is deleted."""
        parsed_df = parse_movie_lines(lines)
        invalid_df = parsed_df.where("movie_id IS NULL").select(*lines.columns)
        self._store.write(f"set_aside/delivery={delivery}", invalid_df)
        valid_df = parsed_df.where("movie_id IS NOT NULL").select(
            "line_id", *MOVIE_FIELDS
        )
        latest_df = top_n_per_group(valid_df, ["movie_id"], [desc("line_id")], 1)
        return self._snapshots.advance(
            delivery, lambda existing_df: _upsert_movies(existing_df, latest_df)
        )


def _upsert_movies(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    old_df = existing_df.selectExpr("movie_id", "struct(title, genres) AS old")
    new_df = updates_df.selectExpr("movie_id", "struct(title, genres) AS new")
    return old_df.join(new_df, "movie_id", "full").selectExpr(
        "movie_id",
        "coalesce(new, old).title AS title",
        "coalesce(new, old).genres AS genres",
        """CASE WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL OR new = old THEN 'unchanged' ELSE 'updated' END AS status""",
    )


class RatingStore:
    """A merge-on-read ratings table: an immutable base plus the feed rows that override it.

    A delivery rewrites only the overrides. Once those grow large, compact them by creating a new
    store from :meth:`current`.
    """

    def __init__(self, store: TableStore, initial: DataFrame):
        self._base = store.write("base", initial.select(*TABLE_SCHEMAS["ratings"]))
        self._overrides = SnapshotTable(store, "overrides", first=1)
        self._effects = SnapshotTable(store, "movie_effects", first=1)

    def current(self) -> DataFrame:
        """Return the merged ratings, with ``from_feed`` flagging rows that came from a delivery."""
        return self._merged(self._overrides.latest())

    def merge(self, feed: DataFrame, delivery: int) -> DataFrame:
        """Upsert feed rows by ``rating_id`` and return the refreshed movie effects."""
        updates_df = feed.select(*self._base.columns).distinct()

        def upsert_overrides(existing_df: DataFrame | None) -> DataFrame:
            return (
                updates_df
                if existing_df is None
                else upsert(existing_df, materialise(updates_df), "rating_id")
            )

        overrides = self._overrides.advance(delivery, upsert_overrides)
        return self._effects.publish(delivery, lambda: self._movie_effects(overrides))

    def _merged(self, overrides: DataFrame | None) -> DataFrame:
        base = self._base.withColumn("from_feed", lit(False))
        if overrides is None:
            return base
        return upsert(
            base,
            measure_size(overrides.withColumn("from_feed", lit(True))),
            "rating_id",
        )

    def _movie_effects(self, overrides: DataFrame) -> DataFrame:
        valid_df = self._merged(overrides).where(is_valid_rating())
        feed_count = count_if("from_feed").alias("n_from_feed")
        return with_movie_effects(compute_movie_totals(valid_df, feed_count))


def merge_catalogue_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str,
    delivery: int,
    output: str | None = None,
) -> DataFrame:
    """Merge a delivery's ``movie_lines`` into the copy of ``movies`` stored in ``output``."""
    store = TableStore.for_job(
        spark, "catalogue", output, table_paths(data_dir, "movies")
    )
    store.claim(f"_deliveries/{delivery}", table_paths(delivery_dir, "movie_lines"))
    catalogue = MovieCatalogue(store, read_table(spark, data_dir, "movies"))
    return catalogue.merge(read_table(spark, delivery_dir, "movie_lines"), delivery)


def merge_feed_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str,
    delivery: int,
    output: str | None = None,
) -> DataFrame:
    """Merge a delivery's ``rating_feed`` into the copy of ``ratings`` stored in ``output``."""
    store = TableStore.for_job(
        spark, "ledger", output, table_paths(data_dir, "ratings")
    )
    store.claim(f"_deliveries/{delivery}", table_paths(delivery_dir, "rating_feed"))
    rating_store = RatingStore(store, read_table(spark, data_dir, "ratings"))
    return rating_store.merge(read_table(spark, delivery_dir, "rating_feed"), delivery)


def movie_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the first delivery and return the catalogue with each movie's change status."""
    return merge_catalogue_delivery(spark, data_dir, data_dir, 1, output)


def ratings_feed_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the first delivery of new and corrected ratings and return the movie effects."""
    effects = merge_feed_delivery(spark, data_dir, data_dir, 1, output)
    return effects.select("movie_id", "n", "n_from_feed", "mean_rating", "effect")
