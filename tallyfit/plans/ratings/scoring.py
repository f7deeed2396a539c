"""Save the rating model and score new ratings with the saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.blend import BlendedEffects
from tallyfit.operators.joins import reusable_lookup
from tallyfit.plans.ratings.effects import FACTORS, train_regression
from tallyfit.plans.ratings.enrichment import get_movie_ages
from tallyfit.runtime import measure_size
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table, table_paths


def save_rating_model(spark: SparkSession, data_dir: str, output: str) -> None:
    """Fit the effects and their regression on all stored ratings, and save both."""
    inputs = table_paths(data_dir, "ratings", "movies")
    store = TableStore.for_job(spark, "rating-model", output, inputs)
    if not BlendedEffects.is_saved(store):
        effects, regression = train_regression(spark, data_dir)
        BlendedEffects(effects, regression.model).save(store)


class RatingScorer:
    """Scores ratings with a saved model, looking up each movie's age in the catalogue.

    A lookup table is broadcast only if its size times ``num_batches`` fits the broadcast limit.
    """

    def __init__(self, model_dir: str, movies: DataFrame, num_batches: int = 1):
        model = BlendedEffects.load(TableStore(movies.sparkSession, model_dir), FACTORS)
        tables = {
            factor: replace(table, uses=num_batches)
            for factor, table in model.effects.tables.items()
        }
        self._model = replace(model, effects=replace(model.effects, tables=tables))
        self._ages = replace(measure_size(get_movie_ages(movies)), uses=num_batches)

    def score(self, ratings: DataFrame) -> DataFrame:
        """Add the effect and ``prediction`` columns; unscorable rows are kept with nulls."""
        return self._model.score(reusable_lookup(ratings, self._ages, "movie_id"))


def rating_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model, reload it and score the deduplicated rating feed.

    Writes ``model``, ``predictions`` and ``coverage``, which counts the unscored rows.
    """
    inputs = table_paths(data_dir, "ratings", "movies", "rating_feed")
    store = TableStore.for_job(spark, "rating-scoring", output, inputs)
    save_rating_model(spark, data_dir, store.path("model"))

    def predict() -> DataFrame:
        scorer = RatingScorer(
            store.path("model"), read_table(spark, data_dir, "movies")
        )
        feed = read_table(spark, data_dir, "rating_feed").select(
            "rating_id", "user_id", "movie_id"
        )
        effect_cols = [factor.effect() for factor in FACTORS]
        return scorer.score(feed.distinct()).select(
            "rating_id", *effect_cols, "prediction"
        )

    predictions = store.table("predictions", predict)
    coverage = predictions.selectExpr(
        "count(*) AS n", "count_if(prediction IS NULL) AS n_unscored"
    )
    store.write("coverage", coverage)
    return predictions
