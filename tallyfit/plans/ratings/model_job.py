"""End-to-end rating model job, from raw files to scoring the final holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.blend import BlendedEffects, regress_on_effects
from tallyfit.models.effects import Effects, fit_effects
from tallyfit.operators.metrics import regression_metrics
from tallyfit.operators.profile import count_missing
from tallyfit.operators.splits import closed_world_holdout, stratified_sample
from tallyfit.plans.ratings.dataset import write_dataset
from tallyfit.plans.ratings.effects import FACTORS, SHRINKAGE, meets_goal
from tallyfit.plans.ratings.enrichment import ENTITY_KEYS, movie_age
from tallyfit.plans.ratings.splits import HOLDOUT_FRACTION, SEED
from tallyfit.runtime import run_parallel
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import RATING_FIELDS


def run_rating_model_job(
    spark: SparkSession,
    rating_files: str,
    movie_file: str,
    output: str | None = None,
    seed: int = SEED,
    shrinkage: float = SHRINKAGE,
    refit: bool = False,
) -> DataFrame:
    """Build the dataset, train and test the model on the working set, then score the holdout.

    Before scoring the holdout, the effects are refitted on the full working set. The regression
    on those effects reuses the coefficients from the training split unless ``refit`` is set.

    In addition to the dataset tables, writes ``missing_values`` (over all input rows), ``split``,
    ``model``, ``final_model``, ``predictions`` and ``metrics``, which flags whether the goal is met.
    Returns the predictions.
    """
    inputs = [rating_files, movie_file]
    settings = (seed, float(shrinkage), refit)
    store = TableStore.for_job(spark, "rating-model-job", output, inputs, settings)
    full_working_df, full_holdout_df = write_dataset(
        store, rating_files, movie_file, seed
    )
    missing_counts = count_missing(
        store.read("joined").select(*RATING_FIELDS, "title", "genres")
    )
    working_df = _select_model_columns(full_working_df)
    holdout_df = _select_model_columns(full_holdout_df)

    (model, split_df), effects, _ = run_parallel(
        spark,
        lambda: _train_model(store, working_df, seed, shrinkage),
        lambda: _fit_final_effects(store.folder("final_model"), working_df, shrinkage),
        lambda: store.write("missing_values", missing_counts),
    )
    blend = model.blend
    if refit:
        blend = regress_on_effects(effects.attach(working_df), "rating", effects).model
    final_model = BlendedEffects(effects, blend)

    def predict() -> DataFrame:
        scored_df = model.score(split_df).unionByName(final_model.score(holdout_df))
        return scored_df.select(*RATING_FIELDS, "movie_age", "subset", "prediction")

    predictions, _ = run_parallel(
        spark,
        lambda: store.table("predictions", predict),
        lambda: final_model.save(store.folder("final_model")),
    )
    metrics = regression_metrics(predictions, "rating", by=["subset"])
    store.write(
        "metrics", metrics.select("subset", "n", "n_unscored", "rmse", meets_goal())
    )
    return predictions


def _select_model_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "row_key", *RATING_FIELDS, movie_age().alias("movie_age"), "subset"
    )


def _split_train_test(working_df: DataFrame, seed: int) -> DataFrame:
    df = working_df.drop("subset")
    sampled_df = stratified_sample(
        df, "row_key", "rating", HOLDOUT_FRACTION, seed, purpose="test"
    )
    return closed_world_holdout(sampled_df, ENTITY_KEYS).drop("stratum", "drawn")


def _train_model(
    store: TableStore, working_df: DataFrame, seed: int, shrinkage: float
) -> tuple[BlendedEffects, DataFrame]:
    """Split the working set and fit on the training rows; return the model and the split."""
    split_df = store.table("split", lambda: _split_train_test(working_df, seed))
    model_store = store.folder("model")
    if BlendedEffects.is_saved(model_store):
        return BlendedEffects.load(model_store, FACTORS), split_df
    effects, features_df = fit_effects(
        split_df.where("subset = 'train'"), "rating", FACTORS, shrinkage
    )
    regression = regress_on_effects(features_df, "rating", effects)
    model_store.write("coefficients", regression.coefficients(store.spark))
    model = BlendedEffects(effects, regression.model)
    model.save(model_store)
    return model, split_df


def _fit_final_effects(
    model_store: TableStore, working_df: DataFrame, shrinkage: float
) -> Effects:
    if BlendedEffects.is_saved(model_store):
        return BlendedEffects.load(model_store, FACTORS).effects
    effects, _ = fit_effects(working_df, "rating", FACTORS, shrinkage)
    return effects
