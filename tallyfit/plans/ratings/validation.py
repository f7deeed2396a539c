"""Validate the rating model on ratings that arrived after training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tallyfit.models.effects import Effects
from tallyfit.operators.joins import reusable_lookup
from tallyfit.operators.metrics import metrics_per_setting, rank_by
from tallyfit.plans.ratings.effects import (
    FACTORS,
    MOVIE_FACTOR,
    train_effects,
    train_regression,
    meets_goal,
)
from tallyfit.plans.ratings.splits import read_new_feed_ratings
from tallyfit.runtime import create_local_frame, run_parallel

SHRINKAGE_GRID = range(11)


def effects_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics after adding each effect, and then the regression."""
    (effects, regression), new_ratings = run_parallel(
        spark,
        lambda: train_regression(spark, data_dir),
        lambda: read_new_feed_ratings(spark, data_dir),
    )
    stages = {"mean": effects.prediction([])}
    for num_factors, factor in enumerate(FACTORS, 1):
        stages[factor.name] = effects.prediction(FACTORS[:num_factors])
    stages["regression"] = regression.model.prediction()
    metrics = _evaluate_candidates(_join_known_effects(new_ratings, effects), stages)
    stage_metrics = metrics.withColumnsRenamed({"candidate": "stage", "r2_sse": "r2"})
    return stage_metrics.select("stage", "n", "sse", "rmse", "r2", meets_goal())


def effects_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE for each shrinkage from 0 to 10, fitting all in the same three passes."""
    effects, new_ratings = run_parallel(
        spark,
        lambda: train_effects(spark, data_dir, SHRINKAGE_GRID),
        lambda: read_new_feed_ratings(spark, data_dir),
    )
    candidates = {
        str(value): effects.prediction(variant=i)
        for i, value in enumerate(SHRINKAGE_GRID)
    }
    is_best = rank_by(F.round("rmse", 9).asc_nulls_last(), "shrinkage") == 1
    return (
        _evaluate_candidates(_join_known_effects(new_ratings, effects), candidates)
        .selectExpr("int(candidate) AS shrinkage", "n", "rmse")
        .withColumn("is_best", is_best)
    )


def _join_known_effects(ratings: DataFrame, effects: Effects) -> DataFrame:
    """Join the effects to the ratings, keeping only users and movies seen in training."""
    movie_ages = effects.tables[MOVIE_FACTOR].select("movie_id", "movie_age")
    enriched_df = reusable_lookup(ratings, movie_ages, "movie_id")
    return effects.attach(enriched_df).where(
        "b_movie IS NOT NULL AND b_user IS NOT NULL"
    )


def _evaluate_candidates(
    ratings: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute one row of regression metrics per ``candidate`` in one pass, even on empty input."""
    candidates_df = create_local_frame(
        ratings.sparkSession, enumerate(predictions), "setting int, candidate string"
    )
    metrics = metrics_per_setting(ratings, "rating", array(*predictions.values()))
    return candidates_df.join(metrics, "setting", "left").fillna({"n": 0})
