"""Check physical query plans, since results on small inputs cannot reveal scalability problems."""

import pytest
from pyspark.sql.functions import arrow_udf

from tallyfit.operators.metrics import metrics_per_setting
from tallyfit.plans.houses import exploration as house_exploration
from tallyfit.plans.houses.cleaning import complete_sales
from tallyfit.plans.ratings import enrichment, splits
from tallyfit.plans.ratings import exploration as rating_exploration
from tallyfit.session import overridden


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.debug.maxToStringFields": 1_000}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_small_catalogue_is_broadcast_without_shuffling_ratings(spark, sample, plan_of):
    plan = plan_of(enrichment.ratings_enrich(spark, sample.path))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalogue_is_joined_on_salted_keys(spark, awkward, large_plans, plan_of):
    plan = plan_of(enrichment.ratings_enrich(spark, awkward.path))
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_movie_age_means_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(rating_exploration.movie_age_means(spark, sample.path))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan


def test_price_geo_grid_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(house_exploration.price_geo_grid(spark, sample.path))
    assert "ReadSchema: struct<price:string,lat:double,lon:double>" in plan


def test_valid_rating_filters_are_pushed_down_to_scan(spark, sample, plan_of):
    pushed_filters = plan_of(splits.read_valid_ratings(spark, sample.path)).split(
        "PushedFilters:"
    )[1]
    assert (
        "IsNotNull(user_id)" in pushed_filters
        and "LessThan(rating,Infinity)" in pushed_filters
    )


def test_metrics_compute_predictions_once(spark, plan_of):
    predict = arrow_udf(lambda values: values, "array<double>")
    df = spark.range(5).selectExpr("id", "array(1D, id) AS inputs")
    plan = plan_of(metrics_per_setting(df, "id", predict("inputs")))
    assert plan.count(") ArrowEvalPython") == 1
