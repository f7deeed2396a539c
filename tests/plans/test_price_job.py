import pytest

from tallyfit.plans.houses.price_job import run_house_price_job
from tests.brute_force import rmse, expected_scored_sales
from tests.support import (
    Stopped,
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    stop_before_publishing,
)

MODEL_NAMES = {"linear", "ridge", "lasso", "elastic_net", "svr", "tree", "forest"}


@pytest.fixture(scope="module")
def finished(spark, awkward, tmp_path_factory):
    input_path = awkward.write_lines("house_lines", tmp_path_factory.mktemp("sales"))
    output_dir = str(tmp_path_factory.mktemp("output"))
    return input_path, output_dir, run_house_price_job(spark, input_path, output_dir)


def test_leaderboard_metrics_match_stored_predictions(spark, finished):
    _, output_dir, result = finished
    leaderboard = collect_as_pandas(result).set_index("model")
    split = collect_as_pandas(spark.read.parquet(f"{output_dir}/split"), "sale_id")
    predictions = collect_as_pandas(
        spark.read.parquet(f"{output_dir}/predictions"), "model", "sale_id"
    )
    assert set(leaderboard.index) == MODEL_NAMES
    assert (
        list(leaderboard.place) == list(range(1, 8))
        and leaderboard.rmse_test.is_monotonic_increasing
    )
    for model in MODEL_NAMES:
        pdf = predictions.loc[model]
        assert pdf.subset.equals(split.subset)
        train = pdf[pdf.subset == "train"]
        test = pdf[pdf.subset == "test"].dropna()
        rmse_test = rmse(test.price, test.prediction)
        r2_test = test.price.corr(test.prediction) ** 2
        if model == "linear":
            r2_test = 1 - (test.price - test.prediction).var() / test.price.var()
        sizes = [round(0.8 * len(pdf)), len(pdf) - len(train), len(test)]
        scores = [
            train.price.corr(train.prediction) ** 2,
            r2_test,
            rmse_test,
            len(test) * rmse_test**2,
        ]
        assert_close(leaderboard.loc[model].drop("place"), sizes + scores)


def test_every_sale_is_modelled_or_quarantined(spark, awkward, finished):
    sales = expected_scored_sales(awkward).drop(columns="prediction")
    output_dir = finished[1]
    assert spark.read.parquet(f"{output_dir}/split").count() == len(sales.dropna())
    assert spark.read.parquet(f"{output_dir}/incomplete").count() == len(sales) - len(
        sales.dropna()
    )
    null_counts = collect_as_pandas(
        spark.read.parquet(f"{output_dir}/missing_values"), "column_name"
    )
    assert (
        null_counts.missing_after["price"]
        == sales.price.isna().sum()
        > null_counts.missing_before["price"]
    )


def test_rerun_after_failure_produces_same_leaderboard(spark, finished, tmp_path):
    input_path, _, expected = finished
    with stop_before_publishing("model=lasso"), pytest.raises(Stopped):
        run_house_price_job(spark, input_path, str(tmp_path))
    assert not (tmp_path / "leaderboard").exists()
    assert_same_rows(run_house_price_job(spark, input_path, str(tmp_path)), expected)


def test_every_model_outperforms_mean_price_baseline(spark, larger_sample, tmp_path):
    leaderboard = collect_as_pandas(
        run_house_price_job(spark, larger_sample.write_lines("house_lines", tmp_path))
    )
    prices = (
        expected_scored_sales(larger_sample).drop(columns="prediction").dropna().price
    )
    assert (
        leaderboard.n_train.min() >= 2_000
        and (leaderboard.rmse_test < prices.std()).all()
    )
