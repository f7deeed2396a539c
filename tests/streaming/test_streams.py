"""Test that streams produce exact results with incremental input and mid-batch failures."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyfit.plans.houses.linear import FINAL_PREDICTORS
from tallyfit.plans.houses.scoring import save_price_model
from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.scoring import save_rating_model
from tallyfit.session import overridden
from tallyfit.sources.tables import read_table
from tallyfit.streaming import houses, ratings, sums
from tallyfit.streaming.errors import read_current_errors
from tallyfit.streaming.running import Pace
from tests import brute_force, made_up
from tests.support import (
    assert_close,
    collect_as_pandas,
    stop_before_publishing,
    write_text,
)

STREAM_SETTINGS = Pace(files_per_batch=1, state_partitions=2)


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Provide a function that streams a table as three files and returns the output directory."""
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()

    def run_stream(
        start_query,
        table,
        *inputs,
        order_by="hash(row_number() OVER ())",
        stop_at="figures",
    ):
        rows = awkward.rows(f"FROM {table} ORDER BY {order_by}")

        def write_batch(batch_id):
            batch_rows = rows[
                batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3
            ]
            if table.endswith("_lines"):
                write_text(
                    source_dir / f"{batch_id}.txt", [row[-1] for row in batch_rows]
                )
            else:
                made_up.write_table(
                    source_dir / f"{batch_id}.parquet", table, batch_rows
                )

        def process_available():
            start_query(
                spark, str(source_dir), *inputs, output_dir, STREAM_SETTINGS
            ).awaitTermination()

        write_batch(0)
        process_available()
        write_batch(1)
        write_batch(2)
        if stop_at:
            published_files = sorted(tmp_path.glob(f"output/{stop_at}/*/*"))
            with stop_before_publishing(f"{stop_at}/0000000001"):
                with pytest.raises(StreamingQueryException):
                    process_available()
            assert sorted(tmp_path.glob(f"output/{stop_at}/*/*")) == published_files
        process_available()
        # Delete the last batch's commit log entry to replay it even though its output exists.
        for commit_file in (tmp_path / "output/_checkpoint/commits").glob("*2*"):
            commit_file.unlink()
        process_available()
        return output_dir

    return run_stream


def compute_expected_error_metrics(scored, period, label_col):
    errors = (scored.prediction - scored[label_col]).where(
        np.isfinite(scored[label_col])
    )
    metrics = errors.groupby(period).agg(["size", "count", "mean"])
    return metrics.assign(rmse=np.sqrt((errors**2).groupby(period).mean()))


def test_ingest_accepts_or_quarantines_every_line(spark, awkward, replay):
    output_dir = replay(ratings.start_rating_ingest, "rating_lines", stop_at=None)
    accepted_df = ratings.read_ingested_ratings(spark, output_dir)
    awkward.check(
        accepted_df,
        f"""SELECT *, strftime({sql.LOCAL_TIME}, '%Y') AS rating_year
        FROM ({sql.PARSED_RATING_LINES})
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL""",
    )
    quarantined_lines = [
        line for (line,) in ratings.read_quarantined_lines(spark, output_dir).collect()
    ]
    assert accepted_df.count() + len(quarantined_lines) == len(
        awkward.rows("FROM rating_lines")
    )
    assert {"", "1;2;3;4", "1::2"} <= set(quarantined_lines)


@pytest.mark.parametrize("stop_at", ["additions", "totals"])
def test_movie_effects_deduplicate_redelivered_rows(
    spark, awkward, replay, monkeypatch, stop_at
):
    monkeypatch.setattr(sums, "FOLD_EVERY", 2)
    output_dir = replay(ratings.start_movie_effects, "rating_feed", stop_at=stop_at)
    effects_df = ratings.read_current_movie_effects(spark, output_dir)
    expected_sql = sql.MOVIE_EFFECTS.replace(
        "FROM ratings", "FROM (SELECT DISTINCT * FROM rating_feed)"
    )
    awkward.check(effects_df.drop("total"), expected_sql)


def test_monthly_genre_stats_match_reference(spark, awkward, either_plan, replay):
    output_dir = replay(
        ratings.start_genre_stats,
        "rating_feed",
        read_table(spark, awkward.path, "movies"),
    )
    awkward.check(
        ratings.read_current_genre_stats(spark, output_dir),
        f"""SELECT rating_month, genre, count(*) AS n, avg(rating) AS mean_rating,
                   stddev_samp(rating) / sqrt(count(*)) AS se
        FROM (SELECT strftime({sql.LOCAL_TIME}, '%Y-%m') AS rating_month,
                     unnest({sql.GENRE_ARRAY}) AS genre, rating
              FROM (SELECT DISTINCT * FROM rating_feed) LEFT JOIN movies USING (movie_id)
              WHERE isfinite(rating) AND rated_at IS NOT NULL)
        GROUP BY ALL""",
    )


def test_saved_rating_model_daily_error_metrics(
    spark, awkward, either_plan, replay, tmp_path
):
    save_rating_model(spark, awkward.path, f"{tmp_path}/model")
    movies_df = read_table(spark, awkward.path, "movies")
    output_dir = replay(
        ratings.start_error_monitor, "rating_feed", f"{tmp_path}/model", movies_df
    )

    model = brute_force.ReferenceRatingModel(
        brute_force.usable(brute_force.ratings_with_movie_age(awkward))
    )
    scored_feed = model.score(
        brute_force.ratings_with_movie_age(awkward, "rating_feed")
    )
    sent_day_by_id = dict(
        awkward.rows(
            "SELECT rating_id, make_timestamp(epoch_us(sent_at))::DATE FROM rating_feed"
        )
    )
    expected = compute_expected_error_metrics(
        scored_feed, scored_feed.index.map(sent_day_by_id), "rating"
    )
    result = collect_as_pandas(read_current_errors(spark, output_dir), "sent_day")
    assert list(result.index) == list(expected.index)
    assert_close(result[["n", "n_scored", "bias", "rmse"]], expected)
    assert list(result.meets_goal) == list(expected.rmse < 0.8649)


def test_saved_price_model_monthly_error_metrics(spark, awkward, replay, tmp_path):
    save_price_model(spark, awkward.path, f"{tmp_path}/model")
    output_dir = replay(houses.start_house_scoring, "house_lines", f"{tmp_path}/model")

    sales = brute_force.expected_scored_sales(awkward)
    periods = (sales.sale_year.map("{:.0f}-".format) + sales.sale_month).fillna(
        "undated"
    )
    expected = compute_expected_error_metrics(sales, periods, "price")
    result = collect_as_pandas(
        read_current_errors(spark, output_dir).fillna("undated"), "sale_period"
    )
    assert list(result.index) == list(expected.index)
    assert_close(result[["n", "n_scored", "bias", "rmse"]], expected)
    assert spark.read.parquet(f"{output_dir}/scored_sales").count() == len(sales)


def test_refreshed_model_matches_batch_fit_when_reference_level_arrives_last(
    spark, awkward, replay
):
    output_dir = replay(
        houses.start_price_model_refresh, "houses", order_by="zipcode::VARCHAR DESC"
    )
    expected = brute_force.ReferenceRegression(
        awkward.complete_sales, "price", FINAL_PREDICTORS
    )
    result = collect_as_pandas(houses.read_current_price_model(spark, output_dir))
    assert list(result.term) == expected.terms and set(result.n) == {
        len(awkward.complete_sales)
    }
    assert_close(result.estimate, expected.estimates.reindex(expected.terms))


def test_large_model_is_not_broadcast_per_batch(spark, tmp_path, monkeypatch):
    def broadcast_with_size_check(df):
        assert df.count() < 100
        return original_broadcast(df)

    # Synthetic ratings and movie titles.
    ratings_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS rating_id",
        "id % 301 AS user_id",
        "id % 200 AS movie_id",
        "3 + sin(id * id) AS rating",
        "timestamp_seconds(0) AS sent_at",
    )
    movies_df = spark.range(200).selectExpr(
        "id AS movie_id", "concat('A (199', id % 3, ')') AS title"
    )
    feed_dir, model_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("ratings.parquet", "model", "output")
    )
    ratings_df.write.parquet(feed_dir)
    movies_df.write.parquet(f"{tmp_path}/movies.parquet")
    save_rating_model(spark, str(tmp_path), model_dir)
    original_broadcast = broadcast
    monkeypatch.setattr(F, "broadcast", broadcast_with_size_check)
    with overridden(spark, {"spark.tallyfit.broadcastBytes": 20_000}):
        ratings.start_error_monitor(
            spark, feed_dir, model_dir, movies_df, output_dir, STREAM_SETTINGS
        ).awaitTermination()
    assert read_current_errors(spark, output_dir).select("n", "n_scored").collect() == [
        (2_000, 2_000)
    ]
