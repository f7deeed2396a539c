import numpy as np
import pytest

from tallyfit.plans.ratings import sql
from tallyfit.plans.ratings.dataset import build_rating_dataset
from tallyfit.plans.ratings.loading import load_movie_file, load_rating_files
from tallyfit.plans.ratings.model_job import run_rating_model_job
from tallyfit.plans.ratings.upkeep import (
    MovieCatalogue,
    RatingStore,
    merge_feed_delivery,
)
from tallyfit.sources.store import TableStore
from tallyfit.sources.tables import read_table
from tests import brute_force
from tests.support import (
    Stopped,
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    stop_before_publishing,
)

VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)
JOINED_RATINGS_SQL = f"""
SELECT r.*, title, genres FROM (FROM ({sql.PARSED_RATING_LINES}) WHERE {VALID_RATING_FILTER}) r
LEFT JOIN ({sql.PARSED_MOVIE_LINES}) USING (movie_id)"""


def write_archive_files(tables, base_dir):
    return (
        tables.write_lines("rating_lines", base_dir / "ratings"),
        tables.write_lines("movie_lines", base_dir / "movies", n_files=1),
    )


def test_files_load_into_typed_tables(spark, any_tables, tmp_path):
    rating_files, movie_file = write_archive_files(any_tables, tmp_path)
    any_tables.check(load_rating_files(spark, rating_files), sql.PARSED_RATING_LINES)
    movies_sql = f"SELECT movie_id, title, genres FROM ({sql.PARSED_MOVIE_LINES})"
    any_tables.check(load_movie_file(spark, movie_file), movies_sql)


def test_dataset_preserves_rows_and_holds_out_only_known_users_and_movies(
    spark, tables, tmp_path
):
    result = build_rating_dataset(
        spark, *write_archive_files(tables, tmp_path), f"{tmp_path}/out"
    )
    tables.check(result.drop("drawn", "subset"), JOINED_RATINGS_SQL)
    rows = collect_as_pandas(result)
    brute_force.assert_stratified_tenth(rows)
    assert (
        rows.subset == np.where(brute_force.closed_world_mask(rows), "holdout", "work")
    ).all()
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/set_aside")
    tables.check(
        quarantined_df.drop("raw_line"),
        f"FROM ({sql.PARSED_RATING_LINES}) WHERE NOT ({VALID_RATING_FILTER})",
    )
    assert quarantined_df.where("raw_line IS NULL").isEmpty()


def test_dataset_is_independent_of_input_file_layout(spark, awkward, tmp_path):
    rating_files, movie_file = write_archive_files(awkward, tmp_path)
    repartitioned_files = awkward.write_lines(
        "rating_lines", tmp_path / "recut", n_files=7
    )
    assert_same_rows(
        build_rating_dataset(spark, rating_files, movie_file),
        build_rating_dataset(spark, repartitioned_files, movie_file),
    )


def test_model_job_predictions_match_reference_for_each_split(spark, tables, tmp_path):
    result = run_rating_model_job(
        spark, *write_archive_files(tables, tmp_path), f"{tmp_path}/out"
    )
    tables.check(
        result.select(result.columns[:4]),
        f"SELECT * EXCLUDE (title, genres) FROM ({JOINED_RATINGS_SQL})",
    )
    rows = collect_as_pandas(result.fillna(brute_force.NULL_KEY, ["movie_age"]))
    train, test, holdout = (
        rows[rows.subset == name] for name in ("train", "test", "holdout")
    )
    train_and_test = rows.drop(holdout.index)
    for key in ("user_id", "movie_id"):
        assert (
            test[key].isin(train[key]).all()
            and holdout[key].isin(train_and_test[key]).all()
        )

    model = brute_force.ReferenceRatingModel(train)
    assert_close(train_and_test.prediction, model.score(train_and_test).prediction)
    holdout_features = brute_force.ReferenceRatingModel(train_and_test).attach(holdout)
    assert_close(holdout.prediction, model.regression.predict(holdout_features))

    metrics = collect_as_pandas(spark.read.parquet(f"{tmp_path}/out/metrics"), "subset")
    for name, subset in (("test", test), ("holdout", holdout)):
        rmse = brute_force.rmse(subset.rating, subset.prediction)
        assert_close(
            metrics.loc[name],
            [len(subset), subset.prediction.isna().sum(), rmse, rmse < 0.8649],
        )


def test_model_job_missing_value_counts_include_invalid_rows(spark, awkward, tmp_path):
    run_rating_model_job(
        spark, *write_archive_files(awkward, tmp_path), f"{tmp_path}/out"
    )
    invalid_sql = f"FROM ({sql.PARSED_RATING_LINES}) WHERE NOT ({VALID_RATING_FILTER})"
    rows = awkward.frame(f"({JOINED_RATINGS_SQL}) UNION ALL BY NAME ({invalid_sql})")
    expected = [
        (name, len(rows), n_missing) for name, n_missing in rows.isna().sum().items()
    ]
    assert rows.user_id.isna().any()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/missing_values"), expected)


def test_model_job_can_refit_regression_for_holdout(spark, awkward, tmp_path):
    result = run_rating_model_job(
        spark, *write_archive_files(awkward, tmp_path), refit=True
    )
    rows = collect_as_pandas(result.fillna(brute_force.NULL_KEY, ["movie_age"]))
    holdout = rows[rows.subset == "holdout"]
    train_and_test = rows[rows.subset != "holdout"]
    assert_close(
        holdout.prediction,
        brute_force.ReferenceRatingModel(train_and_test).score(holdout).prediction,
    )


@pytest.mark.parametrize("table", ["holdout", "blend", "metrics"])
def test_model_job_produces_same_outputs_after_restart(spark, sample, tmp_path, table):
    files = write_archive_files(sample, tmp_path)
    with stop_before_publishing(table), pytest.raises(Stopped):
        run_rating_model_job(spark, *files, f"{tmp_path}/out")
    resumed_df = run_rating_model_job(spark, *files, f"{tmp_path}/out")
    assert_same_rows(resumed_df, run_rating_model_job(spark, *files))
    assert spark.read.parquet(f"{tmp_path}/out/metrics").count() == 3


def test_catalogue_merge_is_idempotent(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward.path, "movie_lines")
    catalogue = MovieCatalogue(
        TableStore(spark, str(tmp_path)), read_table(spark, awkward.path, "movies")
    )
    first_result = catalogue.merge(lines_df, delivery=1).collect()
    assert_same_rows(catalogue.merge(lines_df, delivery=1), first_result)
    assert {row.status for row in catalogue.merge(lines_df, delivery=2).collect()} == {
        "unchanged"
    }
    assert_same_rows(catalogue.current(), [row[:3] for row in first_result])
    quarantined_df = spark.read.parquet(f"{tmp_path}/set_aside").where("delivery = 1")
    assert {row.raw_line for row in quarantined_df.collect()} == {
        "",
        "x::No id (1999)::Heist",
    }


def test_feed_merge_rejects_reused_delivery_id_with_different_inputs(
    spark, awkward, sample, tmp_path
):
    for _ in range(2):
        effects_df = merge_feed_delivery(
            spark, awkward.path, awkward.path, 1, str(tmp_path)
        )
        awkward.check(effects_df.drop("total", "mu"), sql.RATINGS_FEED_MERGE)
    with pytest.raises(ValueError, match="other inputs"):
        merge_feed_delivery(spark, awkward.path, sample.path, 1, str(tmp_path))


def test_feed_merge_is_independent_of_batching(spark, awkward, either_plan, tmp_path):
    feed_df = read_table(spark, awkward.path, "rating_feed")
    rating_store = RatingStore(
        TableStore(spark, str(tmp_path)), read_table(spark, awkward.path, "ratings")
    )
    for delivery_id, condition in [(1, "< 2"), (1, "< 2"), (2, "> 0"), (3, "= 1")]:
        effects_df = rating_store.merge(
            feed_df.where(f"rating_id % 3 {condition}"), delivery_id
        )
    awkward.check(effects_df.drop("total", "mu"), sql.RATINGS_FEED_MERGE)
    ids_sql = "SELECT rating_id FROM ratings UNION SELECT rating_id FROM rating_feed"
    awkward.check(rating_store.current().select("rating_id"), ids_sql)
