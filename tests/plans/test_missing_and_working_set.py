from itertools import permutations
from pathlib import Path

import numpy as np
from pyspark.sql.functions import expr, xxhash64

from tallyfit.plans.houses.cleaning import NUMERIC_COLUMNS
from tallyfit.plans.houses.sql import HOUSE_CLEAN
from tallyfit.plans.missing import strict_missing_figures
from tallyfit.plans.ratings.dataset import build_rating_dataset
from tallyfit.plans.ratings.report import rating_exploration_report, report_working_set
from tallyfit.plans.ratings.sql import RATING_GENRE_ROWS
from tests.support import assert_same_rows


def test_strict_statistic_is_null_when_any_value_is_missing(spark, any_tables):
    stats = []
    for genre, n, n_missing, mean, se in any_tables.rows(
        f"""SELECT genre, count(*), count(*) - count(value), avg(value),
            stddev_samp(value) / sqrt(count(value))
        FROM (SELECT genre, if(isfinite(rating), rating, NULL) AS value FROM ({RATING_GENRE_ROWS}))
        GROUP BY genre"""
    ):
        stats += [("genre_mean", "rating", genre, n, n_missing, mean)]
        stats += [("genre_se", "rating", genre, n, n_missing, se)]
    sales = any_tables.frame(HOUSE_CLEAN)
    for pair in permutations(NUMERIC_COLUMNS, 2):
        complete_cases = sales[list(pair)].dropna().astype(float)
        r = (
            float(np.corrcoef(complete_cases.T)[0, 1])
            if complete_cases.nunique().min() > 1
            else None
        )
        stats.append(
            ("correlation", *pair, len(sales), len(sales) - len(complete_cases), r)
        )
    expected = [(*row, None if row[-1] else value, value) for *row, value in stats]
    assert_same_rows(strict_missing_figures(spark, any_tables.path), expected)


def test_working_set_report_matches_rating_exploration_report(spark, awkward, tmp_path):
    input_paths = [
        awkward.write_lines(name, tmp_path / name)
        for name in ("rating_lines", "movie_lines")
    ]
    actual = report_working_set(spark, *input_paths, f"{tmp_path}/out")
    working_set_df = build_rating_dataset(spark, *input_paths).where("subset = 'work'")
    assert spark.read.parquet(f"{tmp_path}/out/holdout").count() > 0

    # The stored tables need a unique movie_id per catalogue entry, so derive a surrogate key.
    ratings_df = working_set_df.withColumn(
        "movie_id", xxhash64("movie_id", "title", "genres")
    )
    ratings_df.write.parquet(f"{tmp_path}/ratings.parquet")
    movies_df = ratings_df.select("movie_id", "title", "genres").distinct()
    movies_df.write.parquet(f"{tmp_path}/movies.parquet")
    depends_on_movie_id = expr(
        "section = 'movie_activity' OR section = 'distinct' AND item = 'movie_id'"
    )
    expected = rating_exploration_report(spark, str(tmp_path))
    assert_same_rows(
        actual.where(~depends_on_movie_id), expected.where(~depends_on_movie_id)
    )
    totals = actual.where(depends_on_movie_id).groupBy("section").sum("value").collect()
    assert [total for _, total in totals] == [
        working_set_df.select("movie_id").distinct().count()
    ] * 2
