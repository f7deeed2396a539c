import numpy as np
import pytest

from tallyfit.plans.ratings import exploration, sql
from tallyfit.plans.ratings.report import rating_exploration_report
from tests.support import (
    Stopped,
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    stop_before_publishing,
)

REPORT_TABLES = (
    exploration.rating_distinct_counts,
    exploration.rating_missing_counts,
    exploration.activity_histogram,
    exploration.rating_histogram,
    exploration.movie_age_means,
    exploration.movie_age_loess,
    exploration.genre_counts,
    exploration.genre_error_bars,
)


def test_loess_matches_smoother_matrix(spark, tables):
    points = tables.frame(sql.MOVIE_AGE_MEANS).dropna().sort_values("movie_age")
    ages = points.movie_age.to_numpy(float)
    means = points.mean_rating.to_numpy()
    smoother = []
    for age in ages:
        distance = np.abs(ages - age)
        bandwidth = np.sort(distance)[int(0.75 * len(ages)) - 1]
        weights = np.diag(np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3)
        design = np.vander(ages - age, 3, increasing=True)
        smoother.append(
            np.linalg.solve(design.T @ weights @ design, design.T @ weights)[0]
        )
    fitted = np.array(smoother) @ means
    variance = np.sum((means - fitted) ** 2) / np.sum(
        (np.eye(len(ages)) - smoother) ** 2
    )

    result = collect_as_pandas(
        exploration.movie_age_loess(spark, tables.path), "movie_age"
    )
    assert_close(result.index, ages)
    assert_close(result.smooth, fitted)
    assert_close(result.se, np.sqrt(variance) * np.linalg.norm(smoother, axis=1))


def test_approximate_distinct_counts_are_within_five_percent(spark, any_tables):
    count_exprs = "count(*), count(DISTINCT user_id), count(DISTINCT movie_id)"
    expected = any_tables.rows(
        f"""SELECT 'all', NULL, {count_exprs} FROM ratings UNION ALL
        SELECT 'genre', genre, {count_exprs} FROM ({sql.RATING_GENRE_ROWS}) GROUP BY genre"""
    )
    result = {
        row[:2]: row[2:]
        for row in exploration.approx_distinct_counts(spark, any_tables.path).collect()
    }
    assert len(result) == len(expected)
    for scope, genre, n, *distinct_counts in expected:
        assert result[scope, genre][0] == n
        for estimate, exact in zip(result[scope, genre][1:], distinct_counts):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_report_writes_all_tables_and_returns_summary_after_restart(
    spark, awkward, tmp_path
):
    with stop_before_publishing("genre_counts"), pytest.raises(Stopped):
        rating_exploration_report(spark, awkward.path, str(tmp_path))
    assert not (tmp_path / "genre_counts").exists()
    summary_df = rating_exploration_report(spark, awkward.path, str(tmp_path))
    for query in REPORT_TABLES:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{query.__name__}"),
            query(spark, awkward.path),
        )
    activity_sql = f"SELECT bin, n_keys FROM ({sql.ACTIVITY_HISTOGRAM})"
    section_queries = {
        "distinct": f"""SELECT unnest(['user_id', 'movie_id']),
            unnest([unique_users, unique_movies]) FROM ({sql.RATING_DISTINCT_COUNTS})""",
        "missing": f"SELECT column_name, n_missing FROM ({sql.RATING_MISSING_COUNTS})",
        "user_activity": f"{activity_sql} WHERE key_column = 'user_id'",
        "movie_activity": f"{activity_sql} WHERE key_column = 'movie_id'",
        "rating": f"SELECT centre, n FROM ({sql.RATING_HISTOGRAM})",
        "age_mean": f"SELECT movie_age, mean_rating FROM ({sql.MOVIE_AGE_MEANS})",
        "age_smooth": f"SELECT movie_age, smooth FROM '{tmp_path}/movie_age_loess/*.parquet'",
        "genre_count": f"SELECT genre, n FROM ({sql.GENRE_COUNTS})",
        "genre_mean": f"SELECT genre, mean_rating FROM ({sql.GENRE_ERROR_BARS})",
        "genre_se": f"SELECT genre, se FROM ({sql.GENRE_ERROR_BARS})",
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS section, #1::VARCHAR AS item, #2::DOUBLE AS value FROM ({statement})"
        for name, statement in section_queries.items()
    )
    awkward.check(summary_df, expected_sql)
