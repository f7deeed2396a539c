"""The rating queries of this package in DuckDB's SQL, stated as plainly as possible.

Tests compare each query with its statement here. The tables are views under their own names.
"""

from __future__ import annotations

from tallyfit.sources.sql import parse_double_sql, parse_integer_sql

_YEAR = r"TRY_CAST(regexp_extract(title, '(?s)([0-9]{4}).\z', 1) AS INT)"
_IS_VALID_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
LOCAL_TIME = "make_timestamp((rated_at::BIGINT - 5 * 3600) * 1000000)"
GENRE_ARRAY = "coalesce(string_split(genres, '|'), [NULL])"

PARSED_RATING_LINES = f"""
SELECT {parse_integer_sql("f[1]", "BIGINT")} AS user_id, {parse_integer_sql("f[2]", "BIGINT")} AS movie_id,
       {parse_double_sql("f[3]")} AS rating, {parse_integer_sql("f[4]", "INT")} AS rated_at
FROM (SELECT string_split(raw_line, '::') AS f FROM rating_lines)"""

PARSED_MOVIE_LINES = f"""
SELECT line_id, {parse_integer_sql("f[1]", "BIGINT")} AS movie_id,
       coalesce(f[2], '') AS title, coalesce(f[3], '') AS genres
FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM movie_lines)"""

RATINGS_ENRICH = f"""
SELECT rating_id, user_id, movie_id, if(isnan(rating), NULL, rating) AS rating, title, genres,
       strftime({LOCAL_TIME}, '%Y') AS rating_year,
       {_YEAR} AS release_year, 2024 - {_YEAR} AS movie_age
FROM ratings LEFT JOIN movies USING (movie_id)"""

RATINGS_PREVIEW = f"{RATINGS_ENRICH} ORDER BY rating_id LIMIT 6"

RATING_GENRE_ROWS = f"""
SELECT rating_id, generate_subscripts({GENRE_ARRAY}, 1)::INT AS ordinal,
       user_id, movie_id, rating, unnest({GENRE_ARRAY}) AS genre
FROM ({RATINGS_ENRICH})"""

RATING_DISTINCT_COUNTS = """
SELECT (SELECT count(*) FROM ratings) AS n_ratings,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS unique_users,
       (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings)) AS unique_movies"""

RATING_MISSING_COUNTS = """
SELECT unnest(['user_id', 'movie_id', 'rating', 'rated_at', 'title', 'genres']) AS column_name,
       n_rows, n_rows - unnest(present) AS n_missing
FROM (
    SELECT count(*) AS n_rows,
           [count(user_id), count(r.movie_id), count(*) FILTER (NOT isnan(rating)),
            count(rated_at), count(title), count(genres)] AS present
    FROM ratings r LEFT JOIN movies USING (movie_id))"""

RATING_JOIN_AUDIT = f"""
SELECT movie_id, 'unlisted' AS problem, count(*) AS n_ratings
FROM ratings ANTI JOIN movies USING (movie_id) GROUP BY movie_id
UNION ALL
SELECT movie_id, 'no_year', count(rating_id)
FROM movies LEFT JOIN ratings USING (movie_id) WHERE {_YEAR} IS NULL GROUP BY movie_id
UNION ALL
SELECT movie_id, 'unrated', 0 FROM movies ANTI JOIN ratings USING (movie_id)"""

ACTIVITY_HISTOGRAM = """
WITH counted AS (
    SELECT 'user_id' AS key_column, log10(count(*)) AS x FROM ratings GROUP BY user_id
    UNION ALL
    SELECT 'movie_id', log10(count(*)) FROM ratings GROUP BY movie_id),
ranges AS (SELECT key_column, min(x) AS low, max(x) AS high FROM counted GROUP BY key_column),
binned AS (
    SELECT key_column, x,
           if(high = low, 0, least(floor(30 * (x - low) / (high - low) + 1e-9), 29))::INT AS bin
    FROM counted JOIN ranges USING (key_column))
SELECT key_column, bin, pow(10, low + bin * (high - low) / 30) AS lower_count,
       pow(10, low + (bin + 1) * (high - low) / 30) AS upper_count, count(x) AS n_keys
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN binned USING (key_column, bin)
GROUP BY ALL"""

RATING_HISTOGRAM = """
SELECT ceil(rating - 0.5)::BIGINT AS centre, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE isfinite(rating) GROUP BY centre"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST)::INT AS place
FROM ({RATING_GENRE_ROWS}) GROUP BY genre"""

GENRE_ERROR_BARS = f"""
SELECT *, mean_rating - 2 * se AS lower_limit, mean_rating + 2 * se AS upper_limit,
       row_number() OVER (ORDER BY round(mean_rating, 9) DESC, genre NULLS LAST)::INT AS place
FROM (
    SELECT genre, count(*) AS n, avg(rating) AS mean_rating,
           stddev_samp(rating) / sqrt(count(*)) AS se
    FROM ({RATING_GENRE_ROWS}) WHERE isfinite(rating) GROUP BY genre)"""

MOVIE_AGE_MEANS = f"""
SELECT movie_age, count(*) AS n_rows, count(*) FILTER (isfinite(rating)) AS n_rated,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM ({RATINGS_ENRICH}) GROUP BY movie_age"""

FEED_CLOSED_WORLD_FILTER = f"""
SELECT *, if(user_known AND movie_known, 'validation', 'cold_start') AS subset
FROM (
    SELECT DISTINCT rating_id, user_id, movie_id, rating,
           user_id IN (SELECT user_id FROM ratings WHERE {_IS_VALID_RATING}) AS user_known,
           movie_id IN (SELECT movie_id FROM ratings WHERE {_IS_VALID_RATING}) AS movie_known
    FROM rating_feed ANTI JOIN ratings USING (rating_id) WHERE {_IS_VALID_RATING})"""

MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, mu,
       sum(rating - mu) / (count(*) + 5) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM ratings WHERE {_IS_VALID_RATING})
GROUP BY movie_id, mu"""


def _effect_ctes(shrinkage: int) -> str:
    """Common table expressions: one per kind of effect, and ``fitted`` with all attached."""
    damped = f"(count(*) + {shrinkage})"
    return f"""
usable AS (SELECT *, avg(rating) OVER () AS mu FROM ({RATINGS_ENRICH}) WHERE {_IS_VALID_RATING}),
by_movie AS (
    SELECT movie_id, count(*) AS n, sum(rating - mu) / {damped} AS b_movie
    FROM usable GROUP BY movie_id),
by_user AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - b_movie) / {damped} AS b_user
    FROM usable JOIN by_movie USING (movie_id) GROUP BY user_id),
by_age AS (
    SELECT movie_age AS age, count(*) AS n, sum(rating - mu - b_movie - b_user) / {damped} AS b_age
    FROM usable JOIN by_movie USING (movie_id) JOIN by_user USING (user_id) GROUP BY movie_age),
fitted AS (
    SELECT usable.*, b_movie, b_user, b_age, rating - mu - b_movie - b_user - b_age AS residual
    FROM usable JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
    JOIN by_age ON age IS NOT DISTINCT FROM movie_age)"""


SEQUENTIAL_EFFECTS = f"""
WITH {_effect_ctes(5)}
SELECT 'mean' AS kind, NULL::BIGINT AS level, count(*) AS n, avg(rating) AS effect FROM usable
UNION ALL SELECT 'movie', * FROM by_movie
UNION ALL SELECT 'user', * FROM by_user
UNION ALL SELECT 'age', * FROM by_age"""

EFFECTS_FEATURE_TABLE = f"""
WITH {_effect_ctes(5)}
SELECT rating_id, rating, b_movie, b_user, b_age, residual FROM fitted"""

EFFECTS_EXTENDED = f"""
WITH {_effect_ctes(5)},
by_genres AS (
    SELECT genres AS level, count(*) AS n, sum(residual) / (count(*) + 5) AS effect
    FROM fitted GROUP BY genres)
SELECT 'genres' AS kind, * FROM by_genres
UNION ALL
SELECT 'rating_year', rating_year, count(*), sum(residual - effect) / (count(*) + 5)
FROM fitted JOIN by_genres ON level IS NOT DISTINCT FROM genres GROUP BY rating_year"""


def _validation_error_sql(shrinkage: int) -> str:
    return f"""(
WITH {_effect_ctes(shrinkage)}
SELECT {shrinkage} AS shrinkage, count(*) AS n,
       sqrt(avg(pow(rating - (SELECT max(mu) FROM usable) - b_movie - b_user - b_age, 2))) AS rmse
FROM ({FEED_CLOSED_WORLD_FILTER}) LEFT JOIN movies USING (movie_id)
JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
JOIN by_age ON age IS NOT DISTINCT FROM 2024 - {_YEAR})"""


EFFECTS_LAMBDA_SWEEP = f"""
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, shrinkage) = 1 AS is_best
FROM ({" UNION ALL ".join(map(_validation_error_sql, range(11)))})"""

TOP_UNRATED_MOVIES = f"""
WITH {_effect_ctes(5)},
offers AS (SELECT DISTINCT movie_id, mu, b_movie + b_age AS appeal FROM fitted)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id)::INT
           AS place,
       movie_id, mu + appeal + b_user AS score
FROM (SELECT * FROM by_user, offers) ANTI JOIN usable USING (user_id, movie_id)
QUALIFY place <= 10"""

MOVIE_CATALOG_UPSERT = f"""
WITH delivered AS (
    SELECT * FROM ({PARSED_MOVIE_LINES}) WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT movie_id, d.title, d.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title = d.title AND m.genres = d.genres THEN 'unchanged'
            ELSE 'updated' END AS status
FROM delivered d LEFT JOIN movies m USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)"""

RATINGS_FEED_MERGE = f"""
WITH merged AS (
    SELECT *, false AS from_feed FROM ratings ANTI JOIN rating_feed USING (rating_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (sent_at), true FROM rating_feed)
SELECT movie_id, count(*) AS n, count(*) FILTER (from_feed) AS n_from_feed,
       avg(rating) AS mean_rating, sum(rating - mu) / (count(*) + 5) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM merged WHERE {_IS_VALID_RATING})
GROUP BY movie_id"""
