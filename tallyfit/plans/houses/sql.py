"""The house-sale queries of this package in DuckDB's SQL, stated as plainly as possible.

Tests compare each query with its statement here. The tables are views under their own names.
"""

from __future__ import annotations

from collections.abc import Iterable

from tallyfit.plans.houses.cleaning import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PREDICTORS,
)
from tallyfit.plans.houses.exploration import BOX_PLOT_CATEGORIES, NUMERIC_PREDICTORS
from tallyfit.sources.sql import DECIMAL_PATTERN, parse_double_sql, parse_integer_sql
from tallyfit.sources.tables import SALE_FIELDS


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


def _bin(value: str, over: str) -> str:
    low = f"min({value}) OVER ({over})"
    high = f"max({value}) OVER ({over})"
    position = f"floor(30 * ({value} - {low}) / ({high} - {low}) + 1e-9)"
    return f"if({high} = {low}, 0, least({position}, 29))::INT"


def _cast_field_sql(position: int, name: str) -> str:
    text = f"fields[{position}]"
    kind = SALE_FIELDS[name]
    value = {"string": text, "double": parse_double_sql(text)}.get(
        kind
    ) or parse_integer_sql(text, kind)
    return f"{value} AS {name}"


_CSV_FIELDS = """
SELECT * FROM (
    SELECT line_id,
           [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
            FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM house_lines WHERE raw_line != '')
WHERE fields[1] IS DISTINCT FROM 'house_id'"""

PARSED_SALE_LINES = f"""
SELECT line_id, {", ".join(_cast_field_sql(at, name) for at, name in enumerate(SALE_FIELDS, 1))}
FROM ({_CSV_FIELDS})"""

CSV_TYPE_INFERENCE = f"WITH lines AS ({_CSV_FIELDS})" + _union_all(
    f"""
SELECT '{name}' AS column_name, {at} AS ordinal,
       CASE WHEN n_values = 0 THEN 'empty' WHEN n_text > 0 THEN 'string'
            WHEN n_int = n_values THEN 'integer' ELSE 'double' END AS inferred_type,
       n_values, n_missing, n_text
FROM (
    SELECT count(f) AS n_values, count(*) - count(f) AS n_missing,
           count(*) FILTER (NOT regexp_full_match(f, '{DECIMAL_PATTERN}')) AS n_text,
           count(TRY_CAST(f AS INT)) FILTER (regexp_full_match(f, ' *[+-]?[0-9]+ *')) AS n_int
    FROM (SELECT fields[{at}] AS f FROM lines))"""
    for at, name in enumerate(SALE_FIELDS, 1)
)

HOUSE_CLEAN = f"""
SELECT sale_id, {parse_double_sql("regexp_replace(price, '[$,]', '', 'g')")} AS price, bedrooms,
       if(isfinite(bathrooms), bathrooms, NULL) AS bathrooms, sqft_living, sqft_lot,
       if(isfinite(floors), floors, NULL) AS floors, waterfront, view_score, condition_score,
       grade, sqft_above, sqft_basement, yr_built, yr_renovated, zipcode::VARCHAR AS zipcode,
       if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
       sqft_living15, sqft_lot15, (yr_renovated != 0)::INT AS renovated,
       year(sold)::INT AS sale_year, strftime(sold, '%m') AS sale_month, day(sold)::INT AS sale_day,
       2024 - CASE WHEN yr_renovated = 0 THEN yr_built ELSE yr_renovated END AS age
FROM (
    SELECT *, try_strptime(regexp_extract(sale_date, '^[0-9]{{8}}'), '%Y%m%d') AS sold
    FROM houses)"""

_WITH_SALES = f"""
WITH clean AS ({HOUSE_CLEAN}),
complete AS (SELECT * FROM clean WHERE COLUMNS(*) IS NOT NULL)"""


def _audit_sql(name: str) -> str:
    cleaned = "sale_year" if name == "sale_date" else name
    before = f"h.{name} IS NULL" + (
        f" OR isnan(h.{name})" if SALE_FIELDS[name] == "double" else ""
    )
    both = "houses h JOIN clean c USING (sale_id)"
    commonest = f"""(
        SELECT h.{name} FROM {both} WHERE h.{name} IS NOT NULL AND c.{cleaned} IS NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
    return f"""
SELECT '{name}' AS column_name, count(*) FILTER ({before}) AS missing_before,
       count(*) FILTER (c.{cleaned} IS NULL) AS missing_after,
       missing_after - missing_before AS n_lost,
       {commonest if SALE_FIELDS[name] == "string" else "NULL"} AS commonest_lost
FROM {both}"""


HOUSE_CONVERSION_AUDIT = _WITH_SALES + _union_all(
    map(_audit_sql, list(SALE_FIELDS)[1:])
)


def _summary_sql(name: str) -> str:
    kind, value = (
        ("text", "NULL::DOUBLE")
        if name in CATEGORICAL_COLUMNS
        else ("numeric", f"{name}::DOUBLE")
    )
    return f"""
SELECT '{name}' AS column_name, '{kind}' AS kind, count({name}) AS n,
       count(*) - count({name}) AS n_missing, min({value}) AS minimum,
       quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
       avg({value}) AS mean, quantile_cont({value}, 0.75) AS q3, max({value}) AS maximum
FROM clean"""


HOUSE_SUMMARY = _WITH_SALES + _union_all(
    map(_summary_sql, (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS))
)


def _unpivot_sql(table: str, columns: Iterable[str], name: str, value: str) -> str:
    return _union_all(
        f"SELECT sale_id, price, '{column}' AS {name}, {column}::DOUBLE AS {value} FROM {table}"
        for column in columns
    )


HOUSE_CORRELATION_MATRIX = f"""{_WITH_SALES},
cells AS ({_unpivot_sql("complete", NUMERIC_COLUMNS, "name", "x")}),
names AS (SELECT unnest({list(NUMERIC_COLUMNS)}) AS name),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.x, b.x) AS r
    FROM cells a JOIN cells b USING (sale_id)
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
SELECT column_a, column_b, (SELECT count(*) FROM complete) AS n, r
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b)
LEFT JOIN pairs USING (column_a, column_b)"""

_POINTS = f"""
SELECT * FROM ({_unpivot_sql("clean", NUMERIC_PREDICTORS, "predictor", "x")})
WHERE x IS NOT NULL AND price IS NOT NULL"""

PRICE_FEATURE_SCREEN = f"""{_WITH_SALES}
SELECT predictor, count(x) AS n,
       if(min(x) < max(x) AND min(price) < max(price), corr(price, x), NULL) AS r,
       if(min(x) < max(x), regr_slope(price, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(price, x), NULL) AS intercept,
       coalesce(abs(r) > 0.2, false) AS selected
FROM (SELECT unnest({list(NUMERIC_PREDICTORS)}) AS predictor)
LEFT JOIN ({_POINTS}) USING (predictor)
GROUP BY predictor"""

PRICE_SCATTER_GRID = f"""{_WITH_SALES}
SELECT predictor, x_bin, price_bin, count(*) AS n, avg(x) AS mean_x, avg(price) AS mean_price
FROM (
    SELECT *, {_bin("x", "PARTITION BY predictor")} AS x_bin,
           {_bin("price", "PARTITION BY predictor")} AS price_bin
    FROM ({_POINTS}))
GROUP BY ALL"""

PRICE_HISTOGRAM = f"""{_WITH_SALES},
binned AS (SELECT price, {_bin("price", "")} AS bin FROM clean WHERE price IS NOT NULL),
extent AS (SELECT min(price) AS low, max(price) AS high FROM clean HAVING count(price) > 0)
SELECT bin, low + bin * (high - low) / 30 AS lower_edge,
       low + (bin + 1) * (high - low) / 30 AS upper_edge, count(price) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin FROM extent) LEFT JOIN binned USING (bin)
GROUP BY ALL"""

_WITH_FENCES = f"""{_WITH_SALES},
fenced AS (
    SELECT *, quantile_cont(price, 0.25) OVER box AS q1,
           quantile_cont(price, 0.5) OVER box AS median, quantile_cont(price, 0.75) OVER box AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ({_unpivot_sql("clean", BOX_PLOT_CATEGORIES, "category", "level")}) WHERE price IS NOT NULL
    WINDOW box AS (PARTITION BY category, level))"""

PRICE_BOX_STATS = f"""{_WITH_FENCES}
SELECT category, level, count(*) AS n, q1, median, q3,
       min(price) FILTER (price >= low) AS whisker_low,
       max(price) FILTER (price <= high) AS whisker_high,
       count(*) FILTER (price < low OR price > high) AS n_outliers
FROM fenced GROUP BY ALL"""

PRICE_BOX_OUTLIERS = f"""{_WITH_FENCES}
SELECT sale_id, category, level, price, if(price < low, 'low', 'high') AS side,
       if(price < low, low, high) AS fence
FROM fenced WHERE price < low OR price > high"""

PRICE_GEO_GRID = f"""{_WITH_SALES}
SELECT floor(64 * lon)::BIGINT AS lon_cell, floor(64 * lat)::BIGINT AS lat_cell, count(*) AS n,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM clean WHERE price IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL"""

HOUSE_DUMMY_ENCODING = _WITH_SALES + _union_all(f"""
SELECT sale_id, '{name}' AS variable, {name} AS level,
       (SELECT count(DISTINCT {name}) - 1 FROM complete)::INT AS width,
       nullif(dense_rank() OVER (ORDER BY {name}) - 1, 0)::INT AS slot,
       if(slot IS NULL, NULL, '{name}' || {name}) AS term
FROM complete""" for name in CATEGORICAL_COLUMNS)

_WITH_MATRIX = f"""{_WITH_SALES},
matrix AS (
    SELECT * REPLACE (dense_rank() OVER (ORDER BY complete.sale_month) AS sale_month)
    FROM complete)"""

HOUSE_FEATURE_MATRIX = f"""{_WITH_MATRIX}
SELECT sale_id, price, [{", ".join(f"{name}::DOUBLE" for name in PREDICTORS)}] AS features
FROM matrix"""

PRICE_BEST_SPLITS = f"""{_WITH_MATRIX},
tally AS (
    SELECT predictor, x, count(*) AS n, sum(price) AS total
    FROM ({_unpivot_sql("matrix", PREDICTORS, "predictor", "x")}) GROUP BY ALL),
cuts AS (
    SELECT predictor, (x + min(x) OVER above) / 2 AS threshold,
           (sum(n) OVER below)::BIGINT AS n_left, (sum(n) OVER above)::BIGINT AS n_right,
           sum(total) OVER below / n_left AS mean_left,
           sum(total) OVER above / n_right AS mean_right
    FROM tally
    WINDOW below AS (PARTITION BY predictor ORDER BY x),
           above AS (PARTITION BY predictor ORDER BY x
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
leading_cuts AS (
    SELECT predictor, threshold,
           pow(mean_left - mean_right, 2) * n_left * n_right / (n_left + n_right) AS gain,
           n_left, n_right, mean_left, mean_right
    FROM cuts WHERE n_left >= 7 AND n_right >= 7
    QUALIFY gain >= (1 - 1e-12) * max(gain) OVER (PARTITION BY predictor))
SELECT * FROM leading_cuts QUALIFY threshold = min(threshold) OVER (PARTITION BY predictor)"""
