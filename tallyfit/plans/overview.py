"""Profile the raw input tables before processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators.profile import shape
from tallyfit.operators.reshape import union_with_source
from tallyfit.sources.tables import TABLE_SCHEMAS, read_table

INPUT_TABLES = ("ratings", "movies", "houses")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and missing-value counts for each raw input table."""
    shapes = {name: shape(read_table(spark, data_dir, name)) for name in INPUT_TABLES}
    return union_with_source("table_name", shapes)


def _shape_sql(table: str) -> str:
    missing_count_expr = " + ".join(
        f"({name} IS NULL{f' OR isnan({name})' if data_type == 'double' else ''})::INT"
        for name, data_type in TABLE_SCHEMAS[table].items()
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns,
       coalesce(sum(gaps), 0)::BIGINT AS n_missing, count(*) FILTER (gaps > 0) AS n_incomplete_rows
FROM (SELECT {missing_count_expr} AS gaps FROM {table})"""


# Reference DuckDB SQL for table_shapes, used in tests.
TABLE_SHAPES = " UNION ALL ".join(map(_shape_sql, INPUT_TABLES))
