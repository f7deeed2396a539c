"""Schemas, paths and a reader for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RATING_FIELDS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "int",
}
MOVIE_FIELDS = {"movie_id": "bigint", "title": "string", "genres": "string"}
SALE_FIELDS = {
    "house_id": "bigint",
    "sale_date": "string",
    "price": "string",
    "bedrooms": "int",
    "bathrooms": "double",
    "sqft_living": "int",
    "sqft_lot": "int",
    "floors": "double",
    "waterfront": "int",
    "view_score": "int",
    "condition_score": "int",
    "grade": "int",
    "sqft_above": "int",
    "sqft_basement": "int",
    "yr_built": "int",
    "yr_renovated": "int",
    "zipcode": "int",
    "lat": "double",
    "lon": "double",
    "sqft_living15": "int",
    "sqft_lot15": "int",
}

TABLE_SCHEMAS = {
    "ratings": {"rating_id": "bigint", **RATING_FIELDS},
    "rating_feed": {"rating_id": "bigint", **RATING_FIELDS, "sent_at": "timestamp"},
    "movies": MOVIE_FIELDS,
    "houses": {"sale_id": "bigint", **SALE_FIELDS},
    "rating_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "movie_lines": {"line_id": "bigint", "raw_line": "string"},
    "house_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of several tables, such as a job's inputs."""
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
