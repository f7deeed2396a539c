"""Data profiling: table shape, missing values, distinct counts and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallyfit.functions.names import named
from tallyfit.functions.numbers import is_missing, nan_to_null
from tallyfit.operators.quantiles import count_values, exact_quantiles, approx_quantiles
from tallyfit.operators.reshape import position_to_name, union_with_source
from tallyfit.runtime import create_local_frame

SUMMARY_STATS = ("minimum", "q1", "median", "mean", "q3", "maximum")


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def preview_rows(df: DataFrame, key: str, n: int = 6) -> DataFrame:
    """Return the ``n`` rows with the lowest keys as a deterministic preview."""
    return df.orderBy(key).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, columns, missing values and incomplete rows."""
    missing_per_row = sum(
        is_missing(name, data_type).cast("int") for name, data_type in df.dtypes
    )
    return df.select(missing_per_row.alias("gaps")).selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        "coalesce(sum(gaps), 0) AS n_missing",
        "count_if(gaps > 0) AS n_incomplete_rows",
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (null or NaN) per ``column_name``, in a single pass."""
    missing_flags = {
        name: is_missing(name, data_type).cast("int") for name, data_type in df.dtypes
    }
    return aggregate_missing_counts(df, missing_flags, lit(1))


def aggregate_missing_counts(
    df: DataFrame, missing_counts: Mapping[str, Column], n_rows: Column
) -> DataFrame:
    """Sum per-group ``n_rows`` and ``missing_counts`` into the :func:`count_missing` schema."""
    totals = df.agg(
        F.sum(n_rows).alias("n_rows"),
        array(*map(F.sum, missing_counts.values())).alias("gaps"),
    )
    return (
        totals.select("n_rows", posexplode("gaps").alias("column_name", "n_missing"))
        .select(position_to_name("column_name", missing_counts), "n_rows", "n_missing")
        .fillna(0)
    )


def compute_key_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the keys (``n_keys``) that occur in exactly ``n_rows`` rows, per ``key_column``.

    Null counts as a key. An input of N rows produces fewer than sqrt(2N) rows per column.
    """

    def compute_histogram(column: str) -> DataFrame:
        key_counts = df.groupBy(named(column).alias("key")).agg(
            count("*").alias("n_rows")
        )
        return key_counts.groupBy("n_rows").agg(count("*").alias("n_keys"))

    return union_with_source(
        "key_column", {column: compute_histogram(column) for column in columns}
    )


def count_distinct_keys(frequencies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reduce :func:`compute_key_frequencies` to one row of ``n_rows`` and exact distinct counts."""

    def sum_for_column(column: str, expr: str) -> Column:
        return F.sum(when(col("key_column") == column, F.expr(expr)))

    distinct_counts = [
        sum_for_column(column, "n_keys").alias(column) for column in columns
    ]
    return frequencies.agg(
        sum_for_column(columns[0], "n_keys * n_rows").alias("n_rows"), *distinct_counts
    ).fillna(0)


def summary(df: DataFrame) -> DataFrame:
    """Return each column's ``kind``, counts and, if numeric, min, max, mean and exact quartiles."""
    numeric_cols = get_numeric_columns(df)
    # Map non-numeric columns to 0 (present) or null (missing) so the same scan counts them too.
    value_exprs = [
        nan_to_null(name) if name in numeric_cols else when(named(name).isNotNull(), 0)
        for name in df.columns
    ]
    exploded = posexplode(array(*(expr.cast("double") for expr in value_exprs)))
    value_counts = count_values(
        df.select(exploded.alias("position", "value")), ["position"], "value"
    )
    totals = value_counts.frame.groupBy("position").agg(
        F.expr("sum(if(value IS NULL, copies, 0)) AS n_missing"),
        F.expr("sum(value * copies) AS total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    column_metadata = create_local_frame(
        df.sparkSession,
        [(i, name, name in numeric_cols) for i, name in enumerate(df.columns)],
        "position int, column_name string, is_numeric boolean",
    )
    return (
        column_metadata.join(totals, "position", "left")
        .join(exact_quantiles(value_counts, ["position"], "value"), "position", "left")
        .withColumn("mean", col("total") / col("n"))
        .selectExpr(
            "column_name",
            "if(is_numeric, 'numeric', 'text') AS kind",
            "coalesce(n, 0) AS n",
            "coalesce(n_missing, 0) AS n_missing",
            *(f"if(is_numeric, {stat}, NULL) AS {stat}" for stat in SUMMARY_STATS),
        )
    )


def approximate_summary(df: DataFrame, rank_error: float) -> DataFrame:
    """Summarise numeric columns: exact ``n``, min, max and mean; quartiles within ``rank_error``."""

    def build_stats_struct(name: str) -> Column:
        value = nan_to_null(name).cast("double")
        q1, median, q3 = approx_quantiles(value, rank_error)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            F.min(value).alias("minimum"),
            q1,
            median,
            avg(value).alias("mean"),
            q3,
            F.max(value).alias("maximum"),
        )

    column_stats = array(*map(build_stats_struct, get_numeric_columns(df)))
    return df.agg(column_stats.alias("figures")).select(inline("figures"))
