"""Reshaping operators: unpivoting, exploding delimited columns, unions and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    split,
)

from tallyfit.functions.literals import string_array_literal
from tallyfit.functions.names import with_safe_column_names, quoted
from tallyfit.session import MAX_ROWS_PER_TASK


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_with_source(column: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        frame.select(lit(name).alias(column), "*") for name, frame in frames.items()
    )


def explode_columns(
    columns: Sequence[str], position_col: str, value_col: str = "value"
) -> Column:
    """Return a generator expression that unpivots ``columns`` to (position, double value) rows.

    Grouping by position is cheaper than by name; :func:`position_to_name` restores the names.
    """
    values_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    return posexplode(expr(f"array({values_sql})")).alias(position_col, value_col)


def position_to_name(position_col: str, names: Iterable[str]) -> Column:
    """Map each zero-based position in ``position_col`` to the corresponding entry of ``names``."""
    return get(string_array_literal(names), position_col).alias(position_col)


def pieces(text_col: str, separator: str) -> Column:
    """Split on a literal separator, keeping untrimmed and empty tokens; null yields ``[null]``."""
    return coalesce(split(text_col, rf"\Q{separator}\E"), expr("array(string(NULL))"))


@with_safe_column_names("column")
def separate_rows(
    frame: DataFrame, column: str, separator: str, piece: str
) -> DataFrame:
    """Explode a delimited column to one row per token in ``piece``, with a one-based ``ordinal``."""
    exploded = frame.select(
        "*", posexplode(pieces(column, separator)).alias("ordinal", piece)
    )
    return exploded.withColumn("ordinal", col("ordinal") + 1).drop(column)


@with_safe_column_names()
def with_row_key(frame: DataFrame, key: str) -> DataFrame:
    """Add a deterministic, content-based 64-bit surrogate key to every row, including duplicates.

    Rows read from files have no identifier, and their position depends on the input split size.
    Instead, identical rows are counted, and each key hashes the row's values and duplicate index.
    """
    spark, columns = frame.sparkSession, frame.columns
    chunk_size = MAX_ROWS_PER_TASK.of(spark)
    row_counts = frame.groupBy(*columns).agg(count("*").alias("_copies"))
    unskewed = row_counts.where(f"_copies <= {chunk_size}").selectExpr(
        "*", "1L AS _first"
    )
    skewed = (
        row_counts.where(f"_copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(1L, _copies, {chunk_size}L)) AS _first")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "_first", *columns
        )
    )
    numbered = unskewed.unionByName(skewed).selectExpr(
        *columns,
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies))) AS _copy",
    )
    # xxhash64 skips nulls, so null flags distinguish rows that differ only in which column is null.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in columns)
    return numbered.selectExpr(
        f"xxhash64({hash_inputs}, _copy) AS {quoted(key)}", *columns
    )
