"""Group means and standard errors, computed from mergeable partial aggregates.

A partial aggregate is a row with a count ``n``, a ``mean`` and ``squares``, the sum of squared
deviations from that mean. Partial aggregates let a job pre-aggregate by a fine-grained key before
a join or explode, and let a stream merge each batch into its stored state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop, when

from tallyfit.functions.numbers import finite_or_null


def partial_mean_aggregates(value_col: str) -> list[Column]:
    """Return aggregate expressions for ``n``, ``mean`` and ``squares`` over finite values."""
    finite = finite_or_null(value_col)
    return [
        count(finite).alias("n"),
        avg(finite).alias("mean"),
        (var_pop(finite) * count(finite)).alias("squares"),
    ]


def compute_partial_means(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute one partial aggregate per group."""
    return df.groupBy(*keys).agg(*partial_mean_aggregates(value_col))


def pool(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the non-empty partial aggregates of each group.

    Uses centred sums of squares to avoid catastrophic cancellation. Partials with equal counts
    are merged first. That reduces a group of N values to fewer than sqrt(2N) rows, which fit in
    a window partition however large the group is.
    """
    non_empty = partials.where("n > 0")
    by_size = non_empty.groupBy(*keys, col("n").alias("size")).agg(
        F.sum("n").alias("n"),
        avg("mean").alias("mean"),
        expr("sum(squares) + sum(n) * var_pop(mean) AS squares"),
    )
    window = Window.partitionBy(*keys)
    pooled_mean = F.sum(expr("n * mean")).over(window) / F.sum("n").over(window)
    return (
        by_size.withColumn("centre", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.max("centre").alias("mean"),
            expr("sum(squares + n * pow(mean - centre, 2)) AS squares"),
        )
    )


def standard_error() -> Column:
    """Return the standard error of a partial aggregate's mean, or null if ``n`` is 1."""
    return expr("sqrt(try_divide(squares, n - 1) / n)")


def null_if_any_missing(stat_col: str, n_missing_col: str) -> Column:
    """Return the statistic, or null if any of its input values was missing."""
    return when(col(n_missing_col) == 0, col(stat_col))
