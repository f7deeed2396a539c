"""Box plot statistics: quartiles, whiskers and outliers per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from tallyfit.functions.names import with_safe_column_names
from tallyfit.operators.joins import lookup
from tallyfit.operators.quantiles import count_values, exact_quantiles, approx_quantiles
from tallyfit.runtime import materialise

# Tukey's fences lie this many interquartile ranges outside the quartiles.
FENCE_IQR_MULTIPLIER = 1.5


@with_safe_column_names("keys", "value")
def box_stats(
    frame: DataFrame, keys: Sequence[str], value: str, rank_error: float | None = None
) -> DataFrame:
    """Compute ``n``, the quartiles, the whiskers and the outlier count for each group.

    Whiskers end at the most extreme values on or between the fences. Quartiles are exact unless
    ``rank_error`` is set; the other statistics are always exact given those quartiles.
    """
    if rank_error is None:
        value_counts = count_values(frame, keys, value)
        values_df = value_counts.frame.where(isnotnull(value))
        quartiles_df = exact_quantiles(value_counts, keys, value)
    else:
        values_df = frame.where(isnotnull(value)).selectExpr(
            *keys, value, "1L AS copies"
        )
        quantile_exprs = approx_quantiles(value, rank_error)
        quartiles_df = values_df.groupBy(*keys).agg(
            count("*").alias("n"), *quantile_exprs
        )
    within_fences = f"{value} BETWEEN fence_low AND fence_high"
    return (
        _with_fences(values_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("n", "q1", "median", "q3")),
            expr(f"min(if({within_fences}, {value}, NULL)) AS whisker_low"),
            expr(f"max(if({within_fences}, {value}, NULL)) AS whisker_high"),
            expr(f"sum(if({within_fences}, 0, copies)) AS n_outliers"),
        )
    )


@with_safe_column_names("keys", "value")
def box_outliers(frame: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return rows strictly outside their group's fences, with the ``side`` and ``fence`` crossed."""
    quartiles_df = exact_quantiles(count_values(frame, keys, value), keys, value)
    return (
        _with_fences(frame, quartiles_df, keys)
        .where(f"{value} < fence_low OR {value} > fence_high")
        .selectExpr(
            *frame.columns,
            f"if({value} < fence_low, 'low', 'high') AS side",
            f"if({value} < fence_low, fence_low, fence_high) AS fence",
        )
    )


def _with_fences(
    values_df: DataFrame, quartiles_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    margin = f"{FENCE_IQR_MULTIPLIER}D * (q3 - q1)"
    fences_df = quartiles_df.selectExpr(
        "*", f"q1 - {margin} AS fence_low", f"q3 + {margin} AS fence_high"
    )
    return lookup(values_df, materialise(fences_df), keys, match_nulls=True)
