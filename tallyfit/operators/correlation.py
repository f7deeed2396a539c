"""Pearson correlation and univariate screening for numeric columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop

from tallyfit.functions.names import named
from tallyfit.functions.numbers import denoised_variance, is_finite
from tallyfit.operators.moments import (
    Moments,
    Term,
    aggregate_moments,
    compute_batch_moments,
    compute_moments,
)
from tallyfit.operators.reshape import explode_columns, position_to_name
from tallyfit.runtime import create_local_frame


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` complete rows.

    ``r`` is null if either column is constant.
    """
    moments = compute_moments(df, columns).select([Term(column) for column in columns])
    r = moments.correlation
    has_variance = moments.deviation > 0
    rows = [
        (
            col_a,
            col_b,
            moments.n,
            r[i, j] if has_variance[i] and has_variance[j] else None,
        )
        for (i, col_a), (j, col_b) in product(enumerate(columns), repeat=2)
    ]
    schema = "column_a string, column_b string, n bigint, r double"
    return create_local_frame(df.sparkSession, rows, schema)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of distinct columns, with pairwise deletion.

    ``n`` is the total row count and ``n_missing`` counts the rows missing either value. ``r`` is
    null if either column is constant.
    """
    pairs = list(combinations(columns, 2))
    complete_rows_key = len(pairs)
    all_rows_key = len(pairs) + 1

    def compute_partial_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
        """Yield moments once for the complete rows, and per pair for the incomplete rows."""
        is_valid = {
            name: np.isfinite(batch[name].to_numpy(zero_copy_only=False))
            for name in columns
        }
        is_complete = np.logical_and.reduce(list(is_valid.values()))
        yield all_rows_key, Moments(batch.num_rows)
        yield complete_rows_key, compute_batch_moments(batch.filter(is_complete))
        incomplete_rows = batch.filter(~is_complete)
        for i, (col_a, col_b) in enumerate(pairs):
            has_both = (is_valid[col_a] & is_valid[col_b])[~is_complete]
            yield i, compute_batch_moments(
                incomplete_rows.select([col_a, col_b]).filter(has_both)
            )

    numeric_df = df.select(
        *(named(name).cast("double").alias(name) for name in columns)
    )
    moments_by_key = aggregate_moments(numeric_df, compute_partial_moments)
    rows = []
    n = moments_by_key.get(all_rows_key, Moments()).n
    for i, pair in enumerate(pairs):
        terms = [Term(name) for name in pair]
        pair_moments = moments_by_key.get(complete_rows_key, Moments()).select(
            terms
        ) + moments_by_key.get(i, Moments())
        stats = (
            n,
            n - pair_moments.n,
            pair_moments.correlation[0, 1] if pair_moments.deviation.all() else None,
        )
        rows += [(*pair, *stats), (*pair[::-1], *stats)]
    schema = "column_a string, column_b string, n bigint, n_missing bigint, r double"
    return create_local_frame(df.sparkSession, rows, schema)


def screen_predictors(
    df: DataFrame, predictors: Sequence[str], label: str, threshold: float
) -> DataFrame:
    """Regress the label on each predictor separately, over the rows where both are finite.

    Returns the correlation ``r`` and the least-squares line, and marks as ``selected`` the
    predictors whose absolute correlation exceeds ``threshold``.
    """
    stats_df = (
        df.select(
            named(label).alias("y"), explode_columns(predictors, "predictor", "x")
        )
        .where(is_finite("x") & is_finite("y"))
        .groupBy("predictor")
        .agg(
            count("*").alias("n"),
            avg("x").alias("x_mean"),
            avg("y").alias("y_mean"),
            denoised_variance("x").alias("x_variance"),
            denoised_variance("y").alias("y_variance"),
            covar_pop("x", "y").alias("covariance"),
        )
        .withColumn("predictor", position_to_name("predictor", predictors))
    )
    predictors_df = create_local_frame(
        df.sparkSession, zip(predictors), "predictor string"
    )
    r = "try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))"
    slope = "try_divide(covariance, x_variance)"
    return predictors_df.join(stats_df, "predictor", "left").selectExpr(
        "predictor",
        "coalesce(n, 0) AS n",
        f"{r} AS r",
        f"{slope} AS slope",
        f"y_mean - {slope} * x_mean AS intercept",
        f"coalesce(abs({r}) > {threshold!r}D, false) AS selected",
    )
