"""Local quadratic smoothing (Cleveland 1979) of a curve of group means."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyfit.functions.names import with_safe_column_names
from tallyfit.runtime import materialise

DEGREE = 2
# With fewer points the local fits interpolate the data, leaving no residuals to estimate error.
MIN_POINTS_FOR_ERROR = 8
_PAIRS_PER_TASK = 50_000_000


@with_safe_column_names("x", "y")
def loess(points: DataFrame, x: str, y: str, span: float = 0.75) -> DataFrame:
    """Add the fitted value ``smooth`` and its standard error ``se`` to a curve with unique ``x``.

    At each point, a quadratic is fitted with tricube weights to the nearest ``span`` fraction of
    all points. The result is null if fewer than three of them have a non-zero weight.

    Every local fit reads most of the curve, so the whole curve is collected and sent to each
    task, at 16 bytes per point. Aggregate raw rows to points first.
    """
    curve = materialise(points.select(x, y).dropna()).frame
    sorted_points = sorted(curve.collect())
    xs, ys = np.array(sorted_points, dtype=float).reshape(-1, 2).T
    n_neighbours = min(math.floor(span * len(xs)), len(xs))

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = np.array(
                [_local_fit(xs, ys, x0, n_neighbours) for x0 in batch[x]]
            ).reshape(-1, 3)
            yield batch.assign(
                smooth=fits[:, 0], weight_norm=fits[:, 1], freedom=fits[:, 2]
            )

    schema = (
        f"{curve.schema.toDDL()}, smooth double, weight_norm double, freedom double"
    )
    fitted = materialise(
        curve.repartition(len(xs) ** 2 // _PAIRS_PER_TASK + 1).mapInPandas(
            fit_partition, schema
        ),
        sigma=expr(f"sqrt(try_divide(sum(pow({y} - smooth, 2)), sum(freedom)))"),
    )
    sigma = fitted.figures["sigma"] if len(xs) >= MIN_POINTS_FOR_ERROR else None
    return fitted.frame.select(x, y, "smooth", (col("weight_norm") * sigma).alias("se"))


def _local_fit(
    xs: np.ndarray, ys: np.ndarray, x0: float, n_neighbours: int
) -> tuple[float, ...]:
    """Return the fitted value, weight norm and residual degrees of freedom contribution at x0."""
    distance = np.abs(xs - x0)
    bandwidth = (
        np.partition(distance, n_neighbours - 1)[n_neighbours - 1]
        if n_neighbours
        else 0.0
    )
    in_window = distance < bandwidth
    if in_window.sum() <= DEGREE:
        return math.nan, math.nan, math.nan
    offset = (xs[in_window] - x0) / bandwidth
    sqrt_weights = (1 - np.abs(offset) ** 3) ** 1.5
    design = np.vander(offset, DEGREE + 1, increasing=True) * sqrt_weights[:, None]
    weights = np.linalg.pinv(design)[0] * sqrt_weights
    return (
        weights @ ys[in_window],
        np.linalg.norm(weights),
        np.sum(((offset == 0) - weights) ** 2),
    )
