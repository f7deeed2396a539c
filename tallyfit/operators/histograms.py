"""Histograms and 2D grids that aggregate rows into counts per bin or cell for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, log10

from tallyfit.functions.names import with_safe_column_names, make_unique_names, named
from tallyfit.functions.numbers import centred_bin, equal_width_bin, is_finite
from tallyfit.operators.joins import lookup
from tallyfit.operators.reshape import explode_columns, position_to_name
from tallyfit.runtime import materialise


@with_safe_column_names("series", "value", "weight")
def histogram(
    frame: DataFrame, series: str, value: str, bins: int = 30, weight: str | None = None
) -> DataFrame:
    """Count each series' finite values in equal-width bins between its minimum and maximum.

    Returns one row per series and ``bin``, including empty bins, with its edges and count ``n``.
    If ``weight`` names a column, it is used as each row's frequency weight.
    """
    values_df = frame.where(is_finite(value)).selectExpr(
        series, f"double({value}) AS value", f"bigint({weight or 1}) AS n"
    )
    ranges = materialise(
        values_df.groupBy(series).agg(
            F.min("value").alias("least"), F.max("value").alias("greatest")
        )
    )
    binned_df = lookup(values_df, ranges, series, match_nulls=True).withColumn(
        "bin", equal_width_bin("value", "least", "greatest", bins)
    )
    empty_bins_df = ranges.frame.selectExpr(
        "*", "0L AS n", f"explode(sequence(0, {bins - 1})) AS bin"
    )
    width = f"(max(greatest) - max(least)) / {bins}"
    return (
        binned_df.drop("value")
        .unionByName(empty_bins_df)
        .groupBy(series, "bin")
        .agg(
            expr(f"max(least) + bin * {width} AS lower_edge"),
            expr(f"max(least) + (bin + 1) * {width} AS upper_edge"),
            F.sum("n").alias("n"),
        )
    )


@with_safe_column_names("value")
def centred_histogram(frame: DataFrame, value: str, width: float = 1) -> DataFrame:
    """Count finite values in right-closed bins centred on the multiples of ``width``.

    Returns one row per non-empty bin with its ``centre``, count ``n`` and ``share`` of all values.
    """
    centre = (centred_bin(value, width) * width).alias("centre")
    counts = materialise(
        frame.where(is_finite(value)).groupBy(centre).agg(count("*").alias("n")),
        total=F.sum("n"),
    )
    return counts.frame.withColumn("share", col("n") / (counts.figures["total"] or 1))


def frequency_histogram(frequencies_df: DataFrame, bins: int = 30) -> DataFrame:
    """Bin the output of ``compute_key_frequencies`` on a logarithmic scale."""
    log_counts_df = materialise(
        frequencies_df.withColumn("log_rows", log10("n_rows"))
    ).frame
    return histogram(
        log_counts_df, "key_column", "log_rows", bins, weight="n_keys"
    ).selectExpr(
        "key_column",
        "bin",
        "pow(10, lower_edge) AS lower_count",
        "pow(10, upper_edge) AS upper_count",
        "n AS n_keys",
    )


def scatter_grid(
    frame: DataFrame, predictors: Sequence[str], label: str, bins: int = 30
) -> DataFrame:
    """Bin each predictor against the label on a 2D grid and return the non-empty cells."""
    pairs_df = frame.select(
        named(label).alias("y"), explode_columns(predictors, "predictor", "x")
    )
    points_df = pairs_df.where(is_finite("x") & is_finite("y"))
    axes = ("x", "y")
    ranges_df = points_df.groupBy("predictor").agg(
        *(F.min(axis).cast("double").alias(f"min_{axis}") for axis in axes),
        *(F.max(axis).cast("double").alias(f"max_{axis}") for axis in axes),
    )
    bin_cols = {
        f"{axis}_bin": equal_width_bin(axis, f"min_{axis}", f"max_{axis}", bins)
        for axis in axes
    }
    label_col_names = make_unique_names(
        [f"{label}_bin", f"mean_{label}"], taken=["x_bin", "mean_x"]
    )
    return (
        lookup(points_df, materialise(ranges_df), "predictor")
        .withColumns(bin_cols)
        .groupBy("predictor", *bin_cols)
        .agg(count("*").alias("n"), *(avg(axis).alias(f"mean_{axis}") for axis in axes))
        .withColumn("predictor", position_to_name("predictor", predictors))
        .withColumnsRenamed(dict(zip(["y_bin", "mean_y"], label_col_names)))
    )


@with_safe_column_names("x", "y", "value")
def cell_grid(
    frame: DataFrame, x: str, y: str, value: str, cells_per_unit: float
) -> DataFrame:
    """Compute a value's count, mean, min and max per non-empty square grid cell, e.g. for a map."""
    return (
        frame.where(is_finite(x) & is_finite(y))
        .groupBy(
            *(
                floor(col(axis) * cells_per_unit).alias(f"{axis}_cell")
                for axis in (x, y)
            )
        )
        .agg(
            count(value).alias("n"),
            avg(value).alias(f"mean_{value}"),
            F.min(value).alias(f"min_{value}"),
            F.max(value).alias(f"max_{value}"),
        )
        .where("n > 0")
    )
