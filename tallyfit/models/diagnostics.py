"""Row-level diagnostics for a least-squares fit: residuals, leverage, influence and normality."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    posexplode,
)

from tallyfit.functions.literals import sql_double
from tallyfit.functions.names import with_safe_column_names, named
from tallyfit.functions.normal import normal_quantile
from tallyfit.functions.numbers import equal_width_bin
from tallyfit.models.linear import LeastSquaresFit
from tallyfit.operators.ordering import with_rank
from tallyfit.operators.quantiles import QUARTILES, exact_quantiles
from tallyfit.operators.reshape import position_to_name
from tallyfit.runtime import SizedFrame, materialise

# Rows with leverage above this are fitted exactly, so their residuals are uninformative.
FULL_LEVERAGE_THRESHOLD = 1 - 1e-6
# Up to this sample size, Q-Q plots use Blom's plotting positions instead of interval midpoints.
SMALL_SAMPLE_SIZE = 10


def residual_diagnostics(frame: DataFrame, fit: LeastSquaresFit, key: str) -> DataFrame:
    """Compute the per-row statistics for the four standard regression diagnostic plots."""
    sigma = sql_double(math.sqrt(fit.sigma2) if fit.sigma2 else None)
    fitted = fit.model.prediction()
    metrics = {
        "fitted": fitted,
        "residual": named(fit.label) - fitted,
        "leverage": leverage(fit),
    }
    return (
        frame.select(
            named(key), *(metric.alias(name) for name, metric in metrics.items())
        )
        .selectExpr(
            "*",
            f"""if(leverage > {FULL_LEVERAGE_THRESHOLD}D, NULL, residual / {sigma} / sqrt(1 - leverage))
                AS std_residual""",
        )
        .selectExpr(
            "*",
            "sqrt(abs(std_residual)) AS scale_location",
            f"""try_divide(pow(std_residual, 2) * leverage, {fit.n_terms} * (1 - leverage))
                AS cooks_distance""",
        )
    )


def leverage(fit: LeastSquaresFit) -> Column:
    """Return a column with each row's diagonal entry of the hat matrix.

    This equals 1 / group size plus the row's squared whitened distance from its group mean.
    """
    design = fit.design
    n_terms = len(fit.design.terms)
    inv_counts = 1 / design.counts
    centres = design.centres @ design.whitening
    numeric, categorical = {}, {}
    for term, weights in zip(design.terms, design.whitening):
        if term.level is None:
            numeric[term.variable] = weights
        else:
            categorical.setdefault(term.variable, {})[term.level] = weights
    input_cols = [*numeric, *categorical, *([design.category] if design.levels else [])]
    if not input_cols:
        return lit(float(inv_counts[0]))
    numeric_weights = np.array(list(numeric.values())).reshape(len(numeric), n_terms)
    # Row 0 of each lookup table is used for the baseline and aliased levels.
    lookup_tables = [
        (pa.array(list(levels)), np.vstack([np.zeros(n_terms), *levels.values()]))
        for levels in categorical.values()
    ]
    group_levels = pa.array(design.levels, pa.string())

    def get_level_indices(column: pa.Array, levels: pa.Array) -> np.ndarray:
        return pc.index_in(column, levels).fill_null(-1).to_numpy() + 1

    @arrow_udf("double")
    def hat_diagonal(*columns: pa.Array) -> pa.Array:
        group_indices = (
            get_level_indices(columns[-1], group_levels) if len(group_levels) else 0
        )
        values = [
            column.to_numpy(zero_copy_only=False)
            for column in columns[: len(numeric_weights)]
        ]
        features = np.array(values, dtype=float).reshape(-1, len(columns[0])).T
        whitened = features @ numeric_weights - centres[group_indices]
        for column, (levels, table) in zip(
            columns[len(numeric_weights) :], lookup_tables
        ):
            whitened += table[get_level_indices(column, levels)]
        return pa.array(
            inv_counts[group_indices] + np.einsum("ij,ij->i", whitened, whitened)
        )

    return hat_diagonal(*map(named, input_cols))


@with_safe_column_names("value", "key")
def normal_qq(frame: DataFrame, value: str, key: str) -> DataFrame:
    """Pair each non-null value with the normal quantile of its rank (``ordinal``) for a Q-Q plot.

    ``key`` is only a tiebreaker, which lets a long run of equal values span several partitions.
    """
    # Materialise before filtering so Spark does not recompute the values to evaluate the filter.
    values = materialise(frame.select(key, value)).where(f"{value} IS NOT NULL")
    offset = f"if(places <= {SMALL_SAMPLE_SIZE}, 0.375D, 0.5D)"
    # Compute both halves from the lower tail to avoid losing precision on probabilities near 1.
    tail_probs = with_rank(values, [value, key]).selectExpr(
        "place AS ordinal",
        value,
        "if(2 * place > places + 1, -1, 1) AS side",
        f"(least(place, places + 1 - place) - {offset}) / (places + 1 - 2 * {offset}) AS tail",
    )
    quantile = col("side") * normal_quantile("tail")
    return tail_probs.select("ordinal", value, quantile.alias("normal_quantile"))


def residual_trends(
    frame: DataFrame, fit: LeastSquaresFit, key: str, bins: int = 30
) -> DataFrame:
    """Aggregate the diagnostics to one row per non-empty bin of fitted values, to plot at scale.

    Curvature in ``mean_residual`` indicates a missing non-linear term, and an increasing
    ``mean_scale_location`` indicates errors that grow with the prediction (heteroscedasticity).
    """
    fitted = fit.model.prediction()
    min_fitted, max_fitted = map(
        sql_double, frame.agg(F.min(fitted), F.max(fitted)).first()
    )
    return (
        residual_diagnostics(frame, fit, key)
        .groupBy(equal_width_bin("fitted", min_fitted, max_fitted, bins).alias("bin"))
        .agg(
            count("*").alias("n"),
            avg("fitted").alias("mean_fitted"),
            avg("residual").alias("mean_residual"),
            avg("scale_location").alias("mean_scale_location"),
            F.max("leverage").alias("max_leverage"),
            F.max("cooks_distance").alias("max_cooks_distance"),
        )
    )


def most_influential_rows(
    frame: DataFrame, fit: LeastSquaresFit, key: str, limit: int
) -> DataFrame:
    """Return the diagnostics of the top ``limit`` rows by Cook's distance."""
    ranked = residual_diagnostics(frame, fit, key).orderBy(
        desc_nulls_last("cooks_distance"), key
    )
    return ranked.limit(limit).where("cooks_distance IS NOT NULL")


def residual_quartiles(
    frame: DataFrame, fits: Mapping[str, LeastSquaresFit]
) -> DataFrame:
    """Return the min, max and exact quartiles of residuals per ``model`` fitted on ``frame``."""
    residuals = array(
        *(named(fit.label) - fit.model.prediction() for fit in fits.values())
    )
    values = frame.select(
        posexplode(residuals).alias("model", "value"), lit(1).alias("copies")
    )
    value_counts = SizedFrame(values, rows=sum(fit.n for fit in fits.values()))
    probabilities = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}
    quartiles = exact_quantiles(value_counts, ["model"], "value", probabilities)
    return quartiles.withColumn("model", position_to_name("model", fits))
