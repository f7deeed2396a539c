"""Feature selection for linear models. A categorical predictor's levels are tested jointly."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfit.models.linear import LeastSquaresFit
from tallyfit.models.significance import f_test_p_value
from tallyfit.runtime import create_local_frame


def inflation_factors(
    spark: SparkSession, fit: LeastSquaresFit, threshold: float = 5.0
) -> DataFrame:
    """Compute each predictor's generalised variance inflation factor (Fox and Monette 1992).

    ``gvif_scaled`` is comparable across predictors with different degrees of freedom (``df``).
    All factors are null if any predictor is constant or the columns are linearly dependent.
    """
    term_counts = Counter(term.variable for term in fit.terms)
    design = fit.design
    is_defined = len(fit.estimates) == len(fit.terms) and all(
        map(term_counts.get, fit.predictors)
    )
    dense_moments = fit.moments.select(design.terms)
    whitening = design.whitening * dense_moments.deviation[:, None] * math.sqrt(fit.n)
    correlation = dense_moments.correlation
    inverse = whitening @ whitening.T

    def compute_gvif(name: str) -> tuple[float | bool | None, ...]:
        if not is_defined:
            return None, None, None
        # A predictor has the same GVIF as all other predictors taken together. Their determinant
        # divided by the full determinant equals the determinant of the inverse's matching block.
        indices = np.flatnonzero(
            [name in (term.variable, design.category) for term in design.terms]
        )
        block = np.ix_(indices, indices)
        log_gvif = (
            np.linalg.slogdet(correlation[block])[1]
            + np.linalg.slogdet(inverse[block])[1]
        )
        gvif = math.exp(log_gvif)
        return gvif, math.exp(log_gvif / (2 * term_counts[name])), gvif > threshold

    return create_local_frame(
        spark,
        [(name, term_counts[name], *compute_gvif(name)) for name in fit.predictors],
        "predictor string, df int, gvif double, gvif_scaled double, is_high boolean",
    )


def ablation(spark: SparkSession, fit: LeastSquaresFit) -> DataFrame:
    """Compute the drop in R2 from removing each predictor individually."""
    rows = []
    for name in fit.predictors:
        r2_without = fit.without(name).r2
        r2_loss = None if r2_without is None else max(fit.r2 - r2_without, 0.0)
        rows.append((name, fit.r2, r2_without, r2_loss))
    schema = "predictor string, r2_with double, r2_without double, r2_loss double"
    return create_local_frame(spark, rows, schema)


def backward_elimination(
    spark: SparkSession, fit: LeastSquaresFit, alpha: float = 0.05
) -> DataFrame:
    """Drop the least significant predictor and refit, until no p-value exceeds ``alpha``.

    Returns one row per initial predictor with the round in which it was dropped (null if it was
    retained) and its last p-value.
    """
    dropped = []
    while True:
        p_values = {name: partial_f_test(fit, name) for name in sorted(fit.predictors)}
        least_significant = max(
            p_values, key=lambda name: p_values[name] or 0.0, default=None
        )
        if least_significant is None or (p_values[least_significant] or 0.0) <= alpha:
            break
        dropped.append(
            (least_significant, len(dropped) + 1, p_values[least_significant])
        )
        fit = fit.without(least_significant)
    retained = [(name, None, p_value) for name, p_value in p_values.items()]
    return create_local_frame(
        spark, dropped + retained, "predictor string, dropped_round int, p_value double"
    )


def partial_f_test(fit: LeastSquaresFit, predictor: str) -> float | None:
    """Return a predictor's p-value given all others; None with no residual degrees of freedom."""
    reduced_fit = fit.without(predictor)
    df_tested = fit.n_terms - reduced_fit.n_terms
    sse_reduction = reduced_fit.sse - fit.sse
    if df_tested <= 0:
        return 1.0
    if fit.sigma2 is None:
        return None
    if fit.sigma2 == 0:
        return 0.0 if sse_reduction > 0 else 1.0
    return f_test_p_value(sse_reduction / df_tested / fit.sigma2, df_tested, fit.df)
