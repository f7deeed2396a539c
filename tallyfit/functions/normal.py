"""Quantiles of the standard normal distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Numerator and denominator coefficients, constant term first, of the three rational functions
# in Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({constant!r}D + {x} * {_polynomial_sql(higher_order, x)})"
        if higher_order
        else f"{constant!r}D"
    )


def _rational_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    return " / ".join(
        _polynomial_sql(polynomial, f"({x})") for polynomial in coefficients
    )


def normal_quantile(probability: str) -> Column:
    """Compute the standard normal quantile (inverse CDF) of a probability."""
    q = f"({probability} - 0.5D)"
    q_squared = f"{q} * {q}"
    r = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    return expr(f"""CASE
            WHEN abs({q}) <= 0.425D
                THEN {q} * {_rational_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {q_squared}")}
            WHEN {r} <= 5 THEN sign({q}) * {_rational_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
            ELSE sign({q}) * {_rational_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5")}
        END""")
