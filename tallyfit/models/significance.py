"""Tail probabilities of the F and t distributions, for up to trillions of degrees of freedom."""

from __future__ import annotations

import math

# Smaller p-values carry no additional information and are reported as 0.
MIN_P_VALUE = 2e-16
# Beyond this many degrees of freedom, the distribution changes by less than rounding error.
_ASYMPTOTIC_DOF = 10**9
_MAX_FRACTION_TERMS = 100_000


def f_test_p_value(f_value: float, df_tested: int, df_residual: int) -> float:
    """Return the probability of an F statistic at least this large under the null hypothesis."""
    if f_value <= 0:
        return 1.0
    a = min(df_residual, _ASYMPTOTIC_DOF) / 2
    b = df_tested / 2
    odds = f_value * b / a
    x = 1 / (1 + odds)
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if x < (a + 1) / (a + b + 2):
        p_value = prefactor / a / _beta_continued_fraction(a, b, x)
    else:
        p_value = 1 - prefactor / b / _beta_continued_fraction(b, a, odds * x)
    return p_value if p_value >= MIN_P_VALUE else 0.0


def t_test_p_value(t_value: float, df_residual: int) -> float:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p_value(t_value * t_value, 1, df_residual)


def _log_beta(a: float, b: float) -> float:
    if a < 10_000:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between two large log-gamma values.
    log_gamma_ratio = (
        (a - 0.5) * math.log1p(b / a) + b * math.log(a + b) - b - b / (12 * a * (a + b))
    )
    return math.lgamma(b) - log_gamma_ratio


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    tiny = 1e-300
    value, c, d = 1.0, 1.0, 0.0
    for index in range(1, _MAX_FRACTION_TERMS):
        m, is_odd = divmod(index, 2)
        numerator = -(a + m) * (a + b + m) if is_odd else m * (b - m)
        term = numerator * x / ((a + index - 1) * (a + index))
        d = 1 / (1 + term * d or tiny)
        c = 1 + term / c or tiny
        value *= c * d
        if is_odd and abs(c * d - 1) < 1e-14:
            break
    return value
