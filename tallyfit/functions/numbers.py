"""Missing-value handling, binning and formatting for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor, when

from tallyfit.functions.names import named, quoted

# Prevents floating-point error from putting a value on a bin edge into the lower bin.
BIN_EDGE_EPSILON = 1e-9
# A standard deviation this small relative to the mean is floating-point noise in a constant column.
ZERO_VARIANCE_TOLERANCE = 1e-14
# Enough optional decimal places to represent the smallest double.
_PLAIN_FORMAT = "0." + "#" * 340


def is_missing(column: str, data_type: str) -> Column:
    """Check whether a value is null or NaN. Empty strings and infinities are not missing."""
    if data_type in ("double", "float"):
        return expr(f"{quoted(column)} IS NULL OR isnan({quoted(column)})")
    return named(column).isNull()


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite, using a range that allows filter pushdown."""
    return expr(
        f"{quoted(column)} > double('-inf') AND {quoted(column)} < double('inf')"
    )


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), named(column))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return expr(f"nanvl({quoted(column)}, NULL)")


def equal_width_bin(value: str, min_value: str, max_value: str, n_bins: int) -> Column:
    """Return a value's zero-based equal-width bin index. The last bin includes both its edges."""
    bin_index = f"floor({n_bins} * ({value} - {min_value}) / ({max_value} - {min_value}) + {BIN_EDGE_EPSILON}D)"
    return expr(
        f"int(if({max_value} > {min_value}, least({bin_index}, {n_bins - 1}), 0))"
    )


def centred_bin(value: str, width: float) -> Column:
    """Return the index of the nearest multiple of ``width``, rounding ties down."""
    scaled = named(value) / width
    lower_bin = floor(scaled)
    return when(scaled > lower_bin + 0.5, ceil(scaled)).otherwise(lower_bin)


def midpoint(lower: str, upper: str) -> Column:
    """Return a threshold above ``lower``: the midpoint, or ``upper`` if no double lies between."""
    mid = f"{lower} / 2 + {upper} / 2"
    return expr(f"if({mid} > {lower}, {mid}, {upper})")


def denoised_variance(column: str) -> Column:
    """Compute the population variance as an aggregate that is exactly 0 for a constant column."""
    value = quoted(column)
    variance = f"var_pop({value})"
    noise_floor = f"pow(avg({value}) * {ZERO_VARIANCE_TOLERANCE}D, 2)"
    return expr(f"if({variance} <= {noise_floor}, 0D, {variance})")


def format_plain_decimal(number: str) -> Column:
    """Format a number as its shortest string without an exponent, such as ``7`` or ``2.25``."""
    return expr(f"format_number({number}, '{_PLAIN_FORMAT}')")
