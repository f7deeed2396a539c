"""Banded bit-parallel edit distance as a column expression.

Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). Only
the ``2 * limit + 1`` diagonals reachable within the distance limit are tracked, so a single machine
word is enough for strings of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    concat,
    get,
    least,
    left,
    lit,
    log2,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

# The band plus the carry bit from one addition must fit in a signed 64-bit word.
MAX_LIMIT = 30


def banded_distance(first: Column, second: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}")
    min_length = least(F.length(first), F.length(second))

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        def trim_and_split(text: Column) -> Column:
            # Append a sentinel so that an empty string does not split into [""].
            trimmed = substr(
                text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
            )
            return split(concat(trimmed, lit("$")), "")

        char_arrays = array(trim_and_split(first), trim_and_split(second))
        return _let(char_arrays, lambda pair: _scan_band(pair[0], pair[1], limit))

    def compute_distance_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _common_affix_length(first, second, min_length - prefix_len, right)
        return _let(
            suffix_len, lambda length: compute_trimmed_distance(prefix_len, length)
        )

    in_band = F.abs(F.length(first) - F.length(second)) <= limit
    distance = _let(
        _common_affix_length(first, second, min_length, left),
        compute_distance_after_prefix,
    )
    return when(in_band, distance).when(~in_band, limit + 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def _common_affix_length(
    first: Column,
    second: Column,
    max_length: Column,
    affix_fn: Callable[[Column, Column], Column],
) -> Column:
    """Find the length of the common prefix or suffix of two strings by binary search."""

    def binary_search(bound: Column) -> Column:
        def extend_match(acc: Column, exponent: Column) -> Column:
            length = acc + call_function("shiftleft", lit(1), exponent)
            is_match = (length <= bound) & (
                affix_fn(first, length) == affix_fn(second, length)
            )
            return when(is_match, length).otherwise(acc)

        return aggregate(
            sequence(log2(bound + 1).cast("int"), lit(0)), lit(0), extend_match
        )

    return _let(max_length, binary_search)


def _scan_band(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Slide the band over two character arrays, tracking the score on the final cell's diagonal.

    Bit ``k`` represents the row ``k - limit`` below the main diagonal. ``up`` and ``down`` are the
    vertical delta vectors: they mark cells that are one more or one less than the cell above.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    upper_mask = (1 << limit) - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(column: Column, up: Column, down: Column, score: Column) -> Column:
        bit_vectors = [up.cast("long").alias("up"), down.cast("long").alias("down")]
        return struct(
            column.alias("column"), *bit_vectors, score.cast("int").alias("score")
        )

    def advance(state: Column, char: Column) -> Column:
        column, up, down, score = (
            state[name] for name in ("column", "up", "down", "score")
        )

        def compute_diag_zero(match_bits: Column) -> Column:
            carry_bits = (match_bits.bitwiseAND(up) + up).bitwiseXOR(up)
            return (
                carry_bits.bitwiseOR(match_bits).bitwiseOR(down).bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            horizontal_up = down.bitwiseOR(
                diag_zero.bitwiseOR(up).bitwiseXOR(band_mask)
            )
            shifted = shiftright(diag_zero, 1)
            next_up = diag_zero.bitwiseAND(up).bitwiseOR(
                shifted.bitwiseOR(horizontal_up).bitwiseXOR(band_mask)
            )
            next_score = score + 1 - bit_get(diag_zero, length_diff + limit)
            return make_state(
                column + 1, next_up, shifted.bitwiseAND(horizontal_up), next_score
            )

        match_mask = sum(
            when(get(row_chars, column + (bit - limit)) == char, 1 << bit).otherwise(0)
            for bit in range(2 * limit + 1)
        )
        return when(score > limit, state).otherwise(
            _let(_let(match_mask, compute_diag_zero), compute_next_state)
        )

    initial_state = make_state(
        lit(0), lit(band_mask ^ upper_mask), lit(upper_mask), F.abs(length_diff)
    )
    return aggregate(column_chars, initial_state, advance)["score"]
