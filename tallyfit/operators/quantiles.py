"""Exact and approximate per-group quantiles, without moving a whole group to one partition.

Exact quantiles avoid a full sort. Values are counted in narrow buckets, and only the values in
the few buckets that contain a quantile are then shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull, percentile_approx

from tallyfit.functions.names import with_safe_column_names, named
from tallyfit.operators.joins import lookup
from tallyfit.operators.ordering import with_running_totals
from tallyfit.runtime import SizedFrame, materialise
from tallyfit.session import MAX_ROWS_PER_TASK

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Up to this many distinct values, a full sort is faster than bucketing.
SMALL_VALUE_COUNT = 500_000
# Each bucket has a relative width of about 0.5%. Doubles of either sign span fewer than 2,200
# powers of two, which bounds the number of buckets per group regardless of the data.
_BUCKETS_PER_EXPONENT = 128
_EXPONENT_RANGE = 2_200
_MAX_BUCKETS = 2 * _EXPONENT_RANGE * _BUCKETS_PER_EXPONENT


def count_values(
    df: DataFrame, keys: Sequence[str], value: str, **metrics: Column
) -> SizedFrame:
    """Aggregate to one row per group and value, with its frequency in ``copies``.

    Any ``metrics`` are computed over the aggregated rows, as in :func:`materialise`.
    """
    grouped = df.groupBy(*map(named, [*keys, value]))
    return materialise(grouped.agg(count("*").alias("copies")), **metrics)


def exact_quantiles(
    counts: SizedFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return the count ``n`` and the named quantiles for each group with a non-null value.

    The p-quantile is at position 1 + (n - 1)p of the sorted values, interpolated linearly.
    Each row is weighted by its ``copies`` column. The input is scanned twice, so pre-aggregate
    repeated values with :func:`count_values`.
    """
    return _compute_quantiles(
        counts.frame, keys, value, "copies", probabilities, counts.rows
    )


def approx_quantiles(
    value: Column | str,
    rank_error: float,
    probabilities: Mapping[str, float] = QUARTILES,
) -> list[Column]:
    """Return aggregate expressions for quantiles whose ranks are within ``rank_error`` * n.

    The expressions share one sketch of bounded size, so the raw values are not shuffled.
    """
    column = named(value) if isinstance(value, str) else value
    sketch = percentile_approx(
        column, list(probabilities.values()), round(2 / rank_error)
    )
    return [sketch[i].alias(name) for i, name in enumerate(probabilities)]


@with_safe_column_names("keys", "value", "copies")
def _compute_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    copies: str,
    probabilities: Mapping[str, float],
    largest: int,
) -> DataFrame:
    value_counts = counts.where(isnotnull(value)).withColumnRenamed(copies, "copies")
    if largest > min(
        SMALL_VALUE_COUNT, MAX_ROWS_PER_TASK.of(value_counts.sparkSession)
    ):
        value_counts, largest = _collapse_non_quantile_buckets(
            value_counts, keys, value, probabilities.values()
        )
    quantiles = [
        _interpolate_quantile(value, p).alias(name) for name, p in probabilities.items()
    ]
    cumulative = with_running_totals(
        value_counts, keys, [value], ["copies"], largest_group=largest
    )
    return cumulative.groupBy(*keys).agg(F.sum("copies").alias("n"), *quantiles)


def _collapse_non_quantile_buckets(
    value_counts: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Iterable[float],
) -> tuple[DataFrame, int]:
    """Collapse each bucket without a quantile to one row. Return the rows and a row count bound."""
    magnitude_sql = f"(log2(abs(double({value}))) + {_EXPONENT_RANGE // 2}) * {_BUCKETS_PER_EXPONENT}"
    bucketed = value_counts.selectExpr(
        "*", f"coalesce(sign({value}) * rint({magnitude_sql}), 0) AS _band"
    )
    buckets = bucketed.groupBy(*keys, "_band").agg(
        F.min(value).alias(value),
        F.sum("copies").alias("copies"),
        count("*").alias("_values"),
    )
    contains_quantile = " OR ".join(
        f"(copies_upto > floor({_quantile_offset_sql(p)}) AND copies_upto - copies <= ceil({_quantile_offset_sql(p)}))"
        for p in probabilities
    )
    cumulative = with_running_totals(
        buckets, keys, ["_band"], ["copies"], largest_group=_MAX_BUCKETS
    )
    flagged = materialise(
        cumulative.selectExpr(*buckets.columns, f"{contains_quantile} AS _wanted"),
        wanted=count_if("_wanted"),
        remaining=expr("coalesce(sum(if(_wanted, _values, 1)), 0)"),
    )
    quantile_buckets = flagged.where("_wanted", flagged.figures["wanted"]).select(
        *keys, "_band", "_wanted"
    )
    candidates = (
        lookup(bucketed, quantile_buckets, [*keys, "_band"], match_nulls=True)
        .where("_wanted")
        .groupBy(*keys, value)
        .agg(F.sum("copies").alias("copies"))
    )
    collapsed = flagged.frame.where("NOT _wanted").select(*candidates.columns)
    return candidates.union(collapsed), flagged.figures["remaining"]


def _quantile_offset_sql(probability: float) -> str:
    """Return SQL for the quantile's zero-based position in a group's sorted values."""
    return f"((copies_total - 1) * {probability!r}D)"


def _interpolate_quantile(value: str, probability: float) -> Column:
    offset = _quantile_offset_sql(probability)
    lower = f"min(if(copies_upto > floor({offset}), {value}, NULL))"
    upper = f"min(if(copies_upto > ceil({offset}), {value}, NULL))"
    return expr(
        f"{lower} + (double({upper}) - {lower}) * max({offset} - floor({offset}))"
    )
