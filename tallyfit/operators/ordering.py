"""Running totals and ranks within groups of any size.

A window function processes each group in a single task, so it is applied directly only when the
groups are known to be small. Otherwise the rows are range-partitioned, and running totals are
computed within each partition and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyfit.functions.names import named, quoted
from tallyfit.operators.joins import lookup
from tallyfit.runtime import SizedFrame, materialise
from tallyfit.session import MAX_ROWS_PER_TASK

# A global ranking is a single group, so it is range-partitioned well below the per-task row limit.
SMALL_RANKING_ROWS = 10_000

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    *,
    largest_group: int | None = None,
    lead: str | None = None,
) -> DataFrame:
    """Compute running totals of ``measures``, grouped by ``keys`` and sorted by ascending ``order``.

    For each measure ``m``, adds ``m_upto``, the inclusive cumulative sum, and ``m_total``, the
    group total. If ``lead`` is given, adds ``<lead>_next``, its value in the group's next row.

    ``largest_group`` is an optional upper bound on the rows per group. Unless it guarantees that
    every group fits in one task, the input is materialised and its group sizes are checked.
    """
    max_task_rows = MAX_ROWS_PER_TASK.of(df.sparkSession)
    if largest_group is None or largest_group > max_task_rows:
        materialised = materialise(df)
        df = materialised.frame
        if (
            materialised.rows > max_task_rows
            and _max_group_size(df, keys) > max_task_rows
        ):
            return _running_totals_by_partition(df, keys, order, measures, lead)
    if keys:
        # Window functions are expensive per byte, so size-based partitioning would leave cores idle.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n_partitions, *_to_columns(keys))
    return _running_totals_by_window(df, keys, order, measures, lead)


def with_rank(
    table: SizedFrame, order: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order`` per group, and ``places``, the group size."""
    if table.rows > min(
        SMALL_RANKING_ROWS, MAX_ROWS_PER_TASK.of(table.frame.sparkSession)
    ):
        return _rank_by_partition(table.frame, keys, order)
    window = _window_spec(keys, order)
    return table.frame.withColumns(
        {
            "place": count("*").over(_cumulative_window(window)),
            "places": count("*").over(_unbounded_window(window)),
        }
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    For ``n`` up to 1,000, Spark also applies the limit map-side, so large groups are truncated
    before the shuffle.
    """
    row_number = F.row_number().over(_window_spec(keys, order))
    return (
        df.withColumn("_position", row_number)
        .where(f"_position <= {n}")
        .drop("_position")
    )


def _max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    sizes = df.groupBy(*_to_columns(keys)).agg(count("*").alias("_rows"))
    return sizes.agg(F.max("_rows")).first()[0]


def _running_totals_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    lead: str | None = None,
) -> DataFrame:
    window = _window_spec(keys, order)
    new_cols = {
        f"{name}_upto": F.sum(named(name)).over(_cumulative_window(window))
        for name in measures
    }
    new_cols |= {
        f"{name}_total": F.sum(named(name)).over(_unbounded_window(window))
        for name in measures
    }
    if lead:
        new_cols[f"{lead}_next"] = F.lead(named(lead)).over(window)
    return df.withColumns(new_cols)


def _running_totals_by_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    lead: str | None,
) -> DataFrame:
    partitioned = _range_partition(df, keys, order)
    partition_keys = [*keys, "_slice"]
    # Aggregate to one row per group and partition, then compute running totals over those few rows.
    partition_sums = {f"_slice_{name}": F.sum(named(name)) for name in measures}
    first_value = min_by(named(lead or order[0]), struct(*_to_columns(order))).alias(
        "_start"
    )
    sum_exprs = (total.alias(name) for name, total in partition_sums.items())
    subtotals = partitioned.groupBy(*_to_columns(partition_keys)).agg(
        first_value, *sum_exprs
    )
    offsets = materialise(
        _running_totals_by_window(
            subtotals, keys, ["_slice"], list(partition_sums), "_start"
        )
    )

    adjusted_cols = {}
    for name in measures:
        offset = named(f"_slice_{name}_upto") - named(f"_slice_{name}")
        adjusted_cols[f"{name}_upto"] = offset + named(f"{name}_upto")
        adjusted_cols[f"{name}_total"] = named(f"_slice_{name}_total")
    if lead:
        adjusted_cols[f"{lead}_next"] = coalesce(named(f"{lead}_next"), "_start_next")
    local_totals = _running_totals_by_window(
        partitioned.drop("_line"), partition_keys, order, measures, lead
    )
    joined = lookup(
        local_totals, offsets, partition_keys, match_nulls=True, keys_as_in=partitioned
    )
    return (
        joined.withColumns(adjusted_cols)
        .select(*_to_columns(local_totals.columns))
        .drop("_slice")
    )


def _rank_by_partition(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    partitioned = _range_partition(df, keys, order)
    partition_keys = [*keys, "_slice"]
    partition_counts = partitioned.groupBy(*_to_columns(partition_keys)).agg(
        count("*").alias("_rows"), F.max("_line").alias("_last_line")
    )
    offsets = materialise(
        _running_totals_by_window(partition_counts, keys, ["_slice"], ["_rows"])
    )
    return lookup(partitioned, offsets, partition_keys, match_nulls=True).selectExpr(
        *map(quoted, df.columns),
        "_rows_upto - (_last_line - _line) AS place",
        "_rows_total AS places",
    )


def _range_partition(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding partition ID ``_slice`` and row ID ``_line``.

    Row IDs are consecutive within each partition.
    """
    sort_cols = _to_columns([*keys, *order])
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {"_slice": spark_partition_id(), "_line": monotonically_increasing_id()}
    # Range boundaries are sampled, so materialise to give both downstream reads the same partitions.
    return materialise(sorted_df.withColumns(id_cols)).frame


def _to_columns(cols: SortOrder) -> list[Column]:
    return [named(col) if isinstance(col, str) else col for col in cols]


def _window_spec(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return Window.partitionBy(*_to_columns(keys)).orderBy(*_to_columns(order))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
